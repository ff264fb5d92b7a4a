"""Downloadable exports of tables: CSV, pipe-separated text and JSON records.

A download is one file with one header line. All tasks sort and write ranges of the rows in
export order; then one task per table strings its pieces together, a few megabytes at a time, so
no task ever holds or sorts a whole table.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cubeworks.sources.storage import open_location

# CSV dialect of the downloads: '"' quoting with doubled inner quotes, NULL as
# an empty field, spaces kept as they are.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def text_columns(df: DataFrame) -> list[Column]:
    """Columns as export text: booleans as True and False, numbers in plain decimal."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.BooleanType):
            out.append(F.when(c, F.lit("True")).when(~c, F.lit("False")).alias(f.name))
        else:
            out.append(c.cast("string").alias(f.name))
    return out


def _ordered(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    # Range partitioning on the export order, then a sort inside each range.
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def _string_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write the header and the pieces of each table to its file."""
    for batch in batches:
        for row in batch.to_pylist():
            files, target = open_location(row["location"])
            _, folder = open_location(row["pieces"])
            found = files.get_file_info(pa.fs.FileSelector(folder, allow_not_found=True))
            with files.open_output_stream(target) as out:
                out.write(row["header"].encode())
                for piece in sorted(f.path for f in found if f.base_name.startswith("part-")):
                    with files.open_input_stream(piece) as source:
                        while block := source.read(1 << 22):
                            out.write(block)
        yield batch.select(["table_id", "location"])


def write_files(df: DataFrame, folder: str, order: Sequence[Column], sep: str = ",",
                suffix: str = "csv", tables: DataFrame | None = None) -> DataFrame:
    """Write each ``table_id`` of ``df`` as one delimited file, named by it, in ``order``.

    Returns ``table_id, location``. ``tables`` (table_id) lists the files wanted; one without
    rows has only the header. By default there is a file for each table that has rows.
    """
    piece = F.sha1("table_id").alias("piece")  # a folder name, whatever an id is made of
    shown = [c for c in df.columns if c != "table_id"]
    staged = f"{folder}/pieces"
    (df.withColumn("piece", piece).repartitionByRange("piece", *order).sortWithinPartitions("piece", *order)
     .select("piece", *text_columns(df.select(*shown)))
     .write.mode("overwrite").options(**CSV_OPTIONS).option("header", "false").option("sep", sep)
     .partitionBy("piece").csv(staged))
    names = (tables if tables is not None else df).select("table_id").distinct()
    plan = names.select("table_id", F.concat(F.lit(f"{folder}/"), "table_id", F.lit(f".{suffix}")).alias("location"),
                        F.concat(F.lit(f"{staged}/piece="), piece).alias("pieces"),
                        F.lit(sep.join(shown) + "\n").alias("header"))
    done = plan.repartition("table_id").mapInArrow(_string_together, "table_id string, location string")
    done.write.mode("overwrite").parquet(f"{folder}/written")
    return df.sparkSession.read.parquet(f"{folder}/written")


def write_delimited(df: DataFrame, path: str, order: Sequence[Column], sep: str = ",") -> str:
    """Write ``df`` as one delimited text file ``path`` with a header, in ``order``."""
    folder, name = path.rsplit("/", 1)
    stem, dot, suffix = name.rpartition(".")
    one = df.sparkSession.createDataFrame([(stem if dot else name,)], "table_id string")
    written = write_files(df.withColumn("table_id", F.lit(stem if dot else name)), folder, order, sep,
                          suffix if dot else "csv", one)
    return written.first()["location"]


def read_files(spark: SparkSession, files: DataFrame, columns: Sequence[str], sep: str = ",") -> DataFrame:
    """Rows of written ``files`` as text, each with the ``table_id`` of its file."""
    places = [row["location"] for row in files.select("location").toLocalIterator()]
    if not places:
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in ("table_id", *columns)))
    name = F.url_decode(F.regexp_replace("_metadata.file_name", r"\+", "%2B"))
    return read_delimited(spark, places, columns, sep).select(
        F.regexp_replace(name, r"\.[^.]*$", "").alias("table_id"), *columns)


def read_delimited(spark: SparkSession, path: str | list[str], columns: Sequence[str],
                   sep: str = ",") -> DataFrame:
    """Read an export back with every column as text and empty fields as NULL."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("sep", sep)
            .option("multiLine", "true").option("enforceSchema", "false").csv(path))


def write_json_records(df: DataFrame, path: str, order: Sequence[Column]) -> str:
    """JSON records with every field present (NULL written as null), plus a field list."""
    _ordered(df, order).write.mode("overwrite").option("ignoreNullFields", "false").json(
        f"{path}/records")
    fields = [{"name": f.name, "type": f.dataType.simpleString()} for f in df.schema.fields]
    # The field list is schema metadata, a few bytes; it is written as a one-row table.
    spark = df.sparkSession
    spark.createDataFrame([(json.dumps({"fields": fields}),)], "fields string") \
        .coalesce(1).write.mode("overwrite").text(f"{path}/fields")
    return path


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(f"{path}/records")


# Executors unpickle the file writer by value, without an installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
