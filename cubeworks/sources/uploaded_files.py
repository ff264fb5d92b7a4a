"""Uploaded cube files themselves: who sent them, what they hold, and their rows.

Files lie under ``ROOT/UPLOAD_ID/FILE_ID/site_upload/STUDY/PACKAGE/SITE/VERSION/FILENAME``, so
an upload sent again does not replace the one before. Executors read each file's Parquet footer
before any data: a file is judged by its own columns and row count, and only the ones that
will be merged are scanned.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cubeworks.operators.merge import union_sites
from cubeworks.sources.storage import list_objects, open_location

FOOTER = "columns array<string>, physical string, n_rows long"


def _footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, shapes, rows = [], [], []
        for location in batch.column("location").to_pylist():
            files, path = open_location(location)
            with files.open_input_file(path) as source:
                try:
                    footer = pq.ParquetFile(source)
                except pa.ArrowInvalid:  # not a Parquet file
                    names.append(None), shapes.append(None), rows.append(None)
                    continue
                schema = footer.schema_arrow
                names.append(schema.names)
                shapes.append(",".join(sorted(f"{field.name}:{field.type}" for field in schema)))
                rows.append(footer.metadata.num_rows)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(names, pa.list_(pa.string())), pa.array(shapes, pa.string()),
             pa.array(rows, pa.int64())], names=[*batch.schema.names, "columns", "physical", "n_rows"])


def list_uploaded_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` in the shape of the stored object listing.

    Adds ``location``, ``n_rows`` and ``physical``, which is equal for files with the same
    column names and types in any order. A file that is not Parquet has null for all of
    ``columns``, ``physical`` and ``n_rows``.
    """
    parts = F.split("path", "/", 3)
    files = list_objects(spark, root).select(
        parts[1].cast("long").alias("file_id"), parts[0].alias("upload_id"), parts[2].alias("path"),
        "size_bytes", "modified", F.concat(F.lit(root.rstrip("/") + "/"), "path").alias("location"))
    schema = T.StructType(files.schema.fields + T.StructType.fromDDL(FOOTER).fields)
    return files.mapInArrow(_footers, schema)


def read_cells(spark: SparkSession, files: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows of ``files`` (location, physical) by column name, in the types of ``schema``.

    There is one scan for each set of column names and types, so a file that stores a column
    in another type or place does not disturb the others. A column that no file of a set has
    is null. ``schema`` starts with ``file_id``, which is taken from where a file lies. The
    driver holds the files' addresses, as it does for any scan.
    """
    file_id = F.regexp_extract(F.col("_metadata.file_path"), "/([0-9]+)/site_upload/", 1).cast("long")
    frames = []
    for shape in [row["physical"] for row in files.select("physical").distinct().collect()]:
        places = [row["location"] for row in files.where(F.col("physical") == shape).toLocalIterator()]
        rows = spark.read.parquet(*places)
        frames.append(rows.select(file_id.alias("file_id"), *[
            F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in schema.fields[1:]]))
    return union_sites(frames, schema) if frames else spark.createDataFrame([], schema)


# Executors unpickle the footer reader by value, without an installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
