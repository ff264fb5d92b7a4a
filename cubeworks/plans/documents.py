"""The sites' metadata documents: nested JSON, one file per site, updated in place.

A document maps study, package, version and field to a time. Fields may have any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cubeworks.functions.documents import merged
from cubeworks.session import new_run_dir
from cubeworks.sinks import tables as sink

LEVELS = ["study", "package", "version", "field"]
TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
NODE = "map<string, map<string, map<string, map<string, timestamp>>>>"

#: What the documents hold after all updates, whatever batches these came in.
DOCUMENT_FIELDS_SQL = """
SELECT site, study, package, version, field, arg_max(value, seq) FILTER (value IS NOT NULL) AS value
FROM ledger_deltas GROUP BY site, study, package, version, field
"""


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``site, node`` of every stored document; none if nothing was ever stored."""
    text = T.StructType.fromDDL("value string, site string")
    docs = sink.if_present(lambda: spark.read.schema(text).text(path, wholetext=True), spark, text)
    return docs.select("site", F.from_json("value", NODE, TIMES).alias("node"))


def update_documents(spark: SparkSession, path: str, deltas: DataFrame) -> DataFrame:
    """Apply status updates to the documents under ``path``; return all fields they then have.

    Of several updates to a field the last by ``seq`` with a value counts. What the updates do
    not mention stays as it is, and only documents of sites that they mention are written. An
    absent document counts as empty. Applying the same updates again changes nothing.
    """
    last = F.max_by(F.when(F.col("value").isNotNull(), F.col("value")),
                    F.when(F.col("value").isNotNull(), F.col("seq")))
    new = sink.nest(deltas.groupBy("site", *LEVELS).agg(last.alias("node")), ["site", *LEVELS])
    old = read_documents(spark, path).withColumnRenamed("node", "old")
    changed = (new.join(old, "site", "left")
               .select("site", F.to_json(merged(F.col("old"), F.col("node"), len(LEVELS)), TIMES).alias("value")))
    # Written aside first: the documents are read from the place that they go to.
    ready = sink.write_table(changed, f"{new_run_dir(spark, 'documents')}/changed")
    (spark.read.parquet(ready).repartition("site").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("site").text(path))
    return document_fields(spark, path)


def document_fields(spark: SparkSession, path: str) -> DataFrame:
    """One row per field of the stored documents: site, study, package, version, field, value."""
    rows, keys = read_documents(spark, path), ["site"]
    for level in LEVELS:
        rows = rows.select(*keys, F.explode("node").alias(level, "node"))
        keys.append(level)
    return rows.withColumnRenamed("node", "value")
