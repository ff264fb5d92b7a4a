"""Versions of a published store, and which one is served.

Publishing and maintenance never change a written table. Each writes the tables it changed to
a folder of its own, together with small tables that describe the whole store from then on
(``aggregate_index``, ``validated``, ``contributions``, ``profiles``, ``catalog``,
``study_catalog``), and then appends one row to ``served/``. Readers follow the newest row, so
charts, exports and catalogs switch to the new state at once, and a job that fails half way
changes nothing. One maintenance job works on a store at a time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cubeworks.plans.workspace import FAMILIES
from cubeworks.session import new_run_dir
from cubeworks.sources.tables import SCHEMAS

FAMILY_NAMES = {"cube": "encounter", "annotated_cube": "diagnosis"}
AGGREGATE_KEY = ["study", "package", "version"]
POINTER = "number long, folder string, base string"


def serve(spark: SparkSession, store: str, folder: str, base: str, number: int = 1) -> str:
    """Make ``folder`` the served version; ``base`` holds the listing and the flat tables."""
    (spark.createDataFrame([(number, folder, base)], POINTER).coalesce(1)
     .write.mode("append").parquet(f"{store}/served"))
    return store


def served_version(spark: SparkSession, store: str) -> T.Row:
    """Number, folder and base of the version that readers of ``store`` get."""
    rows = spark.read.schema(POINTER).parquet(f"{store}/served")
    return rows.agg(F.max_by(F.struct("number", "folder", "base"), "number").alias("v")).first()["v"]


def fork(spark: SparkSession, store: str, name: str) -> str:
    """A new store that serves the present version of ``store``; no data is copied.

    Orders tried on the fork leave the original as it is.
    """
    now = served_version(spark, store)
    return serve(spark, new_run_dir(spark, name), now["folder"], now["base"], now["number"])


def aggregate_schema(kind: str) -> T.StructType:
    """Schema of a written aggregate, identity columns as text."""
    table, dims = FAMILIES[kind]
    cells = {f.name: f for f in SCHEMAS[table].fields}
    fields = [T.StructField("site", T.StringType()), T.StructField("cnt", T.LongType())]
    fields += [cells[d] for d in dims]
    fields += [T.StructField("_level", T.IntegerType())]
    fields += [T.StructField(c, T.StringType()) for c in AGGREGATE_KEY]
    return T.StructType(fields)


def read_aggregate(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """One family of aggregates as written to ``folder``; the explicit schema keeps versions
    such as ``099`` as text."""
    _, dims = FAMILIES[kind]
    df = spark.read.schema(aggregate_schema(kind)).parquet(
        f"{folder}/aggregates/{FAMILY_NAMES[kind]}")
    return df.select(*AGGREGATE_KEY, "site", "cnt", *dims, "_level")


def aggregate_index(contributions: DataFrame, folder: str) -> DataFrame:
    """Where each aggregate that ``contributions`` feed lies."""
    return (contributions.select("kind", *AGGREGATE_KEY).distinct()
            .withColumn("folder", F.lit(folder)))


def served_aggregate(spark: SparkSession, store: str, kind: str) -> DataFrame:
    """The aggregates of one family that ``store`` serves now.

    They lie in the folder of the first publication and of each later order that rebuilt some;
    the index says which folder counts for a package version.
    """
    index = (spark.read.parquet(f"{served_version(spark, store)['folder']}/aggregate_index")
             .where(F.col("kind") == kind))
    parts = [read_aggregate(spark, row["folder"], kind)
             .join(index.where(F.col("folder") == row["folder"]), AGGREGATE_KEY, "left_semi")
             for row in index.select("folder").distinct().collect()]
    if not parts:
        _, dims = FAMILIES[kind]
        return (spark.createDataFrame([], aggregate_schema(kind))
                .select(*AGGREGATE_KEY, "site", "cnt", *dims, "_level"))
    return reduce(DataFrame.unionByName, parts)
