"""Upload completeness and the tables a batch newly introduces.

Completeness is an equi-join of promised members with landed objects on
``(upload_id, path)`` plus a range condition on the landing delay, then one count per
batch. No per-file calls, no driver loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubeworks.functions import paths
from cubeworks.operators.routing import expected_members

ON_TIME_SECONDS = 300


def on_time_members(batches: DataFrame, objects: DataFrame,
                    window_seconds: int = ON_TIME_SECONDS) -> DataFrame:
    """Promised members with ``on_time`` and the latest on-time landing per member."""
    members = expected_members(batches)
    landed = objects.where(F.col("upload_id").isNotNull()).select("upload_id", "path", "modified")
    joined = members.join(landed, ["upload_id", "path"], "left")
    delay = F.unix_micros("modified") - F.unix_micros("uploaded_at")
    ok = (delay >= 0) & (delay < window_seconds * 1_000_000)
    return (joined.groupBy("upload_id", "member")
            .agg(F.bool_or(F.coalesce(ok, F.lit(False))).alias("on_time"),
                 F.max(F.when(ok, F.col("modified"))).alias("landed_at")))


def upload_completeness(batches: DataFrame, objects: DataFrame,
                        window_seconds: int = ON_TIME_SECONDS) -> DataFrame:
    """Per batch: promised outputs, how many landed on time, and whether it is complete."""
    per_member = on_time_members(batches, objects, window_seconds)
    counts = per_member.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("n_expected"),
        F.count(F.when(F.col("on_time"), F.lit(1))).alias("n_on_time"),
        F.max("landed_at").alias("landed_at"),
    )
    return (batches.select("upload_id", "site", "study", "version", "uploaded_at")
            .join(counts, "upload_id", "left")
            .select("upload_id", "site", "study", "version", "uploaded_at",
                    F.coalesce("n_expected", F.lit(0)).cast("long").alias("n_expected"),
                    F.coalesce("n_on_time", F.lit(0)).cast("long").alias("n_on_time"),
                    "landed_at")
            .withColumn("complete", F.col("n_on_time") == F.col("n_expected")))


def produced_tables(validated: DataFrame, routed: DataFrame, batches: DataFrame) -> DataFrame:
    """Tables that uploads actually produced, with the upload time: valid cubes and
    readable flat objects."""
    cubes = (validated.where("valid")
             .select(paths.aggregate_id(F.col("study"), F.col("package"), F.col("version"))
                     .alias("table_id"), "uploaded_at"))
    flats = (routed.where((F.col("kind") == "flat") & F.col("columns").isNotNull()
                          & F.col("upload_id").isNotNull())
             .join(batches.select("upload_id", "uploaded_at"), "upload_id")
             .select(paths.flat_id(F.col("study"), F.col("package"), F.col("site"),
                                   F.col("version")).alias("table_id"), "uploaded_at"))
    return cubes.unionByName(flats)


def new_packages(batches: DataFrame, produced: DataFrame) -> DataFrame:
    """Per batch, the expected tables no strictly earlier batch has already produced."""
    members = expected_members(batches)
    table_id = F.when(
        F.col("kind") == "flat",
        paths.flat_id(F.col("study"), F.col("package"), F.col("site"), F.col("version")),
    ).otherwise(paths.aggregate_id(F.col("study"), F.col("package"), F.col("version")))
    wanted = members.select("upload_id", "uploaded_at", table_id.alias("table_id")).distinct()
    first = produced.groupBy("table_id").agg(F.min("uploaded_at").alias("first_produced"))
    return (wanted.join(first, "table_id", "left")
            .where(F.col("first_produced").isNull()
                   | (F.col("first_produced") >= F.col("uploaded_at")))
            .select("upload_id", "table_id"))
