"""Table writers for the work store.

Aggregates and flat tables are written partitioned by their identity, with dynamic
partition overwrite, so rewriting one package version replaces exactly that version
and a retried write leaves the same files. Tables are Parquet; every write is a
distributed job, nothing passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "overwrite") -> str:
    writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_aggregate(aggregate: DataFrame, path: str,
                    identity: Sequence[str] = ("study", "package", "version")) -> str:
    """Write merged aggregates, one partition per package version, rows grouped by level.

    Rows are rebalanced by package version first, so the number of files follows the size of
    the data: a small aggregate is one file, a large one is split over several tasks. Inside each file rows are sorted by ``_level``, so a chart's level filter skips
    row groups through Parquet statistics.
    """
    ordered = aggregate.hint("rebalance", *identity).sortWithinPartitions(*identity, "_level")
    return write_table(ordered, path, identity)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def if_present(read: Callable[[], DataFrame], spark: SparkSession, schema: T.StructType) -> DataFrame:
    """What ``read`` reads, or no rows of ``schema`` where nothing was written yet."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def nest(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fold ``node`` into maps by ``keys``, from the last to the second; one row per first key.

    Each level is folded with ``map_from_entries(collect_list(...))`` by its own groupBy, so a
    document is built up from the leaves one level per shuffle.
    """
    for depth in range(len(keys) - 1, 0, -1):
        entry = F.struct(F.coalesce(F.col(keys[depth]), F.lit("")).alias("k"), F.col("node").alias("v"))
        df = df.groupBy(*keys[:depth]).agg(F.map_from_entries(F.collect_list(entry)).alias("node"))
    return df


def write_nested_json(df: DataFrame, path: str, top_key: str, levels: Sequence[str],
                      leaf_columns: Sequence[str]) -> str:
    """Write a table as nested JSON documents, one line per ``top_key`` value.

    Each line is ``{"<top_key>": ..., "doc": {level1: {level2: {... leaf fields}}}}``.
    """
    keys = [top_key, *levels]
    nested = nest(df.select(*keys, F.struct(*leaf_columns).alias("node")), keys)
    nested.select(F.col(top_key), F.to_json(F.col("node")).alias("doc")).write.mode("overwrite").json(path)
    return path
