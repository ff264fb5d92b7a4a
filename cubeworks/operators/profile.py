"""Column profiles: logical type and distinct non-null count of every column of a table.

The table is unpivoted into ``(table_id, column, value)`` rows once, so one distinct
aggregation covers all columns of all tables in two shuffles, with map-side partial
aggregation. The approximate variant keeps a mergeable HLL sketch per group instead
of the exact distinct set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubeworks.functions.types import is_measure, logical_type

PROFILE_COLUMNS = ["table_id", "column", "type", "distinct_values_count"]
HLL_LG_K = 14


def _long_values(df: DataFrame, id_col: str, columns: Sequence[str]) -> DataFrame:
    types = {f.name: f.dataType for f in df.schema.fields}
    cells = F.array(*[
        F.struct(
            F.lit(c).alias("column"),
            F.lit(logical_type(c, types[c])).alias("type"),
            (F.lit(None).cast("string") if is_measure(c) else F.col(c).cast("string")).alias("value"),
        )
        for c in columns
    ])
    return (df.select(F.col(id_col).alias("table_id"), F.explode(cells).alias("c"))
            .select("table_id", "c.column", "c.type", "c.value"))


def profile_columns(df: DataFrame, id_col: str, columns: Sequence[str]) -> DataFrame:
    """``table_id, column, type, distinct_values_count``; the count is null for ``cnt*``."""
    counts = (_long_values(df, id_col, columns)
              .groupBy("table_id", "column", "type")
              .agg(F.count_distinct("value").alias("n")))
    return counts.select(
        "table_id", "column", "type",
        F.when(F.col("column").startswith("cnt"), F.lit(None).cast("long"))
        .otherwise(F.col("n").cast("long")).alias("distinct_values_count"))


def profile_columns_approx(df: DataFrame, id_col: str, columns: Sequence[str],
                           lg_k: int = HLL_LG_K) -> DataFrame:
    """As ``profile_columns`` with an HLL estimate (``distinct_values_approx``).

    The sketch counts small sets exactly (list mode) and has a relative standard error
    of about 1.04 / sqrt(2^lg_k) above that: under 1 % with the default.
    """
    sketches = (_long_values(df, id_col, columns)
                .groupBy("table_id", "column", "type")
                .agg(F.hll_sketch_agg(F.col("value"), lg_k).alias("sketch")))
    return sketches.select(
        "table_id", "column", "type",
        F.when(F.col("column").startswith("cnt"), F.lit(None).cast("double"))
        .otherwise(F.hll_sketch_estimate("sketch").cast("double"))
        .alias("distinct_values_approx"))


def table_totals(df: DataFrame, id_col: str, measure: str | None) -> DataFrame:
    """Per table: the largest count of an aggregate (its all-sites top row), or the
    number of rows of a flat table when ``measure`` is None."""
    total = F.max(measure) if measure else F.count(F.lit(1))
    return df.groupBy(F.col(id_col).alias("table_id")).agg(total.cast("long").alias("total"))
