"""Cross-site merge of count cubes.

The chosen files' rows are shuffled once, on their cell without the site. Both sums then need
no further exchange: ``cnt`` per site, and from those sums the all-sites rows (``site``
null). Rolled-up (NULL) dimensions stay NULL and group together. Stored subtotals are never
recomputed from finer rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY_PREFIX = ["study", "package", "version"]


def level_column(dims: Sequence[str]):
    """Bitmask of the dimensions present (not rolled up): bit i is ``dims[i]``.

    Stored with an aggregate so a chart reads only the rows of one level.
    """
    expr = F.lit(0)
    for i, d in enumerate(dims):
        expr = expr + F.when(F.col(d).isNotNull(), F.lit(1 << i)).otherwise(F.lit(0))
    return expr.cast("int")


# Most contribution rows a merge broadcasts: one row per site and package version, a
# few dozen bytes each, so this bound keeps the broadcast well under 100 MB.
BROADCAST_CONTRIBUTIONS = 1_000_000


def contributed_cells(cells: DataFrame, contributions: DataFrame, kind: str | None = None,
                      contribution_rows: int | None = None) -> DataFrame:
    """Cell rows of the contributing files, tagged with their package identity and site.

    ``contributions`` has one row per site and package version. When its measured row
    count (``contribution_rows``) is within ``BROADCAST_CONTRIBUTIONS`` it is broadcast
    and the cells are never shuffled for the join; otherwise (or when unknown) both
    sides are shuffled on ``file_id`` and the cell table is never broadcast.
    """
    chosen = contributions
    if kind is not None:
        chosen = chosen.where(F.col("kind") == kind)
    chosen = chosen.select("file_id", "study", "package", "version", "site")
    if contribution_rows is not None and contribution_rows <= BROADCAST_CONTRIBUTIONS:
        return cells.join(F.broadcast(chosen), "file_id", "inner")
    return cells.hint("shuffle_merge").join(chosen, "file_id", "inner")


def union_sites(frames: Sequence[DataFrame], schema) -> DataFrame:
    """Union per-site (or per-file) frames by column name into one schema.

    Each frame is cast to the target types first; a frame missing a column is an error
    rather than a silent NULL, because NULL in a cube means "rolled up".
    """
    out = None
    for frame in frames:
        missing = [f.name for f in schema.fields if f.name not in frame.columns]
        if missing:
            raise ValueError(f"frame lacks columns {missing}")
        cast = frame.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        out = cast if out is None else out.unionByName(cast)
    return out


def merge_cubes(tagged: DataFrame, dims: Sequence[str], measure: str = "cnt",
                keys: Sequence[str] = KEY_PREFIX) -> DataFrame:
    """Sum ``measure`` per package version, site (and all sites) and dimensions."""
    cell = [*keys, *dims]
    total = F.sum(measure).cast("long").alias(measure)
    sites = tagged.repartition(*cell).groupBy(*cell, "site").agg(total)
    everyone = sites.groupBy(*cell).agg(total).withColumn("site", F.lit(None).cast(tagged.schema["site"].dataType))
    return sites.unionByName(everyone).select(*keys, "site", measure, *dims)


def with_level(aggregate: DataFrame, dims: Sequence[str]) -> DataFrame:
    return aggregate.withColumn("_level", level_column(dims))


def order_for_export(df: DataFrame, dims: Sequence[str], measure: str = "cnt") -> list:
    """Export order: count descending, site descending with NULL first, then dimensions."""
    return ([F.col(measure).desc_nulls_first(), F.col("site").desc_nulls_first()]
            + [F.col(d).asc_nulls_first() for d in dims])
