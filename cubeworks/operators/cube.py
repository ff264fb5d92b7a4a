"""Building a site cube from row-level data, the input a site uploads.

Each dimension's missing values become the sentinel text first, so that NULL in the
result means only "rolled up". The levels are all subsets of the dimensions or an explicit
list of grouping sets, since N dimensions have 2^N of them. Optional small-cell suppression
drops cells under a minimum count, as sites do before uploading.

Distinct subjects can't be rolled up from finer counts, and counting them level by level would
shuffle every record once per level. Instead each subject's distinct cells are gathered once, and
each cell is marked with the dimensions that it has in common with the cells before it. These say
at which levels the subject is counted already. So subjects with the same cell and marks are added
up first, and only their sums are rolled up to all levels.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubeworks import SENTINEL


def levels_of(dims: Sequence[str]) -> list[tuple[str, ...]]:
    """All subsets of ``dims``, the whole set first."""
    return [kept for n in range(len(dims), -1, -1) for kept in combinations(dims, n)]


def count_subjects(rows: DataFrame, subject: str, dims: Sequence[str], levels: Sequence[Sequence[str]],
                   by: Sequence[str] = (), measure: str = "cnt") -> DataFrame:
    """Distinct ``subject`` values per cell of every level, separately for each value of ``by``.

    Rows without a subject are left out. A subject's cells fit in one row, as there are no more
    of them than cells in the finest level, however many rows it has.
    """
    bits = {d: 1 << i for i, d in enumerate(dims)}
    cells = (rows.where(F.col(subject).isNotNull()).groupBy(*by, subject)
             .agg(F.collect_set(F.struct(*dims)).alias("cells")))

    def in_common(cell: Column, other: Column) -> Column:
        return sum((F.when(cell[d].eqNullSafe(other[d]), F.lit(bit)).otherwise(F.lit(0))
                    for d, bit in bits.items()), F.lit(0))

    def marked(cell: Column, at: Column) -> Column:
        before = F.transform(F.slice("cells", F.lit(1), at), lambda other: in_common(cell, other))
        return F.struct(*[cell[d].alias(d) for d in dims], F.array_sort(F.array_distinct(before)).alias("met"))

    finest = (cells.select(*by, F.explode(F.transform("cells", marked)).alias("cell")).select(*by, "cell.*")
              .groupBy(*by, *dims, "met").agg(F.count("*").alias(measure)))
    # A subject counts in a cell of a level unless an earlier cell has all dimensions of the level in common.
    every = F.array(*[F.struct(F.lit(",".join(kept)).alias("level"), F.lit(sum(bits[d] for d in kept)).alias("kept"))
                      for kept in levels])
    new = F.filter(every, lambda level: ~F.exists(
        "met", lambda mark: mark.bitwiseAND(level["kept"]) == level["kept"]))
    rolled = finest.select(*by, measure, *dims, F.explode(new).alias("at")).select(
        *by, measure, "at.level", *[F.when(F.col("at.kept").bitwiseAND(F.lit(bit)) != 0, F.col(d)).alias(d)
                                    for d, bit in bits.items()])
    return (rolled.groupBy(*by, "level", *dims).agg(F.sum(measure).alias(measure))
            .select(*by, measure, *dims))


def build_cube(rows: DataFrame, dims: Sequence[str], distinct_of: str | None = None,
               grouping_sets: Sequence[Sequence[str]] | None = None,
               min_cell: int | None = None, measure: str = "cnt",
               sentinel: str = SENTINEL) -> DataFrame:
    """``cnt`` plus the dimensions: rows counted (or distinct non-null ``distinct_of``
    values) per roll-up level."""
    filled = rows.select(
        *[F.coalesce(F.col(d).cast("string"), F.lit(sentinel)).alias(d) for d in dims],
        *([F.col(distinct_of)] if distinct_of else []))
    if distinct_of:
        levels = grouping_sets if grouping_sets is not None else levels_of(dims)
        out = count_subjects(filled, distinct_of, dims, levels, measure=measure)
    else:
        grouped = (filled.groupingSets([list(s) for s in grouping_sets], *dims) if grouping_sets
                   else filled.cube(*dims))
        out = grouped.agg(F.count("*").alias(measure)).select(measure, *dims)
    if min_cell is not None:
        out = out.where(F.col(measure) >= min_cell)
    return out
