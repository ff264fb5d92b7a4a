"""Dashboard charts read straight from a merged aggregate's stored subtotals.

A chart picks one stored level of the cube: the charted column and the stratifier
present, filter columns present (or rolled up when filtered only by ``isNull``), every
other dimension rolled up, and ``site`` rolled up unless the chart is by site. A finer
level is never summed into a coarser one, because one subject may sit in several
categories. Only a filter on an uncharted column needs a ``groupBy``; otherwise each
value's stored row is returned as is.

When the aggregate carries the ``_level`` bitmask (see ``merge.level_column``) the level
choice is also a filter on ``_level``, which prunes files and row groups at the scan.
Several charts over one aggregate (``chart_variants``) share one scan and one shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cubeworks import SENTINEL
from cubeworks.functions.predicates import Filter, as_groups, groups_column

SITE = "site"


def label(col: Column, dtype: T.DataType) -> Column:
    """Display text of a stratum: dates as YYYY-MM-DD, booleans as True and False."""
    if isinstance(dtype, T.BooleanType):
        return F.when(col, F.lit("True")).when(~col, F.lit("False"))
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


class ChartSpec:
    """One chart: charted column, optional stratifier, filter groups and level reading."""

    def __init__(self, column: str, stratifier: str | None = None, filters=None,
                 levels: str = "single"):
        if levels not in ("single", "mixed"):
            raise ValueError("levels must be 'single' or 'mixed'")
        self.column = column
        self.stratifier = stratifier
        self.groups: list[list[Filter]] = as_groups(filters)
        self.levels = levels

    def filter_columns(self) -> list[str]:
        seen: list[str] = []
        for g in self.groups:
            for f in g:
                if f.column not in seen:
                    seen.append(f.column)
        return seen

    def hidden_columns(self) -> list[str]:
        shown = {self.column, self.stratifier}
        return [c for c in self.filter_columns() if c not in shown]

    def check(self, dims: Sequence[str], measure: str) -> None:
        allowed = set(dims) | {SITE}
        if self.column not in dims:
            raise ValueError(f"cannot chart {self.column!r}: not a dimension")
        if self.stratifier is not None:
            if self.stratifier not in allowed:
                raise ValueError(f"cannot stratify by {self.stratifier!r}")
            if self.stratifier == self.column:
                raise ValueError("charted column and stratifier must differ")
        for c in self.filter_columns():
            if c == measure or c not in allowed:
                raise ValueError(f"cannot filter on {c!r}")

    def level(self, dims: Sequence[str], use_level: bool = False) -> tuple[Column, list[int]]:
        """The slice condition and the ``_level`` masks it admits.

        With ``use_level`` the condition is written on the stored ``_level`` bitmask
        alone (it encodes which dimensions are present), so the scan reads only the
        columns the chart shows or filters.
        """
        present = {self.column}
        if self.stratifier and self.stratifier != SITE:
            present.add(self.stratifier)
        fixed_null: set[str] = set()
        free: list[str] = []
        for c in self.filter_columns():
            if c in present or c == SITE:
                continue
            if self.levels == "mixed":
                free.append(c)
            elif all(f.predicate == "isNull" for g in self.groups for f in g if f.column == c):
                fixed_null.add(c)
            else:
                present.add(c)
        cond = F.col(SITE).isNotNull() if self.stratifier == SITE else F.col(SITE).isNull()
        base = sum(1 << i for i, d in enumerate(dims) if d in present)
        free_bits = [1 << dims.index(c) for c in free]
        masks = sorted({base + sum(b for b, on in zip(free_bits, pick) if on)
                        for pick in product([False, True], repeat=len(free_bits))})
        if use_level:
            return cond & F.col("_level").isin(masks), masks
        for d in dims:
            if d in free:
                continue
            cond = cond & (F.col(d).isNotNull() if d in present else F.col(d).isNull())
        return cond, masks


def _dims_of(aggregate: DataFrame, dims: Sequence[str] | None, measure: str) -> list[str]:
    if dims is not None:
        return list(dims)
    skip = {measure, SITE, "_level", "study", "package", "version"}
    return [c for c in aggregate.columns if c not in skip]


def chart_variants(aggregate: DataFrame, variants: Mapping[str, ChartSpec],
                   dims: Sequence[str] | None = None, measure: str = "cnt",
                   sentinel: str = SENTINEL, tag: str = "predicate") -> DataFrame:
    """Several charts over one aggregate in a single pass.

    Returns ``tag, [stratum,] value, cnt``: one row per chart, stratum and value that has
    passing rows. All variants must agree on whether they are stratified.
    """
    dims = _dims_of(aggregate, dims, measure)
    dtypes = {f.name: f.dataType for f in aggregate.schema.fields}
    specs = list(variants.items())
    stratifiers = {s.stratifier for _, s in specs}
    if len(stratifiers) != 1:
        raise ValueError("all variants must share one stratifier")
    stratifier = stratifiers.pop()
    use_level = "_level" in aggregate.columns
    keep = None
    tags = []
    all_masks: set[int] = set()
    aggregate_needed = False
    for name, spec in specs:
        spec.check(dims, measure)
        cond, masks = spec.level(dims, use_level)
        all_masks.update(masks)
        passing = cond & groups_column(spec.groups, dtypes, spec.column, sentinel)
        keep = cond if keep is None else (keep | cond)
        tags.append(F.when(passing, F.lit(name)))
        aggregate_needed = aggregate_needed or bool(spec.hidden_columns()) or len(specs) > 1
    rows = aggregate
    if use_level:
        # A plain IN on the partition/row-group column, pushed into the scan.
        rows = rows.where(F.col("_level").isin(sorted(all_masks)))
    rows = rows.where(keep)
    out = [F.explode(F.filter(F.array(*tags), lambda t: t.isNotNull())).alias(tag)]
    if stratifier is not None:
        out.append(label(F.col(stratifier), dtypes[stratifier]).alias("stratum"))
    column = specs[0][1].column
    out += [F.col(column).cast("string").alias("value"), F.col(measure)]
    rows = rows.select(*out)
    keys = [tag] + (["stratum"] if stratifier is not None else []) + ["value"]
    if aggregate_needed:
        rows = rows.groupBy(*keys).agg(F.sum(measure).cast("long").alias(measure))
    return rows.select(*keys, measure)


def chart(aggregate: DataFrame, column: str, stratifier: str | None = None, filters=None,
          levels: str = "single", dims: Sequence[str] | None = None, measure: str = "cnt",
          sentinel: str = SENTINEL) -> DataFrame:
    """``[stratum,] value, cnt`` for one chart, ordered by stratum then value."""
    spec = ChartSpec(column, stratifier, filters, levels)
    out = chart_variants(aggregate, {"chart": spec}, dims, measure, sentinel).drop("predicate")
    order = (["stratum"] if stratifier is not None else []) + ["value"]
    return out.orderBy(*order)


def chart_totals(aggregate: DataFrame, column: str, stratifier: str, filters=None,
                 levels: str = "single", dims: Sequence[str] | None = None,
                 measure: str = "cnt", sentinel: str = SENTINEL) -> DataFrame:
    """A stratified chart with each value's percentage denominator.

    ``total`` comes from the unstratified level, not from adding strata; a filter on the
    stratifier turns it into the sum of the passing strata.
    """
    strat = chart(aggregate, column, stratifier, filters, levels, dims, measure, sentinel)
    flat = chart(aggregate, column, None, filters, levels, dims, measure, sentinel)
    totals = flat.select("value", F.col(measure).alias("total"))
    return (strat.join(totals, "value", "left")
            .select("stratum", "value", measure, "total")
            .orderBy("stratum", "value"))


def chart_series(with_totals: DataFrame, measure: str = "cnt") -> DataFrame:
    """Shape a stratified chart with totals for the dashboard: rows nested per stratum.

    ``row_count`` is the number of stratified rows; ``total_count`` the sum of the
    unstratified totals over the distinct charted values. Both repeat on every row.
    """
    nested = with_totals.groupBy("stratum").agg(
        F.array_sort(F.collect_list(F.struct(F.col("value"), F.col(measure).alias(measure))))
        .alias("rows"))
    row_count = with_totals.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
    total_count = (with_totals.select("value", "total").distinct()
                   .agg(F.sum("total").cast("long").alias("total_count")))
    # Both sides are global aggregates of exactly one row; attaching them broadcasts
    # one row, never the chart.
    stats = row_count.withColumn("_one", F.lit(1)).join(
        total_count.withColumn("_one", F.lit(1)), "_one")
    return (nested.withColumn("_one", F.lit(1)).join(F.broadcast(stats), "_one")
            .select("stratum", "rows", "row_count", "total_count")
            .orderBy("stratum"))
