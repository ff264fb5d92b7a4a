"""The closed list of chart filter predicates, as Spark column expressions.

A filter is a ``(column, predicate name, value)`` triple. Filters inside a group are
AND-ed and groups are OR-ed. Values are passed as literals, never pasted into SQL
text, so a value may hold any character; LIKE wildcards and regular expressions keep
their meaning. A NULL column passes only ``isNull``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cubeworks import SENTINEL

# Predicate names by family.
LIKE_PREDICATES = ("strEq", "strContains", "strStartsWith", "strEndsWith")
NOT_LIKE_PREDICATES = ("strNotEq", "strNotContains", "strNotStartsWith", "strNotEndsWith")
REGEX_PREDICATES = ("matches", "notMatches")
CI_PREDICATES = ("strEqCI", "strContainsCI", "strStartsWithCI", "strEndsWithCI", "matchesCI")
NOT_CI_PREDICATES = ("strNotEqCI", "strNotContainsCI", "strNotStartsWithCI",
                     "strNotEndsWithCI", "notMatchesCI")
DATE_UNITS = ("day", "week", "month", "year")
DATE_PREDICATES = tuple(
    f"{form}{unit.capitalize()}{suffix}"
    for unit in DATE_UNITS
    for form, suffix in (("same", ""), ("same", "OrBefore"), ("same", "OrAfter"),
                         ("before", ""), ("after", ""))
)
BOOL_PREDICATES = ("isTrue", "isNotTrue", "isFalse", "isNotFalse")
NONE_PREDICATES = ("isNone", "isNotNone")
NULL_PREDICATES = ("isNull", "isNotNull")
NUMERIC_PREDICATES = ("eq", "ne", "gt", "gte", "lt", "lte")

STRING_PREDICATES = (LIKE_PREDICATES + NOT_LIKE_PREDICATES + REGEX_PREDICATES
                     + CI_PREDICATES + NOT_CI_PREDICATES)
ALL_PREDICATES = (STRING_PREDICATES + DATE_PREDICATES + BOOL_PREDICATES
                  + NONE_PREDICATES + NULL_PREDICATES + NUMERIC_PREDICATES)
# Predicates a sentinel value of the charted column cannot be judged by.
TYPED_PREDICATES = frozenset(DATE_PREDICATES + BOOL_PREDICATES + NUMERIC_PREDICATES)

_LIKE_WRAP = {"Eq": "{}", "Contains": "%{}%", "StartsWith": "{}%", "EndsWith": "%{}"}
_CI_WRAP = {"Eq": "(?iu)^(?:{})$", "Contains": "(?iu){}", "StartsWith": "(?iu)^(?:{})",
            "EndsWith": "(?iu)(?:{})$", "matches": "(?iu){}"}


@dataclass(frozen=True)
class Filter:
    """One predicate on one column."""

    column: str
    predicate: str
    value: Any = None

    def __post_init__(self):
        if self.predicate not in ALL_PREDICATES:
            raise ValueError(f"unknown filter predicate {self.predicate!r}")


FilterGroups = Sequence[Sequence[Filter]]


def as_groups(filters: Iterable | None) -> list[list[Filter]]:
    """Normalise filters: a list of lists is OR-ed groups, a flat list is one AND group."""
    filters = list(filters or [])
    if not filters:
        return []
    if not isinstance(filters[0], list):
        filters = [filters]
    return [[f if isinstance(f, Filter) else Filter(*f) for f in group] for group in filters]


def none_alias(predicate: str, value: Any, sentinel: str = SENTINEL) -> Any:
    """A string-predicate value of ``none`` (any case) stands for the missing-value sentinel."""
    if predicate in STRING_PREDICATES and isinstance(value, str) and value.lower() == "none":
        return sentinel
    return value


def _like_literal(value: str) -> str:
    # A backslash in a filter value is a literal character, not LIKE's escape.
    return value.replace("\\", "\\\\")


def _number(value: Any):
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, float)):
        return value
    text = str(value).strip()
    try:
        return int(text)
    except ValueError:
        return float(text)


def predicate_column(col: Column, dtype: T.DataType, predicate: str, value: Any,
                     sentinel: str = SENTINEL) -> Column:
    """The boolean expression of one predicate on one column of type ``dtype``."""
    value = none_alias(predicate, value, sentinel)
    text = col.cast("string")
    if predicate in LIKE_PREDICATES or predicate in NOT_LIKE_PREDICATES:
        kind = predicate.replace("strNot", "").replace("str", "")
        expr = text.like(_LIKE_WRAP[kind].format(_like_literal(str(value))))
        return ~expr if predicate in NOT_LIKE_PREDICATES else expr
    if predicate in REGEX_PREDICATES:
        expr = text.rlike(str(value))
        return ~expr if predicate == "notMatches" else expr
    if predicate in CI_PREDICATES or predicate in NOT_CI_PREDICATES:
        if predicate in ("matchesCI", "notMatchesCI"):
            kind = "matches"
        else:
            kind = predicate.replace("strNot", "").replace("str", "").replace("CI", "")
        expr = text.rlike(_CI_WRAP[kind].format(value))
        return ~expr if predicate in NOT_CI_PREDICATES else expr
    if predicate in DATE_PREDICATES:
        return _date_predicate(col, dtype, predicate, value)
    if predicate in BOOL_PREDICATES:
        b = col if isinstance(dtype, T.BooleanType) else col.try_cast("boolean")
        if predicate == "isTrue":
            return b
        if predicate == "isFalse":
            return ~b
        if predicate == "isNotTrue":
            return ~b.eqNullSafe(True) & col.isNotNull()
        return ~b.eqNullSafe(False) & col.isNotNull()
    if predicate == "isNone":
        return F.lower(text) == F.lit(sentinel.lower())
    if predicate == "isNotNone":
        return ~(F.lower(text) == F.lit(sentinel.lower()))
    if predicate == "isNull":
        return col.isNull()
    if predicate == "isNotNull":
        return col.isNotNull()
    if predicate in NUMERIC_PREDICATES:
        n = col if isinstance(dtype, T.NumericType) else col.try_cast("double")
        v = F.lit(_number(value))
        return {"eq": n == v, "ne": n != v, "gt": n > v, "gte": n >= v,
                "lt": n < v, "lte": n <= v}[predicate]
    raise ValueError(f"unknown filter predicate {predicate!r}")


def _as_timestamp(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return col.cast("timestamp")
    if isinstance(dtype, T.DateType):
        return col.cast("timestamp")
    return col.cast("string").try_cast("timestamp")


def _date_predicate(col: Column, dtype: T.DataType, predicate: str, value: Any) -> Column:
    unit = next(u for u in DATE_UNITS if u.capitalize() in predicate)
    t = _as_timestamp(col, dtype)
    v = F.date_trunc(unit, F.lit(str(value)).try_cast("timestamp"))
    # Day predicates compare the column as stored, without truncating it.
    left = t if unit == "day" else F.date_trunc(unit, t)
    if predicate.startswith("same") and predicate.endswith("OrBefore"):
        return left <= v
    if predicate.startswith("same") and predicate.endswith("OrAfter"):
        return left >= v
    if predicate.startswith("same"):
        return left == v
    if predicate.startswith("before"):
        return left < v
    return left > v


def is_sentinel(col: Column, sentinel: str = SENTINEL) -> Column:
    return F.lower(col.cast("string")) == F.lit(sentinel.lower())


def group_column(group: Sequence[Filter], dtypes: dict[str, T.DataType],
                 skip: frozenset[tuple[str, str]] = frozenset(),
                 sentinel: str = SENTINEL) -> Column:
    """AND of a group's predicates, leaving out ``(column, predicate)`` pairs in ``skip``.

    A group with nothing left is true.
    """
    expr = F.lit(True)
    for f in group:
        if (f.column, f.predicate) in skip:
            continue
        expr = expr & predicate_column(F.col(f.column), dtypes[f.column], f.predicate,
                                       f.value, sentinel)
    return expr


def groups_column(groups: FilterGroups, dtypes: dict[str, T.DataType],
                  charted: str | None = None, sentinel: str = SENTINEL) -> Column:
    """OR of the groups, with the missing-value rule for the charted column.

    Rows whose charted value is the sentinel skip date, boolean and numeric predicates
    on the charted column, in every group; ``isNone`` on it keeps only such rows.
    """
    if not groups:
        return F.lit(True)
    full = None
    reduced = None
    typed_on_chart = frozenset(
        (f.column, f.predicate) for g in groups for f in g
        if f.column == charted and f.predicate in TYPED_PREDICATES
    )
    for g in groups:
        g_full = group_column(g, dtypes, sentinel=sentinel)
        full = g_full if full is None else (full | g_full)
        g_red = group_column(g, dtypes, typed_on_chart, sentinel)
        reduced = g_red if reduced is None else (reduced | g_red)
    if not typed_on_chart:
        return full
    return F.when(is_sentinel(F.col(charted), sentinel), reduced).otherwise(full)
