"""Charts over a small cube of made-up library loans, for every filter predicate.

The cube stores all roll-up levels of the loans. Since each loan has one value per dimension,
a chart with a filter must equal a plain count over the loans that pass it, which is what the
tests compare with.
"""

import re
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cubeworks import SENTINEL
from cubeworks.functions.predicates import ALL_PREDICATES, Filter
from cubeworks.operators import chart as C

DIMS = ["branch", "medium", "pages", "due", "renewed"]
#: count, then one value per dimension
LOANS = [
    (7, "Harbour", "Atlas", 312.0, "2024-02-26", True),
    (3, "Harbour", "atlas, large", 96.0, "2024-03-03", False),
    (11, "Mill Lane", "Novel", 540.0, "2024-03-04", False),
    (2, "Mill Lane", "Atlas", 312.0, "2023-12-31", True),
    (5, "Old Town", "Graphic novel", 96.0, "2024-01-01", False),
    (13, "Harbour", "Novel", 128.0, "2025-03-04", True),
]


@pytest.fixture(scope="module")
def cube(spark):
    cells = Counter()
    for cnt, *loan in LOANS:
        for r in range(len(DIMS) + 1):
            for keep in combinations(range(len(DIMS)), r):
                cells[tuple(v if i in keep else None for i, v in enumerate(loan))] += cnt
    rows = [(cnt, *cell) for cell, cnt in cells.items()]
    # Nine loans of unknown medium, stored at two levels only.
    rows += [(9, "Harbour", SENTINEL, None, None, None), (9, None, SENTINEL, None, None, None)]
    schema = "cnt long, branch string, medium string, pages double, due string, renewed boolean"
    return spark.createDataFrame(rows, schema).withColumn("site", F.lit(None).cast("string"))


def as_dict(df, key="value"):
    return {r[key]: r["cnt"] for r in df.collect()}


def count(passes, *by):
    """Loans that pass, counted by dimension."""
    out = Counter()
    for cnt, *values in LOANS:
        loan = dict(zip(DIMS, values, strict=True))
        if passes(loan):
            out[tuple(loan[b] for b in by) if len(by) > 1 else loan[by[0]]] += cnt
    return dict(out)


def text_cases():
    tests = {"strEq": lambda m, v: m == v, "strContains": lambda m, v: v in m,
             "strStartsWith": str.startswith, "strEndsWith": str.endswith,
             "matches": lambda m, v: re.search(v, m) is not None}
    for name, test in tests.items():
        value = {"strEq": "Atlas", "strContains": "tlas", "strStartsWith": "Nov",
                 "strEndsWith": "ovel", "matches": "^[AG].*l"}[name]
        yield name, value, lambda m, t=test, v=value: t(m, v)
        yield name + "CI", value.upper() if name != "matches" else value, (
            lambda m, t=test, v=value: t(m.lower(), v.lower()))


NEGATED = {"strEq": "strNotEq", "strContains": "strNotContains", "strStartsWith": "strNotStartsWith",
           "strEndsWith": "strNotEndsWith", "matches": "notMatches"}


@pytest.mark.parametrize("name,value,test", [pytest.param(*c, id=c[0]) for c in text_cases()])
def test_text_predicates(cube, name, value, test):
    out = C.chart(cube, "branch", filters=[Filter("medium", name, value)], dims=DIMS)
    assert as_dict(out) == count(lambda loan: test(loan["medium"]), "branch")
    base = name.removesuffix("CI")
    other = NEGATED[base] + ("CI" if name != base else "")
    out = C.chart(cube, "branch", filters=[Filter("medium", other, value),
                                           Filter("medium", "isNotNone")], dims=DIMS)
    assert as_dict(out) == count(lambda loan: not test(loan["medium"]), "branch")


def start_of(unit, day):
    return {"Day": day, "Week": day - timedelta(days=day.weekday()), "Month": day.replace(day=1),
            "Year": day.replace(month=1, day=1)}[unit]


@pytest.mark.parametrize("unit", ["Day", "Week", "Month", "Year"])
@pytest.mark.parametrize("value", ["2024-03-03", "2024-01-01"])
def test_date_predicates(cube, unit, value):
    pivot = start_of(unit, date.fromisoformat(value))
    tests = {f"same{unit}": lambda d: d == pivot, f"same{unit}OrBefore": lambda d: d <= pivot,
             f"same{unit}OrAfter": lambda d: d >= pivot, f"before{unit}": lambda d: d < pivot,
             f"after{unit}": lambda d: d > pivot}
    for name, test in tests.items():
        out = C.chart(cube, "branch", filters=[Filter("due", name, value)], dims=DIMS)
        assert as_dict(out) == count(
            lambda loan, t=test: t(start_of(unit, date.fromisoformat(loan["due"]))), "branch"), name


@pytest.mark.parametrize("name,test", [
    ("isTrue", lambda x: x), ("isNotTrue", lambda x: not x),
    ("isFalse", lambda x: not x), ("isNotFalse", lambda x: x)])
def test_boolean_predicates(cube, name, test):
    out = C.chart(cube, "branch", filters=[Filter("renewed", name)], dims=DIMS)
    assert as_dict(out) == count(lambda loan: test(loan["renewed"]), "branch")


@pytest.mark.parametrize("name,test", [
    ("eq", lambda x: x == 312), ("ne", lambda x: x != 312), ("gt", lambda x: x > 312),
    ("gte", lambda x: x >= 312), ("lt", lambda x: x < 312), ("lte", lambda x: x <= 312)])
def test_number_predicates(cube, name, test):
    out = C.chart(cube, "branch", filters=[Filter("pages", name, 312)], dims=DIMS)
    assert as_dict(out) == count(lambda loan: test(loan["pages"]), "branch")


def test_rolled_up_and_missing_values(cube):
    def chart(name, column="medium"):
        return as_dict(C.chart(cube, "branch", filters=[Filter(column, name)], dims=DIMS))
    everything = {"Harbour": 23, "Mill Lane": 13, "Old Town": 5}
    assert as_dict(C.chart(cube, "branch", dims=DIMS)) == everything
    assert chart("isNull", "renewed") == everything
    assert chart("isNotNull", "renewed") == everything
    assert chart("isNone") == {"Harbour": 9}
    assert chart("isNotNone") == everything


def test_and_or_groups(cube):
    groups = [[Filter("medium", "strEq", "Atlas"), Filter("pages", "eq", 312)],
              [Filter("medium", "strEq", "Novel"), Filter("pages", "lt", 200)]]
    assert as_dict(C.chart(cube, "branch", filters=groups, dims=DIMS)) == {"Harbour": 20, "Mill Lane": 2}


def test_alternatives_match_whole_values_only(cube):
    out = C.chart(cube, "medium", filters=[Filter("medium", "strEqCI", "novel|atlas")], dims=DIMS)
    assert as_dict(out) == {"Novel": 24, "Atlas": 9}


def test_stratified_totals_and_series(cube):
    out = C.chart_totals(cube, "branch", "renewed", dims=DIMS)
    got = {(r.stratum, r.value): (r.cnt, r.total) for r in out.collect()}
    assert got == {("True", "Harbour"): (20, 23), ("False", "Harbour"): (3, 23),
                   ("True", "Mill Lane"): (2, 13), ("False", "Mill Lane"): (11, 13),
                   ("False", "Old Town"): (5, 5)}
    series = C.chart_series(out).collect()
    assert {r.total_count for r in series} == {41}
    assert {r.row_count for r in series} == {5}


def test_missing_bucket_skips_date_predicates(spark):
    rows = [(3, "2024-02-01"), (4, "2023-05-01"), (5, "<None>"), (6, "not a date")]
    agg = spark.createDataFrame(rows, "cnt long, month string").withColumn(
        "site", F.lit(None).cast("string"))
    out = C.chart(agg, "month", filters=[Filter("month", "sameMonthOrAfter", "2024-01-01")],
                  dims=["month"])
    assert as_dict(out) == {"2024-02-01": 3, "<None>": 5}


def test_like_values_keep_wildcards_and_literal_backslash(spark):
    rows = [(1, "a%b"), (2, "axb"), (3, "a\\b"), (4, "A_B")]
    agg = spark.createDataFrame(rows, "cnt long, v string").withColumn("site", F.lit(None).cast("string"))

    def hits(pred, value):
        return as_dict(C.chart(agg, "v", filters=[Filter("v", pred, value)], dims=["v"]))
    assert hits("strEq", "a%b") == {"a%b": 1, "axb": 2, "a\\b": 3}
    assert hits("strEq", "a\\b") == {"a\\b": 3}
    assert hits("strNotEq", "a_b") == {"A_B": 4}


def test_unknown_predicate_and_wrong_columns_rejected(cube):
    assert len(ALL_PREDICATES) == 54
    with pytest.raises(ValueError):
        Filter("x", "startsWith", "a")
    with pytest.raises(ValueError):
        C.chart(cube, "branch", "branch", dims=DIMS)
    with pytest.raises(ValueError):
        C.chart(cube, "branch", filters=[Filter("cnt", "gt", 1)], dims=DIMS)
