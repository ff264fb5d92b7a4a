"""Dashboard chart requests over a published aggregate.

Each function answers one kind of dashboard request for one package version. The
aggregate is read from the published store (``uploads.published_store``), so a chart
scans one package version's partition and, through the stored ``_level`` column, only
the row groups of the levels it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeworks.functions.predicates import (
    BOOL_PREDICATES, CI_PREDICATES, NONE_PREDICATES, NOT_CI_PREDICATES, NOT_LIKE_PREDICATES,
    NULL_PREDICATES, NUMERIC_PREDICATES, Filter,
)
from cubeworks.operators import chart as chart_ops
from cubeworks.plans.served import served_aggregate
from cubeworks.plans.uploads import published_store

ENCOUNTERS = ("core", "count_encounter", "003")
DIAGNOSES = ("core", "count_dx", "003")


def package_aggregate(spark: SparkSession, base_dir: str, package=ENCOUNTERS,
                      kind: str = "cube") -> DataFrame:
    """The published aggregate of one package version (study, package, version)."""
    study, name, version = package
    agg = served_aggregate(spark, published_store(spark, base_dir), kind)
    return (agg.where((F.col("study") == study) & (F.col("package") == name)
                      & (F.col("version") == version))
            .drop("study", "package", "version"))


def _variants(spark, base_dir, column, filter_column, predicates, package=ENCOUNTERS):
    agg = package_aggregate(spark, base_dir, package)
    specs = {name: chart_ops.ChartSpec(column, None, [Filter(filter_column, name, value)])
             for name, value in predicates}
    return chart_ops.chart_variants(agg, specs).orderBy("predicate", "value")


def chart_counts(spark: SparkSession, base_dir: str, column: str = "enc_class") -> DataFrame:
    """Count per value of one dimension, from the all-sites subtotals."""
    return chart_ops.chart(package_aggregate(spark, base_dir), column)


def chart_hidden_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """enc_class filtered on gender LIKE 'female': sums the passing gender rows."""
    return chart_ops.chart(package_aggregate(spark, base_dir), "enc_class",
                           filters=[Filter("gender", "strEq", "female")])


def chart_stratified(spark: SparkSession, base_dir: str) -> DataFrame:
    """enc_class by race: the stored count of each stratum and value."""
    return chart_ops.chart(package_aggregate(spark, base_dir), "enc_class", "race")


def chart_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """enc_class by race with each value's unstratified total."""
    return chart_ops.chart_totals(package_aggregate(spark, base_dir), "enc_class", "race")


def chart_stratified_filtered(spark: SparkSession, base_dir: str) -> DataFrame:
    """enc_class by known race, with totals over the races that pass the filter only."""
    return chart_ops.chart_totals(package_aggregate(spark, base_dir), "enc_class", "race",
                                  filters=[Filter("race", "isNotNone")])


def chart_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """enc_class by race nested per stratum, with row and total counts."""
    return chart_ops.chart_series(chart_totals(spark, base_dir))


def chart_by_site(spark: SparkSession, base_dir: str) -> DataFrame:
    """gender stratified by site: each site's stored contribution."""
    return chart_ops.chart(package_aggregate(spark, base_dir), "gender", "site")


OR_GROUPS = [
    [Filter("gender", "strEq", "female"), Filter("inpatient", "isTrue")],
    [Filter("gender", "strEq", "male"), Filter("age", "gte", 60)],
]


def chart_or_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """enc_class under two OR-ed filter groups, read from one stored level."""
    return chart_ops.chart(package_aggregate(spark, base_dir), "enc_class", filters=OR_GROUPS)


def chart_mixed_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same filter groups summed over every level the filter columns allow."""
    return chart_ops.chart(package_aggregate(spark, base_dir), "enc_class", filters=OR_GROUPS,
                           levels="mixed")


def chart_missing_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    """visit_month from 2024-01 on, keeping the missing-value bucket."""
    return chart_ops.chart(package_aggregate(spark, base_dir), "visit_month",
                           filters=[Filter("visit_month", "sameMonthOrAfter", "2024-01-01")])


def chart_none_alias(spark: SparkSession, base_dir: str) -> DataFrame:
    """enc_class where gender strEq 'None', which means the missing-value sentinel."""
    return chart_ops.chart(package_aggregate(spark, base_dir), "enc_class",
                           filters=[Filter("gender", "strEq", "None")])


def chart_filter_like(spark: SparkSession, base_dir: str) -> DataFrame:
    return _variants(spark, base_dir, "enc_class", "race", [
        ("strEq", "White"), ("strContains", "Islander"), ("strStartsWith", "Am%"),
        ("strEndsWith", "Asian")])


def chart_filter_not_like(spark: SparkSession, base_dir: str) -> DataFrame:
    values = ["White", "or", "A", "Other"]
    return _variants(spark, base_dir, "enc_class", "race", list(zip(NOT_LIKE_PREDICATES, values)))


def chart_filter_regex(spark: SparkSession, base_dir: str) -> DataFrame:
    return _variants(spark, base_dir, "enc_class", "race", [
        ("matches", "^(White|Asian)$"), ("notMatches", "an")])


def chart_filter_ci(spark: SparkSession, base_dir: str) -> DataFrame:
    values = ["white", "ISLAND", "black", "NATIVE", "AS(IAN)?"]
    return _variants(spark, base_dir, "enc_class", "race", list(zip(CI_PREDICATES, values)))


def chart_filter_not_ci(spark: SparkSession, base_dir: str) -> DataFrame:
    values = ["WHITE", "AMERICAN", "other", "asian", "WHITE|ASIAN"]
    return _variants(spark, base_dir, "enc_class", "race", list(zip(NOT_CI_PREDICATES, values)))


def chart_dx_display(spark: SparkSession, base_dir: str) -> DataFrame:
    """Diagnosis codes whose display contains 'ÜBERLASTUNG' in any letter case."""
    agg = package_aggregate(spark, base_dir, DIAGNOSES, kind="annotated_cube")
    return chart_ops.chart(agg, "code",
                           filters=[Filter("code_display", "strContainsCI", "ÜBERLASTUNG")])


def chart_filter_none(spark: SparkSession, base_dir: str) -> DataFrame:
    return _variants(spark, base_dir, "enc_class", "gender", [(p, None) for p in NONE_PREDICATES])


def _date_chart(spark, base_dir, unit, dates):
    names = [f"same{unit}", f"same{unit}OrBefore", f"same{unit}OrAfter", f"before{unit}",
             f"after{unit}"]
    return _variants(spark, base_dir, "enc_class", "visit_month", list(zip(names, dates)))


def chart_filter_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return _date_chart(spark, base_dir, "Day",
                       ["2024-03-01", "2023-06-01", "2025-06-01", "2023-03-01", "2025-10-01"])


def chart_filter_week(spark: SparkSession, base_dir: str) -> DataFrame:
    return _date_chart(spark, base_dir, "Week",
                       ["2024-02-29", "2023-06-07", "2025-05-28", "2023-03-01", "2025-09-30"])


def chart_filter_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return _date_chart(spark, base_dir, "Month",
                       ["2024-03-15", "2023-06-30", "2025-06-02", "2023-03-31", "2025-10-01"])


def chart_filter_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return _date_chart(spark, base_dir, "Year",
                       ["2024-07-04", "2023-12-31", "2025-01-01", "2024-06-01", "2024-06-01"])


def chart_filter_bool(spark: SparkSession, base_dir: str) -> DataFrame:
    return _variants(spark, base_dir, "enc_class", "inpatient", [(p, None) for p in BOOL_PREDICATES])


def chart_filter_null(spark: SparkSession, base_dir: str) -> DataFrame:
    return _variants(spark, base_dir, "enc_class", "gender", [(p, None) for p in NULL_PREDICATES])


def chart_filter_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    values = [40, 40, 60, 60, 20, 20]
    return _variants(spark, base_dir, "enc_class", "age", list(zip(NUMERIC_PREDICATES, values)))
