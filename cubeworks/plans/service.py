"""End-to-end runs of the service: raw uploads to a dashboard chart or a download."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeworks.operators import chart as chart_ops
from cubeworks.operators.merge import order_for_export
from cubeworks.plans.exports import EXPORT_COLUMNS
from cubeworks.plans.served import served_aggregate
from cubeworks.plans.uploads import publish_uploads
from cubeworks.plans.workspace import Workspace
from cubeworks.session import new_run_dir
from cubeworks.sinks import exports as export_sink
from cubeworks.sources.tables import ENCOUNTER_DIMS


def _published_package(spark: SparkSession, store: str, study: str, package: str,
                       version: str) -> DataFrame:
    agg = served_aggregate(spark, store, "cube")
    return agg.where((F.col("study") == study) & (F.col("package") == package)
                     & (F.col("version") == version))


def upload_to_chart(spark: SparkSession, base_dir: str, study: str = "core",
                    package: str = "count_encounter", version: str = "003",
                    column: str = "enc_class") -> DataFrame:
    """Route, validate, merge and publish every upload, then chart from the written
    aggregate."""
    store = publish_uploads(Workspace(spark, base_dir), new_run_dir(spark, "service"))
    agg = _published_package(spark, store, study, package, version)
    return chart_ops.chart(agg.drop("study", "package", "version"), column)


def upload_to_export(spark: SparkSession, base_dir: str, study: str = "core",
                     package: str = "count_encounter", version: str = "003") -> DataFrame:
    """Route, validate, merge and publish every upload, then export one aggregate as CSV."""
    store = publish_uploads(Workspace(spark, base_dir), new_run_dir(spark, "service"))
    table = _published_package(spark, store, study, package, version).select(
        "cnt", *ENCOUNTER_DIMS, "site")
    path = f"{store}/exports/{study}__{package}__{version}.csv"
    export_sink.write_delimited(table, path, order_for_export(table, ENCOUNTER_DIMS))
    return export_sink.read_delimited(spark, path, EXPORT_COLUMNS)
