"""Upload-side requests over a store of raw tables: routing, members, validation,
contributions, merged aggregates, flat tables and completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeworks.functions import paths
from cubeworks.operators import completeness, ledger, merge, profile, routing
from cubeworks.plans import uploads
from cubeworks.plans.served import FAMILY_NAMES, read_aggregate
from cubeworks.plans.workspace import FAMILIES, Workspace
from cubeworks.session import new_run_dir
from cubeworks.sinks import tables as sink
from cubeworks.sources.tables import FLAT_COLUMNS

ROUTED_COLUMNS = ["file_id", "study", "package", "site", "version", "filename", "kind", "action"]


def ingest_upload_batches(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Every stored object with its parsed identity, kind and action.

    Writes the listing to ``store``, and objects that cannot be routed to ``routing_errors/``.
    """
    store = store or new_run_dir(spark, "ingest")
    routed = spark.read.parquet(sink.write_table(Workspace(spark, base_dir).routed, f"{store}/routed"))
    sink.write_table(routing.routing_errors(routed), f"{store}/routing_errors")
    return routed.select(*ROUTED_COLUMNS)


def unpack_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every batch member, its unpacked path and whether it arrived."""
    ws = Workspace(spark, base_dir)
    return routing.unpack_members(ws.batches, ws.objects)


def expected_outputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch and output kind, the promised members."""
    return routing.expected_outputs(Workspace(spark, base_dir).batches)


def validate_cube_uploads(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Verdict and reason for every uploaded cube file.

    Writes refused files to ``quarantine/`` in ``store``, and a ``last_error`` update for each
    to ``ledger_deltas/``.
    """
    store = store or new_run_dir(spark, "validate")
    ws = Workspace(spark, base_dir)
    refused = ws.validated.where(~F.col("valid"))
    sink.write_table(refused, f"{store}/quarantine")
    errors = refused.select(*ledger.LEDGER_KEY, F.lit("last_error").alias("field"), F.col("uploaded_at").alias("value"))
    sink.write_table(ledger.as_deltas(errors, F.current_timestamp()), f"{store}/ledger_deltas")
    return ws.validated.select(
        "file_id", "study", "package", "site", "version", "uploaded_at", "valid", "reason")


def select_contributions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The file each site contributes to each package version."""
    return Workspace(spark, base_dir).contributions.select(
        "study", "package", "version", "site", "file_id", "uploaded_at")


def merge_family(spark: SparkSession, base_dir: str, kind: str, store: str | None) -> DataFrame:
    """Merge one family of cubes; write its aggregates, one table per package version, and
    their column profiles to ``store``, and read the aggregates back."""
    _, dims = FAMILIES[kind]
    store = store or new_run_dir(spark, "merge")
    sink.write_aggregate(merge.with_level(Workspace(spark, base_dir).merged(kind), dims),
                         f"{store}/aggregates/{FAMILY_NAMES[kind]}")
    merged = read_aggregate(spark, store, kind).drop("_level")
    table_id = paths.aggregate_id(F.col("study"), F.col("package"), F.col("version"))
    sink.write_table(profile.profile_columns(merged.withColumn("table_id", table_id), "table_id",
                                             ["cnt", "site", *dims]), f"{store}/profiles")
    return merged


def merge_encounter_aggregates(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Merged encounter aggregates of every package version."""
    return merge_family(spark, base_dir, "cube", store)


def merge_diagnosis_aggregates(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Merged annotated diagnosis aggregates of every package version."""
    return merge_family(spark, base_dir, "annotated_cube", store)


def publish_flat_tables(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Rows of each site's current flat table per package version, as written to ``store``."""
    store = uploads.publish_flat_tables(Workspace(spark, base_dir), store or new_run_dir(spark, "flat"))
    return uploads.read_flat_rows(spark, store).select(
        "study", "package", "site", "version", "file_id", *FLAT_COLUMNS)


def check_upload_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each batch's outputs all landed within 300 seconds."""
    ws = Workspace(spark, base_dir)
    return completeness.upload_completeness(ws.batches, ws.objects).select(
        "upload_id", "site", "study", "version", "n_expected", "n_on_time", "complete")


def new_packages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected tables of each batch that no earlier batch produced."""
    ws = Workspace(spark, base_dir)
    produced = completeness.produced_tables(ws.validated, ws.routed, ws.batches)
    return completeness.new_packages(ws.batches, produced)
