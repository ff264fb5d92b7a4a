"""Metadata requests: status ledger, study periods, manifests, profiles and catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cubeworks.functions.types import logical_type
from cubeworks.operators import catalog as catalog_ops
from cubeworks.operators import ledger, manifests, profile
from cubeworks.plans.uploads import published_workspace
from cubeworks.plans.workspace import Workspace
from cubeworks.session import new_run_dir
from cubeworks.sinks import tables as sink
from cubeworks.sources.tables import FLAT_COLUMNS, SCHEMAS, Tables

LEDGER_COLUMNS = ledger.LEDGER_KEY + ledger.LEDGER_FIELDS
PERIOD_COLUMNS = ["site", "study", "version", "earliest_date", "latest_date", "last_data_update"]


def folded_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """The upload status ledger folded from all deltas."""
    return ledger.fold_ledger(Tables(spark, base_dir).ledger_deltas)


def fold_upload_ledger(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """The upload status ledger, written to ``store`` as a table and as JSON per site."""
    store = publish_ledger(spark, base_dir, store or new_run_dir(spark, "ledger"))
    return spark.read.parquet(f"{store}/ledger")


def upload_to_ledger(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Route and validate every stored object, and fold the outcomes into the stored ledger.

    A run adds its updates to ``ledger_deltas/`` in ``store``, as partition ``after`` the last
    one folded before, and writes the ledger ``upto`` its own last one. The newest ledger is the
    starting point of the next run; none counts as empty.
    """
    ws = Workspace(spark, base_dir)
    store = store or new_run_dir(spark, "upload-ledger")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ledger.LEDGER_KEY]
                          + [T.StructField(c, T.TimestampType()) for c in ledger.LEDGER_FIELDS]
                          + [T.StructField("upto", T.LongType())])
    stored = sink.if_present(lambda: spark.read.schema(schema).parquet(f"{store}/ledger"), spark, schema)
    last = stored.agg(F.max("upto")).first()[0] or 0
    updates = ledger.as_deltas(ledger.upload_updates(ws.routed, ws.validated), F.current_timestamp(), last)
    sink.write_table(updates.withColumn("after", F.lit(last)), f"{store}/ledger_deltas", ["after"])
    deltas = spark.read.schema(SCHEMAS["ledger_deltas"]).parquet(f"{store}/ledger_deltas/after={last}")
    upto = deltas.agg(F.max("seq")).first()[0] or last
    folded = ledger.update_ledger(stored.where(F.col("upto") == last).drop("upto"), deltas)
    sink.write_table(folded.withColumn("upto", F.lit(upto)), f"{store}/ledger", ["upto"])
    return (spark.read.schema(schema).parquet(f"{store}/ledger").where(F.col("upto") == upto)
            .drop("upto", "deleted"))


def first_uploader(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: the site of the earliest upload batch, the default lookup site."""
    return ledger.earliest_batch_site(Tables(spark, base_dir).upload_batches)


def upload_status(spark: SparkSession, base_dir: str, site: str | None = None,
                  study: str | None = None, package: str | None = None,
                  version: str | None = None) -> DataFrame:
    """Ledger rows of one site (default: the earliest uploader), optionally narrowed."""
    lookup = None if site is not None else first_uploader(spark, base_dir)
    return ledger.by_key_prefix(folded_ledger(spark, base_dir), lookup, site=site,
                                study=study, package=package, version=version)


def study_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each site's study period per study version from its newest metadata file."""
    ws = Workspace(spark, base_dir)
    return ledger.study_periods(ws.routed, ws.tables.period_rows).select(*PERIOD_COLUMNS)


def period_updates(periods: DataFrame, previous: DataFrame | None) -> DataFrame:
    """Keys whose period is new or changed since ``previous`` (all keys when none)."""
    if previous is None:
        return periods
    return periods.join(previous.select(*PERIOD_COLUMNS), PERIOD_COLUMNS, "left_anti")


def refresh_study_periods(spark: SparkSession, base_dir: str, store: str | None = None,
                          previous: str | None = None) -> DataFrame:
    """Rewrite the periods table and emit one update per new or changed key.

    Writes ``periods/`` and ``period_updates/`` to ``store`` (a new folder of the work
    store by default), comparing with the periods table at ``previous`` when given,
    and returns the written periods.
    """
    store = store or new_run_dir(spark, "periods")
    periods = spark.read.parquet(sink.write_table(study_periods(spark, base_dir),
                                                  f"{store}/periods"))
    before = spark.read.parquet(previous) if previous else None
    sink.write_table(period_updates(periods, before), f"{store}/period_updates")
    return periods


def find_periods(spark: SparkSession, base_dir: str, site: str | None = None,
                 study: str | None = None) -> DataFrame:
    """Study periods of one site (default: the earliest uploader)."""
    lookup = None if site is not None else first_uploader(spark, base_dir)
    return ledger.by_key_prefix(study_periods(spark, base_dir), lookup, site=site,
                                study=study)


def decode_manifests(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each manifest file declares."""
    return manifests.manifest_summary(Workspace(spark, base_dir).decoded_manifests)


def resolve_manifests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Owner and current manifest of each study version."""
    return Workspace(spark, base_dir).resolved_manifests


def profile_aggregate_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact column profiles of every merged aggregate."""
    return published_workspace(spark, base_dir).aggregate_profiles()


def profile_flat_columns(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Profile and row count of every column of the current flat tables, empty ones included."""
    ws = Workspace(spark, base_dir)
    types = {f.name: logical_type(f.name, f.dataType) for f in SCHEMAS["flat_rows"].fields}
    columns = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.lit(types[c]).alias("type"))
                                  for c in FLAT_COLUMNS])).alias("c")
    found = profile.profile_columns(ws.flat_rows, "table_id", FLAT_COLUMNS).drop("type")
    totals = profile.table_totals(ws.flat_rows, "table_id", None)
    none = F.lit(0).cast("long")
    profiles = (ws.current_flats.select("table_id", columns).select("table_id", "c.*")
                .join(found, ["table_id", "column"], "left").join(totals, "table_id", "left")
                .select("table_id", "column", "type", F.coalesce("distinct_values_count", none).alias("distinct_values_count"),
                        F.coalesce("total", none).alias("total")))
    return spark.read.parquet(sink.write_table(profiles, f"{store or new_run_dir(spark, 'flat-profiles')}/profiles"))


def profile_columns_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column profiles of every merged aggregate with sketch-based distinct counts."""
    return published_workspace(spark, base_dir).aggregate_profiles(approx=True)


def rebuild_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile and total of every published table, recomputed from the tables' own rows."""
    rebuilt = published_workspace(spark, base_dir).computed_profiles()
    written = sink.write_table(rebuilt, f"{new_run_dir(spark, 'profiles')}/profiles")
    return spark.read.parquet(written).select("table_id", "column", "type", "distinct_values_count", "total")


def build_package_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every published data package with id, version, site and total."""
    return published_workspace(spark, base_dir).catalog.select(*catalog_ops.CATALOG_COLUMNS)


def latest_package_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest all-digit version of each aggregate package."""
    ws = Workspace(spark, base_dir)
    versions = ws.contributions.select("study", "package", "version").distinct()
    return catalog_ops.latest_numeric_version(versions, ["study", "package"])


def build_study_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per study version, each stage's published tables from the current manifest."""
    return published_workspace(spark, base_dir).study_catalog


def enrich_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns of each catalogued table with data-dictionary overrides."""
    ws = published_workspace(spark, base_dir)
    return catalog_ops.enrich_dictionary(ws.study_catalog, ws.current_manifests, ws.profiles)


def owner_display(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each study version's owner by display name."""
    ws = Workspace(spark, base_dir)
    return catalog_ops.owner_display(ws.current_manifests, ws.tables.site_directory)


def latest_study_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """The '@latest' version of each study among its manifest versions."""
    ws = Workspace(spark, base_dir)
    return catalog_ops.latest_study_version(ws.resolved_manifests.select("study", "version"))


def find_packages(spark: SparkSession, base_dir: str, name: str | None = "count_encounter",
                  package_id: str | None = None) -> DataFrame:
    """Catalog rows whose package name (or id) equals the parameter exactly; with
    neither, the whole package list."""
    catalog = build_package_catalog(spark, base_dir)
    if package_id is not None:
        return catalog.where(F.col("id") == F.lit(package_id))
    if name is not None:
        return catalog.where(F.col("name") == F.lit(name))
    return catalog


def find_studies(spark: SparkSession, base_dir: str, study: str = "core",
                 version: str = "@latest", table: str | None = None) -> DataFrame:
    """A study's table list at a version (``@latest`` resolves numerically), or one
    table of it."""
    ws = published_workspace(spark, base_dir)
    tables = ws.study_catalog.where(F.col("study") == F.lit(study))
    if table is not None:
        tables = tables.where(F.col("table_name") == F.lit(table))
    if version != "@latest":
        return tables.where(F.col("version") == F.lit(version))
    latest = catalog_ops.latest_study_version(ws.resolved_manifests.select("study", "version"))
    return tables.join(F.broadcast(latest.where(F.col("study") == F.lit(study))),
                       ["study", "version"], "left_semi")


def publish_ledger(spark: SparkSession, base_dir: str, store: str) -> str:
    """Write the folded ledger as a table and as one nested JSON document per site."""
    table = sink.write_table(folded_ledger(spark, base_dir), f"{store}/ledger")
    sink.write_nested_json(spark.read.parquet(table), f"{store}/ledger_json", "site",
                           ["study", "package", "version"], ledger.LEDGER_FIELDS)
    return store


def ledger_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The upload status ledger as nested JSON per site: ``site, doc``."""
    store = publish_ledger(spark, base_dir, new_run_dir(spark, "ledger"))
    return spark.read.schema("site string, doc string").json(f"{store}/ledger_json")


def upload_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cube files refused by validation, with the reason and their ``last_error`` delta."""
    ws = Workspace(spark, base_dir)
    return (ws.validated.where(~F.col("valid"))
            .select("file_id", "study", "package", "site", "version", "uploaded_at", "reason",
                    F.lit("last_error").alias("field"), F.col("uploaded_at").alias("value")))
