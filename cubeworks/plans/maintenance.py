"""Maintenance jobs: retract a site, drop aggregates, retract periods, replay uploads.

Retraction never deletes input objects: the site's files are recorded as retracted
and the affected aggregates are recomputed from the remaining files, so retracting a
site gives exactly the aggregates of a store where it never uploaded. Retracting and dropping
make a new version of the store and serve it (``plans.served``), so later charts, exports and
catalogs answer from the new state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeworks.functions import paths
from cubeworks.operators import ledger
from cubeworks.operators import merge as merge_ops
from cubeworks.operators import catalog as catalog_ops
from cubeworks.operators.catalog import CATALOG_COLUMNS
from cubeworks.plans import metadata
from cubeworks.plans.served import (AGGREGATE_KEY, FAMILY_NAMES, aggregate_index, fork, read_aggregate,
                                    serve, served_aggregate, served_version)
from cubeworks.plans.uploads import concurrently, published_store, served_workspace
from cubeworks.plans.workspace import FAMILIES, Workspace
from cubeworks.session import new_run_dir
from cubeworks.sinks import tables as sink
from cubeworks.sources.tables import ENCOUNTER_DIMS

PERIOD_COLUMNS = ["site", "study", "version", "earliest_date", "latest_date", "last_data_update"]

AGGREGATE_COLUMNS = ["study", "package", "version", "site", "cnt"] + ENCOUNTER_DIMS


def _target(spark: SparkSession, base_dir: str, site: str | None) -> DataFrame:
    """One-row DataFrame naming the site to act on (default: the earliest uploader)."""
    if site is not None:
        return spark.createDataFrame([(site,)], "site string")
    return metadata.first_uploader(spark, base_dir)


def plan_retraction(contributions: DataFrame, target: DataFrame, study: str) -> DataFrame:
    """For each package version the target site contributes to: regenerate or delete."""
    mine = (contributions.where(F.col("study") == study)
            .join(F.broadcast(target), "site", "left_semi")
            .select("study", "package", "version", F.col("site").alias("target")))
    others = (contributions.join(mine, ["study", "package", "version"])
              .where(F.col("site") != F.col("target"))
              .groupBy("study", "package", "version").agg(F.count(F.lit(1)).alias("n_other")))
    return (mine.join(others, ["study", "package", "version"], "left")
            .select("study", "package", "version",
                    F.when(F.col("n_other") > 0, F.lit("regenerate"))
                    .otherwise(F.lit("delete")).alias("action")))


def retraction_plan(spark: SparkSession, base_dir: str, study: str = "core",
                    site: str | None = None) -> DataFrame:
    ws = Workspace(spark, base_dir)
    return plan_retraction(ws.contributions, _target(spark, base_dir, site), study)


def _commit(ws: Workspace, store: str, folder: str, **tables: DataFrame) -> None:
    """Write the tables that describe the store from now on to ``folder``, and serve it."""
    spark = ws.spark
    catalog = spark.read.parquet(sink.write_table(tables.pop("catalog"), f"{folder}/catalog"))
    tables["study_catalog"] = catalog_ops.study_catalog(ws.current_manifests, catalog)
    concurrently(*[lambda df=df, name=name: sink.write_table(df, f"{folder}/{name}")
                   for name, df in tables.items()])
    now = served_version(spark, store)
    serve(spark, store, folder, now["base"], now["number"] + 1)


def retract_cubes(spark: SparkSession, base_dir: str, store: str, target: DataFrame) -> str:
    """Serve ``store`` as if the cube files that ``target`` describes had never been uploaded.

    ``target`` is one row of any of site, study, package and version, compared as exact text.
    Only the package versions that these files belong to are validated and merged again, and
    of those only the ones still served; the rest stays where it lies. Input files stay too:
    ``retracted/`` lists them, and ``ledger_deltas/`` gets a ``deleted`` update for each
    aggregate that nothing feeds any more. Without such files nothing changes.
    """
    ws = served_workspace(spark, base_dir, store)
    folder = new_run_dir(spark, "retract")
    removed = spark.read.parquet(sink.write_table(
        ws.validated.join(F.broadcast(target), target.columns, "left_semi"), f"{folder}/retracted"))
    if removed.isEmpty():
        return store
    touched = removed.select(*AGGREGATE_KEY).distinct()
    files = (ws.validated.join(touched, AGGREGATE_KEY, "left_semi")
             .join(removed.select("file_id"), "file_id", "left_anti"))
    rest = Workspace(spark, base_dir, ws.objects.join(files.select("file_id"), "file_id", "left_semi"))
    # Which files have rows is known from when they were validated first.
    rest.pin(cell_file_ids=files.where("not reason <=> 'empty'").select("file_id", F.lit(True).alias("has_rows")))
    remaining = rest.contributions
    index = spark.read.parquet(f"{served_version(spark, store)['folder']}/aggregate_index")
    rest.pin(contributions=remaining.join(index.select(*AGGREGATE_KEY).distinct(), AGGREGATE_KEY, "left_semi"))
    _ = rest.contribution_rows
    concurrently(*[lambda k=kind, d=dims: sink.write_aggregate(
        merge_ops.with_level(rest.merged(k), d), f"{folder}/aggregates/{FAMILY_NAMES[k]}")
        for kind, (_, dims) in FAMILIES.items()])
    for kind in FAMILIES:
        rest.pin(**{f"merged_{kind}": read_aggregate(spark, folder, kind).drop("_level")})

    def replaced(old: DataFrame, new: DataFrame) -> DataFrame:
        return old.join(touched, AGGREGATE_KEY, "left_anti").unionByName(new)

    rebuilt = aggregate_index(rest.contributions, folder)
    ids = touched.select(paths.aggregate_id(*map(F.col, AGGREGATE_KEY)).alias("table_id"))
    fresh = spark.read.parquet(sink.write_table(rest.profiles_of_aggregates(), f"{folder}/rebuilt_profiles"))
    tables = (rebuilt.select(*AGGREGATE_KEY).distinct()
              .select(paths.aggregate_id(*map(F.col, AGGREGATE_KEY)).alias("table_id"), *AGGREGATE_KEY,
                      F.lit(None).cast("string").alias("site")))
    gone = (index.join(touched, AGGREGATE_KEY, "left_semi").select(*AGGREGATE_KEY).distinct()
            .join(rebuilt, AGGREGATE_KEY, "left_anti"))
    deleted = (removed.join(gone, AGGREGATE_KEY, "left_semi").select("site", *AGGREGATE_KEY).distinct()
               .select("*", F.lit("deleted").alias("field"), F.current_timestamp().alias("value")))
    is_aggregate = F.col("site").isNull()
    _commit(ws, store, folder, aggregate_index=replaced(index, rebuilt),
            validated=replaced(ws.validated, rest.validated),
            contributions=replaced(ws.contributions, remaining),
            profiles=ws.profiles.join(ids, "table_id", "left_anti").unionByName(fresh),
            catalog=ws.catalog.where(~is_aggregate).unionByName(
                replaced(ws.catalog.where(is_aggregate).withColumnRenamed("name", "package"),
                         catalog_ops.package_catalog(fresh, tables).withColumnRenamed("name", "package"))
                .withColumnRenamed("package", "name")),
            ledger_deltas=ledger.as_deltas(deleted, F.current_timestamp()))
    return store


def drop_tables(spark: SparkSession, base_dir: str, store: str, study: str,
                version: str | None = None) -> str:
    """Serve ``store`` without the aggregates of ``study``, in one version or in all.

    Uploads and flat tables stay. Versions compare as exact text. Where nothing matches,
    nothing changes.
    """
    ws = served_workspace(spark, base_dir, store)
    index = spark.read.parquet(f"{served_version(spark, store)['folder']}/aggregate_index")
    dropped = F.col("study") == F.lit(study)
    if version is not None:
        dropped = dropped & (F.col("version") == F.lit(version))
    if index.where(dropped).isEmpty():
        return store
    ids = index.where(dropped).select(paths.aggregate_id(*map(F.col, AGGREGATE_KEY)).alias("table_id"))
    _commit(ws, store, new_run_dir(spark, "drop"), aggregate_index=index.where(~dropped),
            validated=ws.validated, contributions=ws.contributions,
            profiles=ws.profiles.join(ids, "table_id", "left_anti"),
            catalog=ws.catalog.where(F.col("site").isNotNull() | ~dropped))
    return store


def retract_site(spark: SparkSession, base_dir: str, study: str = "core",
                 site: str | None = None, store: str | None = None) -> DataFrame:
    """Encounter aggregates of ``study`` served after removing a site's cube files from it.

    Changes ``store``; by default a fork of the published one, which stays as it is.
    """
    store = store or fork(spark, published_store(spark, base_dir), "retract-site")
    target = _target(spark, base_dir, site).withColumn("study", F.lit(study))
    retract_cubes(spark, base_dir, store, target)
    return (served_aggregate(spark, store, "cube").where(F.col("study") == F.lit(study))
            .select(*AGGREGATE_COLUMNS))


def drop_aggregates(spark: SparkSession, base_dir: str, study: str = "resp_watch",
                    version: str | None = "099", store: str | None = None) -> DataFrame:
    """Package catalog served after dropping a study's aggregates of one version (or of all).

    Changes ``store``; by default a fork of the published one, which stays as it is.
    """
    store = store or fork(spark, published_store(spark, base_dir), "drop-aggregates")
    drop_tables(spark, base_dir, store, study, version)
    return served_workspace(spark, base_dir, store).catalog.select(*CATALOG_COLUMNS)


def clean_up_store(spark: SparkSession, base_dir: str, drop_study: str = "resp_watch",
                   store: str | None = None) -> DataFrame:
    """Package catalog served after retracting one upload and dropping a study's aggregates.

    The cubes that the earliest uploader sent for the study and version of the earliest batch
    are retracted; ``drop_study`` loses its aggregates in all versions. The order of the two
    makes no difference, and a second run changes nothing. Changes ``store``; by default a fork
    of the published one, which stays as it is.
    """
    store = store or fork(spark, published_store(spark, base_dir), "clean-up")
    first = F.min_by(F.struct("study", "site", "version"), F.struct("uploaded_at", "upload_id"))
    target = Workspace(spark, base_dir).batches.agg(first.alias("b")).where("b is not null").select("b.*")
    retract_cubes(spark, base_dir, store, target)
    drop_tables(spark, base_dir, store, drop_study)
    return served_workspace(spark, base_dir, store).catalog.select(*CATALOG_COLUMNS)


def retract_periods(spark: SparkSession, base_dir: str, study: str = "core",
                    site: str | None = None, store: str | None = None) -> DataFrame:
    """Remove a site's study periods and metadata files for ``study``; return the rest.

    Writes ``retracted_meta/`` (the site's metadata files of the study, marked) and
    ``periods/`` (the periods left) to ``store``.
    """
    ws = Workspace(spark, base_dir)
    target = _target(spark, base_dir, site)
    periods = ledger.study_periods(ws.routed, ws.tables.period_rows).select(*PERIOD_COLUMNS)
    store = store or new_run_dir(spark, "retract-periods")
    meta = (ws.routed.where((F.col("kind") == "meta") & (F.col("study") == F.lit(study)))
            .join(F.broadcast(target), "site", "left_semi")
            .select("file_id", "path", F.lit("retracted").alias("state")))
    sink.write_table(meta, f"{store}/retracted_meta")
    others = periods.where(F.col("study") != F.lit(study))
    same_study = periods.where(F.col("study") == F.lit(study)).join(
        F.broadcast(target), "site", "left_anti")
    sink.write_table(others.unionByName(same_study), f"{store}/periods")
    return spark.read.parquet(f"{store}/periods")


def reprocess_site(spark: SparkSession, base_dir: str, site: str | None = None,
                   target_store: str | None = None) -> DataFrame:
    """Replay routing, validation and merging for the package versions a site feeds.

    The rebuilt aggregates (all sites) are written to ``target_store`` (a new folder in
    the work store by default) and read back; the source store is not touched.
    """
    target = _target(spark, base_dir, site)
    ws = Workspace(spark, base_dir)
    touched = (ws.contributions.join(F.broadcast(target), "site", "left_semi")
               .select(*AGGREGATE_KEY).distinct())
    # Chosen before the merge, so that other package versions' cells are never read into it.
    ws.pin(contributions=ws.contributions.join(touched, AGGREGATE_KEY, "left_semi").checkpoint())
    store = target_store or new_run_dir(spark, "reprocess")
    sink.write_aggregate(merge_ops.with_level(ws.encounter_aggregate, ENCOUNTER_DIMS),
                         f"{store}/aggregates/encounter")
    return read_aggregate(spark, store, "cube").select(*AGGREGATE_COLUMNS)
