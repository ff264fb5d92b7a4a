"""Download exports of published aggregates: CSV, pipe-separated, JSON, study bundles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeworks.operators import catalog as catalog_ops
from cubeworks.operators.merge import order_for_export
from cubeworks.plans.served import FAMILY_NAMES, served_aggregate
from cubeworks.plans.uploads import published_store, published_workspace
from cubeworks.plans.workspace import FAMILIES, Workspace
from cubeworks.session import new_run_dir
from cubeworks.sinks import exports as sink
from cubeworks.sources.tables import ENCOUNTER_DIMS, FLAT_COLUMNS

EXPORT_COLUMNS = ["cnt"] + ENCOUNTER_DIMS + ["site"]


def _table(spark: SparkSession, base_dir: str, table_id: str, kind: str = "cube") -> DataFrame:
    study, package, version = table_id.split("__")
    agg = served_aggregate(spark, published_store(spark, base_dir), kind)
    _, dims = FAMILIES[kind]
    return (agg.where((F.col("study") == study) & (F.col("package") == package)
                      & (F.col("version") == version))
            .select("cnt", *dims, "site"))


def export_table(spark: SparkSession, base_dir: str, table_id: str, fmt: str = "csv",
                 out_dir: str | None = None, kind: str = "cube") -> str:
    """Write one aggregate as ``csv``, ``pipe`` or ``json``; returns where it lies."""
    df = _table(spark, base_dir, table_id, kind)
    dims = [c for c in df.columns if c not in ("cnt", "site")]
    order = order_for_export(df, dims)
    out = f"{out_dir or new_run_dir(spark, 'exports')}/{table_id}.{'txt' if fmt == 'pipe' else fmt}"
    if fmt == "json":
        return sink.write_json_records(df, out, order)
    return sink.write_delimited(df, out, order, sep="|" if fmt == "pipe" else ",")


def export_aggregate_csv(spark: SparkSession, base_dir: str,
                         table_id: str = "core__count_encounter__003") -> DataFrame:
    """One aggregate as CSV, read back as text."""
    path = export_table(spark, base_dir, table_id, "csv")
    return sink.read_delimited(spark, path, EXPORT_COLUMNS)


def export_aggregate_pipe(spark: SparkSession, base_dir: str,
                          table_id: str = "core__count_encounter__003") -> DataFrame:
    """One aggregate as pipe-separated text, read back as text."""
    path = export_table(spark, base_dir, table_id, "pipe")
    return sink.read_delimited(spark, path, EXPORT_COLUMNS, sep="|")


def export_aggregate_json(spark: SparkSession, base_dir: str,
                          table_id: str = "core__count_encounter__003") -> DataFrame:
    """One aggregate as JSON records, read back with the field list's types."""
    path = export_table(spark, base_dir, table_id, "json")
    schema = _table(spark, base_dir, table_id).schema
    return sink.read_json_records(spark, path, schema)


def latest_aggregates(spark: SparkSession, store: str, study: str) -> dict[str, DataFrame]:
    """Both families' aggregates of a study's highest all-digit version, with table ids."""
    families = {k: served_aggregate(spark, store, k).where(F.col("study") == study) for k in FAMILIES}
    versions = reduce(DataFrame.unionByName, [f.select("study", "version").distinct() for f in families.values()])
    # One row: the highest version over the whole study.
    latest = catalog_ops.latest_numeric_version(versions, ["study"])
    return {kind: agg.join(F.broadcast(latest), ["study", "version"], "left_semi")
            .select(F.concat_ws("__", "study", "package", "version").alias("table_id"), "cnt",
                    *FAMILIES[kind][1], "site") for kind, agg in families.items()}


def write_bundle(spark: SparkSession, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Write one CSV per aggregate; ``table_id, n_rows, total`` as read back from the files."""
    counts = []
    for kind, table in tables.items():
        _, dims = FAMILIES[kind]
        files = sink.write_files(table, f"{out}/{FAMILY_NAMES[kind]}", order_for_export(table, dims))
        counts.append(sink.read_files(spark, files, ["cnt", *dims, "site"]).groupBy("table_id").agg(
            F.count("*").alias("n_rows"), F.max(F.col("cnt").cast("long")).alias("total")))
    return reduce(DataFrame.unionByName, counts)


def export_study_bundle(spark: SparkSession, base_dir: str, study: str = "core",
                        out_dir: str | None = None) -> DataFrame:
    """Every aggregate of a study's highest version as a CSV file named by its table id."""
    tables = latest_aggregates(spark, published_store(spark, base_dir), study)
    return write_bundle(spark, tables, out_dir or new_run_dir(spark, "bundles")).drop("total")


def export_site_bundle(spark: SparkSession, base_dir: str, study: str = "core", site: str | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """One site's rows of every aggregate of a study's highest version, a CSV file for each.

    The default site is the one whose upload to that version is the newest in use. Aggregates
    without rows of the site give no file.
    """
    store = published_store(spark, base_dir)
    tables = latest_aggregates(spark, store, study)
    ids = reduce(DataFrame.unionByName, [t.select("table_id").distinct() for t in tables.values()])
    if site is None:
        used = published_workspace(spark, base_dir).contributions.withColumn(
            "table_id", F.concat_ws("__", "study", "package", "version")).join(ids, "table_id", "left_semi")
        wanted = used.agg(F.max_by("site", F.struct("uploaded_at", "file_id")).alias("site"))
    else:
        wanted = spark.createDataFrame([(site,)], "site string")
    mine = {kind: t.join(F.broadcast(wanted), "site", "left_semi").select(*t.columns) for kind, t in tables.items()}
    return write_bundle(spark, mine, out_dir or new_run_dir(spark, "site-bundles"))


def plain_number(value: Column) -> Column:
    """A double in plain decimals: the digits that tell it apart, at least one after the point."""
    decimals = F.regexp_replace(value.cast("decimal(38, 18)").cast("string"), "0+$", "")
    return F.when(decimals.endswith("."), F.concat(decimals, F.lit("0"))).otherwise(decimals)


def export_flat_table(spark: SparkSession, base_dir: str, table_id: str | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Current flat tables (or one) as CSV files named by table id, read back as text.

    A table whose current file has no rows gives a file with only the header.
    """
    ws = Workspace(spark, base_dir)
    tables = ws.current_flats.where(F.lit(True) if table_id is None else F.col("table_id") == table_id)
    rows = (ws.flat_rows.join(tables.select("table_id"), "table_id", "left_semi")
            .select("table_id", *FLAT_COLUMNS).withColumn("percentage", plain_number(F.col("percentage"))))
    files = sink.write_files(rows, out_dir or new_run_dir(spark, "flat-exports"),
                             [F.col(c) for c in FLAT_COLUMNS], tables=tables)
    return sink.read_files(spark, files, FLAT_COLUMNS)
