"""Upload processing jobs: route, validate, choose contributions, merge and publish.

``publish_uploads`` is the batch job the service runs after uploads land. It writes,
under one store folder:

* ``routed/``          the routed object listing; ``routing_errors/`` set-aside objects
* ``quarantine/``      invalid cube files with their reason
* ``upload_state/``    every valid cube file marked ``current`` or ``superseded``
* ``aggregates/<family>/study=/package=/version=/``  one partition per package version,
  replaced as a whole on rewrite (dynamic partition overwrite)
* ``profiles/``, ``catalog/``, ``catalog_json/``  column profiles and the package list
* ``ledger_deltas/``   numbered status updates of every processing outcome
* ``aggregate_index/``, ``served/``  where each aggregate lies, and the version that is served

Inputs are never modified. Files are immutable; processing state is a column.
"""

from __future__ import annotations

import os
import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cubeworks.operators import flat as flat_ops
from cubeworks.operators import ledger
from cubeworks.operators import merge as merge_ops
from cubeworks.operators import routing
from cubeworks.plans.served import (FAMILY_NAMES, aggregate_index, read_aggregate, serve,
                                    served_aggregate, served_version)
from cubeworks.plans.workspace import FAMILIES, Workspace
from cubeworks.session import new_run_dir
from cubeworks.sinks import tables as sink
from cubeworks.sources.tables import SCHEMAS

def upload_states(validated: DataFrame, contributions: DataFrame) -> DataFrame:
    """Every valid cube file, ``current`` if it feeds an aggregate, else ``superseded``."""
    current = contributions.select("file_id").withColumn("is_current", F.lit(True))
    return (validated.where("valid").join(current, "file_id", "left")
            .select("file_id", "study", "package", "site", "version", "uploaded_at",
                    F.when(F.col("is_current"), F.lit("current"))
                    .otherwise(F.lit("superseded")).alias("state")))


def concurrently(*steps) -> None:
    """Run independent write steps as concurrent Spark jobs (they share the cluster's
    task slots; small jobs no longer wait for each other)."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        for done in [pool.submit(step) for step in steps]:
            done.result()


def _write_family(ws: Workspace, store: str, kind: str) -> None:
    _, dims = FAMILIES[kind]
    sink.write_aggregate(merge_ops.with_level(ws.merged(kind), dims),
                         f"{store}/aggregates/{FAMILY_NAMES[kind]}")


def publish_uploads(ws: Workspace, store: str) -> str:
    """Run routing, validation, merge and publication over all stored objects."""
    spark = ws.spark
    routed = spark.read.parquet(sink.write_table(ws.routed, f"{store}/routed"))
    # Later steps read the written tables: that cuts the lineage and is what a retry sees.
    ws = Workspace(spark, ws.base_dir, ws.objects).pin(routed=routed)
    ws.pin(validated=spark.read.parquet(sink.write_table(ws.validated, f"{store}/validated")))
    ws.pin(contributions=spark.read.parquet(
        sink.write_table(ws.contributions, f"{store}/contributions")))
    _ = ws.contribution_rows
    deltas = ledger.as_deltas(ledger.upload_updates(routed, ws.validated), F.current_timestamp())
    concurrently(
        lambda: sink.write_table(routing.routing_errors(routed), f"{store}/routing_errors"),
        lambda: sink.write_table(ws.validated.where(~F.col("valid")), f"{store}/quarantine"),
        lambda: sink.write_table(upload_states(ws.validated, ws.contributions),
                                 f"{store}/upload_state"),
        lambda: sink.write_table(deltas, f"{store}/ledger_deltas"),
        lambda: publish_flat_tables(ws, store),
        *[(lambda k=kind: _write_family(ws, store, k)) for kind in FAMILY_NAMES],
    )
    sink.write_table(aggregate_index(ws.contributions, store), f"{store}/aggregate_index")
    for kind in FAMILY_NAMES:
        ws.pin(**{f"merged_{kind}": read_aggregate(spark, store, kind).drop("_level")})
    ws.pin(flat_rows=read_flat_rows(spark, store))
    ws.pin(profiles=spark.read.parquet(sink.write_table(ws.profiles, f"{store}/profiles")))
    catalog = spark.read.parquet(sink.write_table(ws.catalog, f"{store}/catalog"))
    ws.pin(catalog=catalog)
    studies = ws.study_catalog
    concurrently(
        lambda: sink.write_nested_json(catalog, f"{store}/catalog_json", "study", ["id"],
                                       ["name", "version", "site", "type", "total"]),
        lambda: sink.write_table(studies, f"{store}/study_catalog"),
    )
    sink.write_nested_json(spark.read.parquet(f"{store}/study_catalog"),
                           f"{store}/study_catalog_json", "study",
                           ["version", "stage", "table_name"], ["description", "total"])
    return serve(spark, store, store, store)


def publish_flat_tables(ws: Workspace, store: str) -> str:
    """Write each current flat table (one partition per study, package, site and
    version) and list the replaced uploads as archived."""
    current = ws.current_flats.select("file_id", "table_id")
    sink.write_table(ws.flat_rows, f"{store}/flat", ["study", "package", "site", "version"])
    sink.write_table(flat_ops.superseded_flat_files(ws.flat_uploads, current),
                     f"{store}/flat_archive")
    return store


def read_flat_rows(spark: SparkSession, store: str) -> DataFrame:
    schema = T.StructType(SCHEMAS["flat_rows"].fields + [
        T.StructField("table_id", T.StringType())] + [
        T.StructField(c, T.StringType()) for c in ("study", "package", "site", "version")])
    return spark.read.schema(schema).parquet(f"{store}/flat")


def served_workspace(spark: SparkSession, base_dir: str, store: str) -> Workspace:
    """A workspace whose derived tables are the ones that ``store`` serves now."""
    now = served_version(spark, store)
    ws = Workspace(spark, base_dir)
    ws.pin(routed=spark.read.parquet(f"{now['base']}/routed"),
           flat_rows=read_flat_rows(spark, now["base"]),
           **{name: spark.read.parquet(f"{now['folder']}/{name}")
              for name in ("validated", "contributions", "profiles", "catalog", "study_catalog")})
    for kind in FAMILY_NAMES:
        ws.pin(**{f"merged_{kind}": served_aggregate(spark, store, kind).drop("_level")})
    return ws


def published_workspace(spark: SparkSession, base_dir: str) -> Workspace:
    """A workspace whose derived tables are the ones published from ``base_dir``."""
    return served_workspace(spark, base_dir, published_store(spark, base_dir))


_PUBLISHED: dict[tuple, str] = {}
_LOCK = threading.Lock()


def published_store(spark: SparkSession, base_dir: str) -> str:
    """The store published from ``base_dir``, published again once new objects have landed.

    Dashboard requests (charts, exports, profiles, catalogs) then read the written
    tables; a chart reads one package version's partition and, through ``_level``, only
    the row groups of its level.
    """
    landed = Workspace(spark, base_dir).objects.agg(F.count("*"), F.max("modified")).first()
    key = (spark.sparkContext.applicationId, os.path.abspath(base_dir), *landed)
    with _LOCK:
        if key not in _PUBLISHED:
            store = new_run_dir(spark, "publish")
            publish_uploads(Workspace(spark, base_dir), store)
            _PUBLISHED[key] = store
        return _PUBLISHED[key]
