"""Retracting and dropping serve a new state, in any order, once."""

import os

import pytest
from pyspark.sql import functions as F

from cubeworks.plans import maintenance, served
from cubeworks.plans.uploads import publish_uploads, published_store, served_workspace
from cubeworks.plans.workspace import Workspace


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_clean_up_equals_never_having_uploaded(spark, base):
    first = spark.read.parquet(f"{base}/upload_batches.parquet").orderBy("uploaded_at", "upload_id").first()
    ws = Workspace(spark, base)
    ours = [F.col(c) == F.lit(first[c]) for c in ("study", "site", "version")]
    gone = ws.routed.where(F.col("kind").isin("cube", "annotated_cube") & ours[0] & ours[1] & ours[2])
    kept = ws.objects.join(gone.select("file_id").distinct(), "file_id", "left_anti")
    fresh = Workspace(spark, base, kept).catalog
    wanted = fresh.where("site is not null or study != 'resp_watch'")
    store = served.fork(spark, published_store(spark, base), "test")
    found = maintenance.clean_up_store(spark, base, store=store)
    assert gone.count() > 0
    assert rows(found) == rows(wanted.select(found.columns))
    version = served.served_version(spark, store)["number"]
    again = maintenance.clean_up_store(spark, base, store=store)
    assert rows(again) == rows(found)
    assert served.served_version(spark, store)["number"] == version
    # Charts and exports read the same state as the catalog.
    ids = {"__".join(r) for kind in served.FAMILY_NAMES for r in
           served.served_aggregate(spark, store, kind).select(*served.AGGREGATE_KEY).distinct().collect()}
    assert ids == {r["id"] for r in found.where("site is null").collect()}


def test_order_of_retracting_and_dropping_makes_no_difference(spark, base):
    target = spark.createDataFrame([("resp_watch",)], "study string").crossJoin(
        spark.read.parquet(f"{base}/upload_batches.parquet").where("study = 'resp_watch'").select("site").limit(1))
    catalogs = []
    for first in ("drop", "retract"):
        store = served.fork(spark, published_store(spark, base), "test")
        for step in (first, "retract" if first == "drop" else "drop"):
            if step == "drop":
                maintenance.drop_tables(spark, base, store, "resp_watch")
            else:
                maintenance.retract_cubes(spark, base, store, target)
        catalogs.append(rows(served_workspace(spark, base, store).catalog))
    assert catalogs[0] == catalogs[1]


def test_aggregates_are_few_files(spark, base, scratch):
    publish_uploads(Workspace(spark, base), scratch)
    agg = served.served_aggregate(spark, scratch, "cube")
    packages = agg.select(*served.AGGREGATE_KEY).distinct().count()
    assert len(agg.inputFiles()) <= 2 * packages
