"""Merge laws, plan shape, and streaming jobs against their batch twins on small rows."""

import datetime as dt

from pyspark.sql import functions as F

from cubeworks.operators import ledger, merge
from cubeworks.operators.chart import chart
from cubeworks.operators.completeness import upload_completeness
from cubeworks.plans.workspace import Workspace
from cubeworks.sources.tables import ENCOUNTER_DIMS, SCHEMAS
from cubeworks.streaming import jobs


def _tagged(spark, rows):
    return spark.createDataFrame(rows, "study string, package string, version string, "
                                       "site string, cnt long, a string, b string")


def test_all_sites_row_is_sum_of_sites_and_order_free(spark):
    rows = [("s", "p", "1", "x", 3, "u", None), ("s", "p", "1", "y", 4, "u", None),
            ("s", "p", "1", "y", 1, "u", None), ("s", "p", "1", "x", 2, None, None)]
    out = merge.merge_cubes(_tagged(spark, rows), ["a", "b"])
    got = {(r.site, r.a): r.cnt for r in out.collect()}
    assert got == {("x", "u"): 3, ("y", "u"): 5, (None, "u"): 8, ("x", None): 2, (None, None): 2}
    flipped = merge.merge_cubes(_tagged(spark, list(reversed(rows))), ["a", "b"])
    assert sorted(map(tuple, flipped.collect()), key=str) == sorted(map(tuple, out.collect()), key=str)


def test_merge_shuffles_the_rows_once(spark):
    rows = [("s", "p", "1", "x", 3, "u", "v")]
    merged = merge.merge_cubes(_tagged(spark, rows), ["a", "b"])
    assert merged.count() == 2
    merged.collect()
    plan = merged._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # The all-sites sums read the shuffle of the sites' sums again, and need none of their own.
    assert plan.count("+- Exchange hashpartitioning") == 1
    assert plan.count("ReusedExchange") == 1
    assert "Expand" not in plan


def test_chart_pushes_level_filters_to_scan(spark, scratch):
    rows = [(None, 5, "f", None, None, None, "AMB", None)]
    df = spark.createDataFrame(rows, "site string, cnt long, gender string, age long, race string, "
                                     "visit_month string, enc_class string, inpatient boolean")
    df = merge.with_level(df, ENCOUNTER_DIMS)
    df.write.parquet(f"{scratch}/agg")
    plan = chart(spark.read.parquet(f"{scratch}/agg"), "enc_class", dims=ENCOUNTER_DIMS) \
        ._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNull(site)" in plan or "IsNull(site)" in plan
    assert "In(_level" in plan or "EqualTo(_level" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_retraction_equals_never_uploaded(spark, small_dir):
    ws = Workspace(spark, small_dir)
    site = ws.contributions.where(F.col("study") == "core").first().site
    objects = ws.objects
    routed = ws.routed
    gone = routed.where((F.col("site") == site) & (F.col("study") == "core")
                        & F.col("kind").isin("cube", "annotated_cube")).select("file_id")
    without = Workspace(spark, small_dir, objects.join(gone, "file_id", "left_anti"))
    merged = without.encounter_aggregate.where(F.col("study") == "core")
    assert merged.where(F.col("site") == site).count() == 0
    others = ws.encounter_aggregate.where((F.col("study") == "core") & (F.col("site") != site))
    kept = merged.where(F.col("site").isNotNull())
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(map(tuple, others.collect()), key=str)


def _write_feed(spark, rows_by_file, schema, folder, first=0):
    for i, rows in enumerate(rows_by_file, start=first):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")


def _stream(spark, schema, folder):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


def test_ledger_stream_equals_fold_after_restart(spark, scratch):
    t = dt.datetime(2025, 1, 1)
    key = ("s1", "st", "pk", "001")
    rows = [(1, t, *key, "last_upload", t), (2, t, *key, "last_error", t),
            (4, t, *key, "last_upload", t + dt.timedelta(hours=1)),
            (3, t, *key, "last_upload", t + dt.timedelta(hours=2)),
            (5, t, *key, "last_error", None), (5, t, *key, "last_error", None)]
    schema = SCHEMAS["ledger_deltas"]
    _write_feed(spark, [rows[:3]], schema, f"{scratch}/feed")
    jobs.start_ledger_stream(_stream(spark, schema, f"{scratch}/feed"), f"{scratch}/store",
                             f"{scratch}/ck").awaitTermination()
    # A restart from the same checkpoint picks up only the new file.
    _write_feed(spark, [rows[3:]], schema, f"{scratch}/feed", first=1)
    jobs.start_ledger_stream(_stream(spark, schema, f"{scratch}/feed"), f"{scratch}/store",
                             f"{scratch}/ck").awaitTermination()
    got = jobs.ledger_table(spark, f"{scratch}/store").collect()
    expect = ledger.fold_ledger(spark.createDataFrame(rows, schema)).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in expect]
    assert got[0].last_upload == t + dt.timedelta(hours=1)
    assert got[0].last_error == t


def test_completeness_stream_boundaries(spark, scratch):
    t = dt.datetime(2025, 1, 1, 12)
    members = ["st__a.cube.parquet", "st__b.flat.parquet", "st__m.meta.parquet"]
    batches = [("u1", "s", "st", "001", t, members), ("u2", "s", "st", "001", t, ["st__a.cube.parquet"]),
               ("u3", "s", "st", "001", t, ["README.txt"])]
    def obj(i, up, name, secs):
        return (i, up, f"site_upload/st/{name.split('.')[0].split('__')[1]}/s/001/{name}", 1,
                t + dt.timedelta(seconds=secs), ["cnt"])
    objects = [obj(1, "u1", "st__a.cube.parquet", 0), obj(2, "u1", "st__b.flat.parquet", 299),
               obj(3, "u2", "st__a.cube.parquet", 300), obj(4, "u2", "st__a.cube.parquet", -1),
               obj(5, "u1", "st__a.cube.parquet", 10)]
    bs, os_ = SCHEMAS["upload_batches"], SCHEMAS["stored_objects"]
    far = dt.datetime(2100, 1, 1)
    _write_feed(spark, [batches, [("", "", "", "", far, [])]], bs, f"{scratch}/b")
    _write_feed(spark, [objects, [(0, "", "", 0, far, None)]], os_, f"{scratch}/o")
    events = jobs.completeness_events(_stream(spark, bs, f"{scratch}/b"), _stream(spark, os_, f"{scratch}/o"),
                                      delay="1 hour")
    jobs.start_completeness_stream(events, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = {r.upload_id: (r.status, r.at)
           for r in spark.read.schema(jobs.SIGNAL_SCHEMA).parquet(f"{scratch}/out").collect()}
    assert got == {"u1": ("complete", t + dt.timedelta(seconds=299)),
                   "u2": ("expired", t + dt.timedelta(seconds=600)),
                   "u3": ("complete", t)}
    batch = {r.upload_id: r.complete for r in upload_completeness(
        spark.createDataFrame(batches, bs), spark.createDataFrame(objects, os_)).collect()}
    assert batch == {"u1": True, "u2": False, "u3": True}


def test_dedup_stream_keeps_each_distinct_row_once(spark, scratch):
    t = dt.datetime(2025, 1, 1)
    key = ("s1", "st", "pk", "001")
    a = (1, t, *key, "last_upload", t)
    b = (2, t + dt.timedelta(hours=3), *key, "last_upload", None)
    late = (3, t - dt.timedelta(hours=5), *key, "deleted", t)
    schema = SCHEMAS["ledger_deltas"]
    # Sent 13 hours before its neighbours, and delivered after event time has moved on.
    old = (6, t - dt.timedelta(hours=10), *key, "last_error", t)
    more = [(n, t + dt.timedelta(hours=3 + n), *key, "last_aggregation", t) for n in (4, 5)]
    _write_feed(spark, [[a, a], [b, late], [late, (2, t, *key, "last_upload", None)],
                        [more[0]], [more[1]], [old]], schema, f"{scratch}/feed")
    jobs.start_dedup_stream(_stream(spark, schema, f"{scratch}/feed"), f"{scratch}/out",
                            f"{scratch}/ck").awaitTermination()
    got = spark.read.schema(schema).parquet(f"{scratch}/out").collect()
    assert sorted(tuple(r) for r in got) == sorted(
        {a, b, late, (2, t, *key, "last_upload", None), *more, old})


def test_dedup_stream_takes_large_numbers_and_restarts(spark, scratch):
    schema, t = SCHEMAS["ledger_deltas"], dt.datetime(2025, 1, 1)

    def delta(n):  # numbered like arrivals at hundredths of a microsecond, minutes apart
        return (173_606_631_020_531_200 + n * 6_000_000_000, t, "s", "st", "pk", "001", "last_upload", t)

    batches = [[delta(n), delta(n), delta(n - 1)] for n in range(6)]

    def run():
        jobs.start_dedup_stream(_stream(spark, schema, f"{scratch}/feed"), f"{scratch}/out",
                                f"{scratch}/ck").awaitTermination()
        return sorted(map(tuple, spark.read.schema(schema).parquet(f"{scratch}/out").collect()))

    _write_feed(spark, batches[:3], schema, f"{scratch}/feed")
    assert run() == [delta(n) for n in range(-1, 3)]
    for n, rows in enumerate(batches[3:], 3):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/feed/later-{n}")
    assert run() == [delta(n) for n in range(-1, 6)]


def test_union_sites_casts_and_refuses_missing_columns(spark):
    import pytest
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("cnt", T.LongType()), T.StructField("a", T.StringType())])
    one = spark.createDataFrame([(1, "x")], "cnt int, a string")
    two = spark.createDataFrame([("y", 2)], "a string, cnt long")
    out = merge.union_sites([one, two], schema)
    assert out.schema == schema
    assert sorted(map(tuple, out.collect())) == [(1, "x"), (2, "y")]
    with pytest.raises(ValueError):
        merge.union_sites([spark.createDataFrame([(1,)], "cnt long")], schema)


def _broadcast_subtrees(plan: str):
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            depth = len(line) - len(line.lstrip(" :+-"))
            block = []
            for nxt in lines[i + 1:]:
                if len(nxt) - len(nxt.lstrip(" :+-")) <= depth:
                    break
                block.append(nxt)
            yield "\n".join(block)


def test_merge_never_broadcasts_the_cell_table(spark, data_root):
    # Planned over the largest store: there the cell file is large enough that a plain
    # join would broadcast it; only the small contributions table is computed.
    import os
    ws = Workspace(spark, os.path.join(data_root, "sf0.1"))
    for kind, table in (("cube", "encounter_cells"), ("annotated_cube", "diagnosis_cells")):
        plan = ws.merged(kind)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("hashpartitioning(study") == 2  # one shuffle, read twice
        assert all(table not in sub for sub in _broadcast_subtrees(plan))
