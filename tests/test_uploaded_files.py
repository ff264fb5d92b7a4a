"""Merging cube files from storage: each is judged by its own footer."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from cubeworks.plans.uploaded_files import merge_files

DIMS = {"gender": "f", "age": 10, "race": "w", "visit_month": "2024-01-01", "enc_class": "A", "inpatient": True}


def put(root, upload, file_id, site, rows, drop=(), version="099", **types):
    folder = f"{root}/{upload}/{file_id}/site_upload/st/a b/{site}/{version}"
    os.makedirs(folder)
    table = pa.Table.from_pylist([{"cnt": n, **DIMS, **more} for n, more in rows],
                                 pa.schema([(k, types.get(k, pa.infer_type([v]))) for k, v in {"cnt": 1, **DIMS}.items()]))
    pq.write_table(table.select([c for c in reversed(table.column_names) if c not in drop]), f"{folder}/x.cube.parquet")


def test_bad_files_are_set_aside_and_types_may_differ(spark, scratch):
    root = f"{scratch}/up loads"
    put(root, "u1", 1, "s1", [(5, {}), (2, {"gender": None})])
    put(root, "u2", 2, "s1", [(7, {})], cnt=pa.int32())  # replaces the first, in another type
    put(root, "u1", 3, "s2", [(10, {})])
    put(root, "u2", 4, "s2", [(99, {})], drop=["race"])  # lacks a column: must not count as rolled up
    put(root, "u2", 5, "s3", [])
    put(root, "u1", 6, "s4", [(1, {})], drop=["race"], version="100")  # no file of this version has it
    folder = f"{root}/u2/7/site_upload/st/a b/s5/099"
    os.makedirs(folder)
    with open(f"{folder}/x.cube.parquet", "w") as bad:
        bad.write("not a Parquet file, made up for the test")
    times = spark.createDataFrame([("u1", dt.datetime(2025, 1, 1)), ("u2", dt.datetime(2025, 1, 2))],
                                  "upload_id string, uploaded_at timestamp")
    found = merge_files(spark, root, times, store=f"{scratch}/out")
    assert sorted((r.version, r.site or "", r.cnt, r.race) for r in found.collect()) == [
        ("099", "", 17, "w"), ("099", "s1", 7, "w"), ("099", "s2", 10, "w"),
        ("100", "", 1, None), ("100", "s4", 1, None)]
    refused = {r.file_id: r.reason for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()}
    assert refused == {4: "schema_drift", 5: "empty", 7: "unreadable"}
