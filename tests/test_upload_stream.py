"""The upload stream copies the rows of files that count, whenever they come to count."""

import datetime as dt

from cubeworks.session import configure
from cubeworks.sources.tables import SCHEMAS
from cubeworks.streaming import uploads

# file id: site, minute of the upload, columns
FILES = {1: ("s2", 5, ["cnt", "age"]), 2: ("s1", 10, ["cnt"]), 3: ("s1", 15, ["cnt", "age"]),
         4: ("s1", 20, ["cnt", "age"]), 5: ("s2", 1, ["cnt"])}


def _write(spark, name, rows, folder):
    spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(folder)


def test_stream_copies_files_that_count_and_finds_older_ones_again(spark, scratch):
    configure(spark)
    at = {n: dt.datetime(2026, 1, 1, 0, minute) for n, (_, minute, _) in FILES.items()}
    _write(spark, "upload_batches", [(f"u{n}", site, "st", "001", at[n], []) for n, (site, *_) in FILES.items()],
           f"{scratch}/upload_batches.parquet")
    _write(spark, "encounter_cells", [(n, 10**n, None, None, None, None, None, None) for n in FILES],
           f"{scratch}/encounter_cells.parquet")
    for name in ("diagnosis_cells", "flat_rows"):
        _write(spark, name, [], f"{scratch}/{name}.parquet")

    def arrive(*numbers):
        _write(spark, "stored_objects", [
            (n, f"u{n}", f"site_upload/st/pk/{FILES[n][0]}/001/st__pk.cube.parquet", 1, at[n], FILES[n][2])
            for n in numbers], f"{scratch}/feed/{numbers[0]}")
        feed = spark.readStream.schema(SCHEMAS["stored_objects"]).parquet(f"{scratch}/feed/*")
        uploads.start_upload_stream(spark, feed, scratch, f"{scratch}/store", f"{scratch}/progress").awaitTermination()
        merged = {r.site: r.cnt for r in uploads.current_aggregate(spark, f"{scratch}/store", "cube").collect()}
        copied = spark.read.parquet(f"{scratch}/store/rows/encounter_cells").select("file_id").collect()
        return merged, sorted(r.file_id for r in copied)

    assert arrive(1, 2, 3, 4) == ({"s2": 10, "s1": 10**4, None: 10 + 10**4}, [1, 4])
    # A late file from before all others sets the columns, so an older file of the other site counts again.
    assert arrive(5) == ({"s2": 10**5, "s1": 100, None: 10**5 + 100}, [1, 2, 4, 5])


def test_stream_copies_current_flat_tables_only(spark, scratch):
    configure(spark)
    at = {n: dt.datetime(2026, 1, 1, 0, n) for n in (1, 2, 3)}
    _write(spark, "upload_batches", [(f"u{n}", "s1", "st", "001", at[n], []) for n in at],
           f"{scratch}/upload_batches.parquet")
    _write(spark, "flat_rows", [(1, "a", None, 1, 2, 50.0), (2, "b", None, 1, 2, 50.0), (2, "b", None, 1, 2, 50.0)],
           f"{scratch}/flat_rows.parquet")
    for name in ("diagnosis_cells", "encounter_cells"):
        _write(spark, name, [], f"{scratch}/{name}.parquet")

    def arrive(*numbers):
        _write(spark, "stored_objects", [
            (n, f"u{n}", "site_upload/st/pk/s1/001/st__pk.flat.parquet", 1, at[n], ["resource"])
            for n in numbers], f"{scratch}/feed/{numbers[0]}")
        feed = spark.readStream.schema(SCHEMAS["stored_objects"]).parquet(f"{scratch}/feed/*")
        uploads.start_upload_stream(spark, feed, scratch, f"{scratch}/store", f"{scratch}/progress").awaitTermination()
        return ([r.total for r in uploads.current_catalog(spark, f"{scratch}/store").collect()],
                [r.resource for r in uploads.current_flat_rows(spark, f"{scratch}/store").collect()])

    assert arrive(1, 2) == ([2], ["b", "b"])
    copied = spark.read.parquet(f"{scratch}/store/rows/flat_rows")
    assert [r.file_id for r in copied.collect()] == [2, 2]
    # The newest file is empty, so nothing is left to list.
    assert arrive(3) == ([], [])
