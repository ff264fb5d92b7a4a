"""The ledger that uploads give rise to, folded run by run."""

import os

from pyspark.sql import functions as F

from cubeworks.operators import ledger
from cubeworks.plans import metadata


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_written_updates_fold_to_the_ledger_and_a_second_run_adds_none(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    first = rows(metadata.upload_to_ledger(spark, base, scratch))
    deltas = spark.read.parquet(f"{scratch}/ledger_deltas")
    assert rows(ledger.fold_ledger(deltas).drop("deleted")) == first
    assert deltas.count() == deltas.select("seq").distinct().count()
    assert rows(metadata.upload_to_ledger(spark, base, scratch)) == first
    after = spark.read.parquet(f"{scratch}/ledger_deltas").groupBy("after").agg(F.min("seq"), F.max("seq"))
    (_, _, high), (_, low, _) = sorted(map(tuple, after.collect()))
    assert low > high


def test_newer_updates_replace_what_they_set(spark):
    key = ("s", "t", "p", "1")
    day = [f"2025-01-0{k} 00:00:00" for k in range(1, 5)]
    types = ", ".join([f"{c} string" for c in ledger.LEDGER_KEY + ledger.LEDGER_FIELDS])
    stored = spark.createDataFrame([(*key, day[0], day[1], None, None, None),
                                    ("other", *key[1:], day[0], None, None, None, None)], types)
    deltas = spark.createDataFrame([(1, *key, "last_upload", day[2]), (2, *key, "last_data_update", None),
                                    (3, "new", *key[1:], "last_error", day[3])],
                                   "seq long, site string, study string, package string, version string, "
                                   "field string, value string")
    assert rows(ledger.update_ledger(stored, deltas)) == sorted([
        (*key, day[2], day[1], None, None, None), ("other", *key[1:], day[0], None, None, None, None),
        ("new", *key[1:], None, None, None, day[3], None)], key=str)
