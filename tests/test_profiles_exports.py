"""Column profiles and download exports on small made-up tables."""

import csv
import glob

from pyspark.sql import functions as F

from cubeworks.operators import profile as P
from cubeworks.operators.merge import order_for_export
from cubeworks.sinks import exports as X


def test_profile_types_and_counts(spark):
    rows = [(5, "a", 1, "2024-01", 1.5, True, "x"), (7, "a ", 1, "2024-02", None, None, "x"),
            (9, None, 2, "2024-01", 2.5, False, None)]
    df = spark.createDataFrame(rows, "cnt_item long, name string, age long, visit_month string, "
                                     "score double, flag boolean, percentage string") \
        .withColumn("table_id", F.lit("t"))
    cols = ["cnt_item", "name", "age", "visit_month", "score", "flag", "percentage"]
    got = {r.column: (r.type, r.distinct_values_count)
           for r in P.profile_columns(df, "table_id", cols).collect()}
    assert got == {"cnt_item": ("integer", None), "name": ("string", 2), "age": ("integer", 2),
                   "visit_month": ("month", 2), "score": ("float", 2), "flag": ("boolean", 2),
                   "percentage": ("double", 1)}


def test_approx_profile_close_and_exact_when_small(spark):
    df = spark.range(0, 5000).select(
        F.lit("t").alias("table_id"), (F.col("id") % 3000).alias("big"),
        (F.col("id") % 17).cast("string").alias("small"), F.col("id").alias("cnt"))
    exact = {r.column: r.distinct_values_count
             for r in P.profile_columns(df, "table_id", ["big", "small", "cnt"]).collect()}
    approx = {r.column: r.distinct_values_approx
              for r in P.profile_columns_approx(df, "table_id", ["big", "small", "cnt"]).collect()}
    assert approx["cnt"] is None and exact["cnt"] is None
    assert approx["small"] == exact["small"] == 17
    assert abs(approx["big"] - exact["big"]) <= 0.05 * exact["big"]


def test_csv_round_trip_with_awkward_text(spark, scratch):
    rows = [(3, "comma, inside", True, None), (2, 'quote " inside', False, "s1"),
            (2, "line\nbreak", None, "s2"), (1, "  spaces  ", True, "pipe|site")]
    df = spark.createDataFrame(rows, "cnt long, label string, flag boolean, site string")
    order = order_for_export(df, ["label", "flag"])
    for sep in (",", "|"):
        path = X.write_delimited(df, f"{scratch}/out{sep == '|'}", order, sep=sep)
        back = X.read_delimited(spark, path, ["cnt", "label", "flag", "site"], sep=sep).collect()
        expect = [(str(c), lab, None if f is None else str(f), s) for c, lab, f, s in
                  (rows[0], rows[2], rows[1], rows[3])]  # by count, then site, both descending
        assert list(map(tuple, back)) == expect
        with open(path.removeprefix("file:"), newline="") as fh:
            lines = list(csv.reader(fh, delimiter=sep))
        assert lines[0] == ["cnt", "label", "flag", "site"] and len(lines) == 1 + len(rows)


def test_each_table_is_one_file_with_one_header(spark, scratch):
    df = spark.range(3000).repartition(7).select(
        F.concat(F.lit("t "), F.col("id") % 2).alias("table_id"), "id", F.lit("x" * 50).alias("text"))
    wanted = spark.createDataFrame([("t 0",), ("t 1",), ("none",)], "table_id string")
    files = X.write_files(df, scratch, [F.col("id").desc()], tables=wanted)
    for row in files.collect():
        with open(row["location"].removeprefix("file:")) as fh:
            lines = fh.read().splitlines()
        ids = [int(line.split(",")[0]) for line in lines[1:]]
        assert lines[0] == "id,text"
        assert ids == ([] if row["table_id"] == "none" else
                       [i for i in range(2999, -1, -1) if i % 2 == int(row["table_id"][-1])])
    back = X.read_files(spark, files, ["id", "text"]).groupBy("table_id").count().collect()
    assert sorted(map(tuple, back)) == [("t 0", 1500), ("t 1", 1500)]


def test_json_records_keep_nulls(spark, scratch):
    df = spark.createDataFrame([(1, None, True), (2, "x", None)], "cnt long, g string, b boolean")
    path = X.write_json_records(df, f"{scratch}/j", [F.col("cnt").desc()])
    text = "".join(open(f).read() for f in sorted(glob.glob(f"{path}/records/part-*")))
    assert '"g":null' in text and '"b":null' in text
    back = X.read_json_records(spark, path, df.schema).collect()
    assert sorted(map(tuple, back)) == [(1, None, True), (2, "x", None)]
    assert glob.glob(f"{path}/fields/part-*")
