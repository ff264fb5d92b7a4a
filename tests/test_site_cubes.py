"""Distinct subjects per cell of every level, against counting them one by one."""

import contextlib
import io
from collections import defaultdict

from cubeworks.operators.cube import count_subjects, levels_of
from cubeworks.plans.site_cubes import build_site_cubes


def test_subjects_count_once_per_cell_of_every_level(spark):
    dims = ["a", "b", "c"]
    rows = [(site, subject if subject != 7 else None, f"a{subject * k % 3}", f"b{k % 2}" if k else None, f"c{k % 4}")
            for site in ("s1", "s2", None) for subject in range(12) for k in range(subject % 6)] * 2
    df = spark.createDataFrame(rows, "site string, subject int, a string, b string, c string")
    levels = [*levels_of(dims)[:4], ("c",), ()]
    seen = defaultdict(set)
    for site, subject, *cell in rows:
        for kept in levels:
            if subject is not None:
                seen[site, kept, tuple(v if d in kept else None for d, v in zip(dims, cell))].add(subject)
    got = count_subjects(df, "subject", dims, levels, by=["site"]).collect()
    assert sorted(map(str, [(r.site, r.cnt, r.a, r.b, r.c) for r in got])) == sorted(
        str((site, len(subjects), *cell)) for (site, _, cell), subjects in seen.items())


def test_orders_are_rolled_up_by_many_tasks(spark, scratch):
    tables = {
        "region": ([(0, "NORTH")], "r_regionkey int, r_name string"),
        "nation": ([(0, 0)], "n_nationkey int, n_regionkey int"),
        "customer": ([(1, 0), (2, None)], "c_custkey long, c_nationkey int"),
        "orders": ([(1, 1, "1-URGENT"), (2, 1, None), (3, 2, "2-HIGH")],
                   "o_orderkey long, o_custkey long, o_orderpriority string"),
        "lineitem": ([(1, "A", "F", None), (1, "A", "O", None), (2, "A", "F", None), (3, "A", "F", None)],
                     "l_orderkey long, l_returnflag string, l_linestatus string, l_shipdate date"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    cubes = build_site_cubes(spark, scratch)
    counts = {(r.site, r.priority, r.line_status): r.cnt for r in cubes.where(
        "return_flag is null and ship_month is null").collect()}
    assert counts[("NORTH", None, None)] == counts[(None, None, None)] == 2
    assert counts[("NORTH", None, "F")] == 2 and counts[("NORTH", "1-URGENT", "O")] == 1
    # A number of partitions asked for is not packed into fewer, longer tasks.
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        cubes.explain()
    assert "REPARTITION_BY_NUM" in plan.getvalue()
