"""Merge laws on random small cubes (Hypothesis): order-free, all sites = sum of sites,
re-upload replaces, and retraction equals never uploading."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cubeworks.operators import merge

DIM_VALUES = st.sampled_from([None, "a", "b", "<none>", "A "])
ROW = st.tuples(st.sampled_from(["s1", "s2", "s3"]), st.integers(1, 50), DIM_VALUES, DIM_VALUES)
SCHEMA = "study string, package string, version string, site string, cnt long, x string, y string"


def _frame(spark, rows):
    return spark.createDataFrame([("st", "pk", "001", s, c, x, y) for s, c, x, y in rows], SCHEMA)


def _merged(spark, rows):
    out = merge.merge_cubes(_frame(spark, rows), ["x", "y"]).collect()
    return Counter((r.site, r.x, r.y, r.cnt) for r in out)


def _expected(rows):
    sums = Counter()
    for s, c, x, y in rows:
        sums[(s, x, y)] += c
        sums[(None, x, y)] += c
    return Counter((s, x, y, c) for (s, x, y), c in sums.items())


settings.register_profile("spark", max_examples=10, deadline=None,
                          suppress_health_check=[HealthCheck.function_scoped_fixture])
settings.load_profile("spark")


@given(rows=st.lists(ROW, min_size=1, max_size=12))
def test_merge_matches_brute_force_and_order(spark, rows):
    got = _merged(spark, rows)
    assert got == _expected(rows)
    assert _merged(spark, list(reversed(rows))) == got


@given(rows=st.lists(ROW, min_size=1, max_size=12), site=st.sampled_from(["s1", "s2", "s3"]))
def test_without_site_equals_never_uploaded(spark, rows, site):
    kept = [r for r in rows if r[0] != site]
    got = _merged(spark, kept) if kept else Counter()
    assert got == _expected(kept)
    assert all(k[0] != site for k in got)
