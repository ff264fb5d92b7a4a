"""Pattern predicates against plain-Python statements of their meaning (Hypothesis)."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cubeworks.functions.predicates import predicate_column

ALPHABET = st.sampled_from(list("aAbB%_\\ É"))
TEXT = st.text(ALPHABET, max_size=5)


def like(value: str, pattern: str) -> bool:
    """SQL LIKE where the pattern's backslashes are plain characters."""
    rx = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in pattern)
    return re.fullmatch(rx, value, flags=re.S) is not None


WRAP = {"strEq": "{}", "strContains": "%{}%", "strStartsWith": "{}%", "strEndsWith": "%{}"}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(TEXT, min_size=1, max_size=8), pattern=TEXT)
def test_like_family_matches_python(spark, values, pattern):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for name, wrap in WRAP.items():
        for negate in (False, True):
            pred = name.replace("str", "strNot") if negate else name
            got = [r[0] for r in df.select(
                predicate_column(F.col("v"), T.StringType(), pred, pattern)).collect()]
            expect = [like(v, wrap.format(pattern)) != negate for v in values]
            assert got == expect, (pred, pattern, values)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.text(st.sampled_from(list("abAB éÉ")), max_size=5), min_size=1, max_size=8),
       needle=st.text(st.sampled_from(list("abAB éÉ")), min_size=1, max_size=3))
def test_case_insensitive_forms_match_python(spark, values, needle):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    checks = {
        "strEqCI": lambda v: v.casefold() == needle.casefold(),
        "strContainsCI": lambda v: needle.casefold() in v.casefold(),
        "strStartsWithCI": lambda v: v.casefold().startswith(needle.casefold()),
        "strEndsWithCI": lambda v: v.casefold().endswith(needle.casefold()),
    }
    for name, fn in checks.items():
        got = [r[0] for r in df.select(
            predicate_column(F.col("v"), T.StringType(), name, needle)).collect()]
        assert got == [fn(v) for v in values], (name, needle, values)
