"""The secret scan on made-up texts: held-out findings, exact places and odd rows."""

import hashlib
import random

import pytest

from cubeworks.llm import secret_scan

DOCS = "doc_id long, text string, path string, start string, found string"
LABELLED = "text string, path string, start long, length long, secret int, score string"
WORDS = "river stone bird cloud winter garden harbour lantern".split()


def made_up(n):
    """A made-up text with one made-up key or one harmless commit id, and where it stands."""
    rng = random.Random(n)
    key = hashlib.sha1(str(n).encode()).hexdigest()
    lead = " ".join(rng.choices(WORDS, k=8)) + (' token = "' if n % 2 else " commit ")
    return f"{lead}{key} {' '.join(rng.choices(WORDS, k=8))}", len(lead), key, n % 2


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(t, None, s, len(k), y, "x") for t, s, k, y in map(made_up, range(200))]
    return spark.createDataFrame([*rows, rows[0], (None, None, 1, 1, 1, "x"), ("a", "b", 0, None, 1, "x")],
                                 LABELLED)


def test_finds_held_out_secrets_in_place(spark, labelled):
    cases = {n: made_up(n) for n in range(1000, 1060)}
    joined = "\n".join(text for text, *_ in cases.values())
    rows = [(n, text, None, "x", "y") for n, (text, *_) in cases.items()]
    odd = [(1, None, None, "x", "y"), (2, "", None, "x", "y"), (3, joined * 20, "a/b", "x", "y"), rows[1]]
    found = secret_scan.scan(spark.createDataFrame([*rows, *odd, (None, rows[1][1], None, "x", "y")], DOCS),
                             labelled).collect()
    short = [r for r in found if r.doc_id and r.doc_id >= 1000]
    assert len(short) == 61
    right = sum(r.secret == bool(cases[r.doc_id][3]) for r in short)
    assert right >= 0.95 * len(short)
    assert all((r.start, r.found) == cases[r.doc_id][1:3] for r in short)
    long = [r for r in found if r.doc_id == 3]
    assert len(long) == 60 * 20
    assert all((joined * 20)[r.start:r.start + r.length] == r.found for r in long)


def test_short_and_mixed_values_of_credential_names_are_candidates(spark):
    # Made-up credentials.
    values = {'password = "{}"': "hunter2!", "DB_PASSWORD={};": "p@ss.w$rd9", "{{'api_key': '{}'}}": 'a"b,c;d9',
              "a_very_long_client_secret={}": "Zx81kQ", "?token={}&page=2": "ab12cd34", "passphrase '{}'": "blue.fish",
              "sum={}": "0123456789abcdef0123", "see {}, then": "QUJDREVGR0hJSktMTU5PUA=="}
    texts = ["made up: " + lead.format(value) + "\n" for lead, value in values.items()]
    docs = spark.createDataFrame([(1, "".join(texts), None, "x", "y")], DOCS)
    found = sorted(secret_scan.candidates(docs).collect(), key=lambda r: r.start)
    assert [r.found for r in found] == list(values.values())
    assert all("".join(texts)[r.start:].startswith(r.found) for r in found)


def test_without_labels_every_candidate_stays(spark, labelled):
    docs = spark.createDataFrame([(1, made_up(4)[0], None, "x", "y")], DOCS)
    rows = secret_scan.scan(docs, labelled.limit(0)).collect()
    assert [(r.score, r.secret) for r in rows] == [(1.0, True)]
    assert secret_scan.scan(docs.limit(0), labelled).count() == 0
