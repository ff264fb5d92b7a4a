"""The dual-tree search against scoring every document for every item."""

import random
import re
from collections import Counter
from math import floor, log

import numpy as np

from cubeworks.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return TERM.findall(lowered)


def expected(docs, items, top=20):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    full = [c for _, c in counts if c]
    number, length = len(full), sum(c.total() for c in full)
    result = []
    for item_id, text in items:
        scores = []
        for doc_id, held in counts:
            score = 0
            for term in terms(text):
                tf = held[term]
                if tf:
                    weight = floor(1000 * log((2 * number + 2) / (2 * sum(term in c for c in full) + 1)))
                    m = 75 + 25 * held.total() * number // length
                    score += weight * (10**9 * tf // (1000 * tf + 12 * m))
            if score > 0:
                scores.append((-score, doc_id is not None, doc_id))
        scores.sort(key=lambda s: (s[0], s[1], s[2] or 0))
        result += [(item_id, rank, s[2], -s[0]) for rank, s in enumerate(scores[:top], 1)]
    return sorted(result, key=str)


def found(spark, docs, items, **options):
    rows = ranked_search.search(
        spark.createDataFrame([(*d, "clash", 1) for d in docs], "doc_id long, text string, item string, n int").repartition(3),
        spark.createDataFrame([(*i, "clash") for i in items], "item_id long, text string, score string"), **options)
    return sorted(map(tuple, rows.collect()), key=str)


def made_up(seed, docs, items):
    draw = random.Random(seed)
    words = [f"w{k}" for k in range(60)] + ["Élan", "naïve", "X1", "東京"]
    weights = [1 / (k + 1) for k in range(len(words))]

    def text(most):
        return "-".join(draw.choices(words, weights, k=draw.randint(1, most)))

    return [(k, text(60)) for k in range(docs)], [(k, text(12)) for k in range(items)]


def test_equals_brute_force(spark):
    docs, items = made_up(1, 900, 30)
    docs += docs[:40] + [(None, docs[0][1]), (2000, None), (2001, ""), (2002, "...")]
    items += [(1, None), (2, ""), (None, "w1 w1 É"), (3, "nowhere"), (3, "w5")]
    assert found(spark, docs, items) == expected(docs, items)


def test_batches_of_items_give_the_same(spark, monkeypatch):
    docs, items = made_up(2, 120, 20)
    monkeypatch.setattr(ranked_search, "BATCH_TERMS", 30)
    assert found(spark, docs, items, top=3) == expected(docs, items, top=3)


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a")]) == []
    assert found(spark, [(1, "a")], []) == []
    assert found(spark, [(1, None)], [(1, None)]) == []


def test_bounds_leave_out_pairs_without_losing_documents():
    rng, width = np.random.default_rng(4), 400
    topics = rng.permutation(width).reshape(8, 50)
    items = [{int(t): 1 for t in rng.choice(topics[k % 8], 10)} for k in range(64)]
    search = ranked_search.Search(items, np.full(width, 1000), 5)
    rows = np.repeat(np.arange(1024), 20)
    cells = np.unique(rows * width + topics[rows % 8, rng.integers(0, 50, len(rows))])
    for block in range(4):
        value = rng.integers(1, 1000, len(cells))
        search.add(np.arange(1024) + block * 1024, cells // width, cells % width, value)
    assert search.pairs < 4 * 64 * 8 / 3
