"""Shards hold every row once, in exact sizes, and each order is as likely as any other."""

from collections import Counter
from math import comb

import numpy as np
import pytest

from cubeworks.llm import sharding

SCHEMA = "doc_id long, text string, slot string, part int"


def test_draws_follow_the_hypergeometric_law():
    rng = np.random.default_rng(1)
    for good, bad, taken in [(5, 7, 4), (40, 3, 20), (1, 9, 5)]:
        seen = Counter(sharding.hypergeometric(good, bad, taken, rng) for _ in range(20000))
        for k in range(taken + 1):
            share = comb(good, k) * comb(bad, taken - k) / comb(good + bad, taken)
            assert abs(seen[k] / 20000 - share) < 0.015
    large = [sharding.hypergeometric(3 * 10**10, 2 * 10**10, 10**10, rng) for _ in range(200)]
    deviation = (10**10 * 0.6 * 0.4 * 0.8) ** 0.5
    assert abs(np.mean(large) - 6 * 10**9) < deviation / 3
    assert 0.8 < np.std(large) / deviation < 1.2


def test_all_tasks_see_one_matrix_whose_sums_are_exact():
    rows, bins = [7, 0, 120, 33, 1], [41, 40, 40, 40]
    matrix = [sharding.matrix_row(np.cumsum(rows), part, bins, 3) for part in range(5)]
    assert [sum(row) for row in matrix] == rows
    assert [sum(column) for column in zip(*matrix, strict=True)] == bins


@pytest.mark.parametrize("total", [0, 3, 8, 5000])
def test_every_row_lands_once_in_shards_of_equal_size(spark, total):
    rows = [(i % 97 or None, None if i % 5 == 0 else "é" * (i % 50), "clash", i) for i in range(total)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = sharding.shuffle_into_shards(docs).collect()
    assert Counter((r["doc_id"], r["text"], r["part"]) for r in found) == Counter((a, b, d) for a, b, _, d in rows)
    slots = {shard: sorted(r["slot"] for r in found if r["shard"] == shard) for shard in range(8)}
    assert all(held == list(range(len(held))) for held in slots.values())
    sizes = [len(held) for held in slots.values()]
    assert max(sizes) - min(sizes) <= 1


def test_each_row_is_as_likely_in_any_place(spark):
    docs = spark.range(6).repartition(2)
    seen = Counter()
    for seed in range(40):
        for row in sharding.shuffle_into_shards(docs, shards=2, seed=seed).collect():
            seen[row["id"], row["shard"], row["slot"]] += 1
    assert len(seen) == 36 and max(seen.values()) < 20


def test_query_tells_sizes_and_checksums_of_whole_texts(spark, tmp_path):
    rows = [(1, "é", "x", 1), (2, None, "x", 1), (3, "", "x", 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in sharding.shard_documents(spark, str(tmp_path)).collect()}
    assert [found[i]["size"] for i in (1, 2, 3)] == [3, 1, 1]
    assert [found[i]["text_crc32"] for i in (1, 2, 3)] == [0x0E048D3E, 0, 0]
    assert {r["law"] for r in found.values()} == {"rows"}
