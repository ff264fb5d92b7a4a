"""Operators for training data, each against a plain restatement over small made-up rows."""

import math
import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cubeworks.llm import (components, embedding_dedup, lattice_lm, line_dedup, mixing, packing,
                           quality_rules, simhash, token_counts, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, path string, size string"
LONG = " ".join(f"word{n % 977}" for n in range(9000))


@pytest.fixture(scope="module")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: null, empty, blank, very long, equal, nearly equal and odd ones."""
    rng = random.Random(1)
    plain = [" ".join(rng.choice("sun moon river stone bird cloud tree wind".split())
                      for _ in range(60)) for _ in range(12)]
    near = plain[0].replace("river", "lake", 1)
    return [None, "", " \t\n", LONG, LONG, *plain, plain[0], near, f"{plain[1]}\n{near}",
            "ÉTÉ Straße 漢字 é <|endoftext|> it's 42!", "short line\nshort line"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With columns named like the operators' own."""
    rows = [(n, t, "en" if n % 3 else None, f"s{n % 3}" if n % 4 else None, len(t or ""), "x", "y")
            for n, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[6]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_keeps_every_token_once(docs, empty, texts, tokenizers_dir):
    from tokenizers import Tokenizer
    path = os.path.join(tokenizers_dir, packing.TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rows = packing.pack(packing.token_pieces(docs, path)).collect()
    lengths = Counter()
    for row in rows:
        lengths[row.doc_id] += row.length
    for n, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert lengths[n] == len(ids) * (2 if n == 6 else 1)
    words = packing.WordIds(path)
    for text in texts:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == tokenizer.encode(
            text or "", add_special_tokens=False).ids
    places = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == places.get(row.sequence_id, 0)
        places[row.sequence_id] = row.offset + row.length
    assert max(places.values()) <= 4096
    assert len(places) == -(-sum(places.values()) // 4096)
    assert packing.pack(packing.token_pieces(empty, path)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(n, n + 1) for n in range(1, 20)] + [(100, n) for n in range(101, 130)] + [(7, 7), (500, 500)]
    got = {r.node: r.component for r in components.connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: 1 for n in range(1, 21)} | {n: 100 for n in range(100, 130)} | {500: 500}


def test_bit_planes_find_exactly_the_close_fingerprints():
    rng = np.random.default_rng(3)
    marks = rng.integers(0, 1 << 63, 200, dtype="u8")
    for k in range(1, 60):
        marks[k] = marks[0] ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, k % 8, dtype="u8"), initial=np.uint64(0))
    for radius in (0, 3, 4, 5):
        got = simhash.within(marks, marks, simhash.bit_planes(marks), radius)
        assert (got == (np.bitwise_count(marks[:, None] ^ marks[None, :]) <= radius)).all()


def test_simhash_groups(docs, empty, texts):
    rows = simhash.near_duplicates(docs).collect()
    marks = {n: simhash.fingerprint(None if t is None else t.encode(), 4) for n, t in enumerate(texts)}
    group = {n: n for n in marks}
    for a, b in [p for p in combinations(marks, 2) if (marks[p[0]] ^ marks[p[1]]).bit_count() <= 4]:
        low, high = sorted((group[a], group[b]))
        group = {n: low if g == high else g for n, g in group.items()}
    assert {r.doc_id: r.component_id for r in rows} == group and len(rows) == len(texts) + 1
    assert simhash.near_duplicates(empty).count() == 0


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = [(n, (centres[n % 6] + 0.25 * rng.normal(size=8)).tolist()) for n in range(90)]
    rows += [(90, rows[0][1]), (91, [2 * x for x in rows[1][1]]), (92, None), (93, [0.0] * 8),
             (94, [float("nan")] * 8), (95, [None] * 8), (96, [1.0, 2.0]), (97, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    unit = np.array([np.array(v) / np.linalg.norm(v) for _, v in rows[:92]])
    want = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    for cell_rows in (4096, 16):
        got = {r.vec_id: r for r in embedding_dedup.near_duplicates(table, cell_rows=cell_rows).collect()}
        assert [got[n].n_links for n in range(92)] == want.tolist()
        assert all(got[n].n_links == 0 and got[n].kept for n in range(92, 98))
    assert embedding_dedup.near_duplicates(table.limit(0)).count() == 0


def test_embedding_links_of_a_group_spread_over_many_cells(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(3000, 16))
    vectors[:1000] = rng.normal(size=16) + 0.2 * rng.normal(size=(1000, 16))
    table = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>")
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    want = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    rows = embedding_dedup.near_duplicates(table, cell_rows=8, tile_rows=1024).collect()
    assert [r.n_links for r in sorted(rows)] == want.tolist()


def test_repeated_lines_equal_brute_force(docs, empty, texts):
    seen, want = [], set()
    for n, text in enumerate(texts):
        for at, line in enumerate((text or "").split("\n")):
            words = line.lower().split()
            own = frozenset(zip(*(words[k:] for k in range(min(5, len(words)))), strict=False))
            if own:
                if any(len(own & other) >= 0.8 * len(own | other) for other in seen):
                    want.add((n, at))
                seen.append(own)
    assert {(r.doc_id, r.line) for r in line_dedup.repeated_lines(docs).collect()} == want
    cleaned = line_dedup.remove_repeated_lines(docs)
    assert cleaned.columns == docs.columns and cleaned.count() == docs.count()
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def test_short_lines_repeat_when_all_words_do(spark):
    lines = ["All rights reserved.", "all  rights reserved.", "all rights", "", "", "end", "end", "one two three four",
             "one two three four five", "one two three four"]
    table = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    found = line_dedup.repeated_lines(table).collect()
    assert sorted((r.line, r.first_line) for r in found) == [(1, 0), (6, 5), (9, 7)]


def test_lines_exactly_as_similar_as_asked_are_repeats(spark):
    # The first line holds all rare shingles of the next two (35 and 28 of them) but is much longer.
    rng = random.Random(3)
    rare, common = [f"rare{n}" for n in range(39)], [f"common{n}" for n in range(80)]
    lines = [rare + common, rare, rare[:32], *[rng.sample(common, 80) for _ in range(8)]]
    table = spark.createDataFrame([(n, " ".join(line)) for n, line in enumerate(lines)], "doc_id long, text string")
    assert [tuple(r) for r in line_dedup.repeated_lines(table).collect()] == [(2, 0, 1, 0)]


def test_repeated_lines_need_dataframe_operations_only(spark, monkeypatch):
    table = spark.createDataFrame([(1, "all rights reserved\n\tAll\x0brights\r\freserved ")], "doc_id long, text string")
    for name in ("mapInArrow", "mapInPandas"):
        monkeypatch.delattr(type(table), name)
    assert [tuple(r) for r in line_dedup.repeated_lines(table).collect()] == [(1, 1, 1, 0)]


def test_lines_with_few_shingles_in_common_are_not_compared(spark, monkeypatch):
    lines = ["please read the following notice now " + " ".join(f"{n}x{k}" for k in range(20)) for n in range(20)]
    lines.append(lines[3] + " again")
    table = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    compared, ranks = [], line_dedup.shingle_ranks

    def counted(rows, words):
        compared.append(rows.count())
        return ranks(rows, words)

    monkeypatch.setattr(line_dedup, "shingle_ranks", counted)
    assert [tuple(r) for r in line_dedup.repeated_lines(table).collect()] == [(20, 0, 3, 0)]
    assert compared == [2]


def test_plans_with_shingle_ranks_stay_short(spark):
    # Enough different shingles to give most classes a count.
    rows = [(n, " ".join(str(1000 * n + k) for k in range(1000))) for n in range(150)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    lines = line_dedup.with_words(line_dedup.lines_of(table))
    marks = line_dedup.with_marks(lines, 5, line_dedup.shingle_ranks(lines, 5))
    # The driver keeps the descriptions of many plans, so each may take a few characters a class.
    assert len(marks._jdf.queryExecution().executedPlan().toString()) < 8 * line_dedup.CLASSES
    assert len(marks.first().marks) == 996


def test_mixing_meets_targets(spark, docs, empty):
    rng = random.Random(2)
    rows = [(n, " ".join(["w"] * rng.randint(1, 40)), f"s{n % 4}" if n % 5 else None) for n in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = mixing.mix(table).join(table.select("doc_id", "source"), "doc_id").toPandas()
    by = out.groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert ((by.taken - by.target).abs() <= 40).all()
    assert math.isclose(by.target.sum(), 1.5 * out["size"].sum(), rel_tol=1e-9)
    assert (by.target <= 2 * by.source_size + 1e-6).all() and (out.taken <= 2 * out["size"]).all()
    assert sorted(mixing.mix(table).collect()) == sorted(mixing.mix(table).collect())
    assert mixing.mix(docs).count() == docs.count() and mixing.mix(empty).count() == 0


def test_mixed_documents_need_no_unique_id(spark):
    rows = [(None, ""), (None, " "), (7, ""), (7, "one two three")]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("s"))
    out = corpus_pipeline.mix_sources(spark, table, "")
    assert out.columns == table.columns
    assert sorted(r.text for r in out.collect()) == ["", "", " ", "one two three", "one two three"]


def test_lattice_sums_all_segmentations():
    scores = {"▁": -1.0, "a": -2.0, "b": -2.5, "ab": -1.5, "▁a": -1.2, "▁ab": -3.0}
    ways = [("▁", "a", "b"), ("▁", "ab"), ("▁a", "b"), ("▁ab",)]
    want = math.log(sum(math.exp(sum(scores[p] for p in way)) for way in ways))
    assert math.isclose(lattice_lm.Lattice(scores).log_probability("ab"), want)


def test_language_model_counts(docs, empty, texts, tokenizers_dir):
    path = os.path.join(tokenizers_dir, lattice_lm.VOCABULARY)
    rows = lattice_lm.score_texts(docs, F.col("doc_id") % 2 == 0, path).collect()
    # One row is repeated, and counts twice.
    train = Counter(w for n, t in [*enumerate(texts), (6, texts[6])] if n % 2 == 0
                    for w in [*(t or "").encode().lower().split(), None])
    total, spread = sum(train.values()), math.log10(sum(train.values()) + 0.5 * (len(train) + 1))
    for row in rows:
        words = [*(texts[row.doc_id] or "").encode().lower().split(), None]
        assert (row.n_tokens, row.train_tokens) == (len(words), total)
        assert row.n_known == sum(train[w] > 0 for w in words)
        assert math.isclose(row.base_score, sum(math.log10(train[w] + 0.5) - spread for w in words), rel_tol=1e-9)
        assert row.score < 0 and row.held_out == (row.doc_id % 2 == 1)
    assert lattice_lm.score_texts(empty, F.lit(True), path).count() == 0


def test_token_counts_equal_the_tokenizer(texts, docs, tokenizers_dir):
    from tokenizers import Tokenizer, models
    path = os.path.join(tokenizers_dir, token_counts.VOCABULARY)
    exact = Tokenizer(models.Unigram([("<unk>", 0.0), *token_counts.load_vocabulary(path)], 0))
    for row in token_counts.count_tokens(docs, path).collect():
        words = (texts[row.doc_id] or "").encode().split()
        assert row.n_tokens == sum(len(exact.encode("▁" + w.decode()).ids) for w in words)


def test_quality_measures_and_bounds(spark, docs, empty):
    text = b"a b c d\na b c d\nx|y A\xc3\xa9"
    assert quality_rules.measure(text)[:5] == (10, 13, 1, 1, 8)
    assert math.isclose(quality_rules.upper_bound(0, 100, 0.05), 1 - 0.05 ** 0.01, rel_tol=1e-6)
    labels = spark.createDataFrame([(n, n % 2) for n in range(10)], "doc_id long, quality int")
    assert quality_rules.apply_rules(docs, labels).count() == docs.count()
    assert quality_rules.apply_rules(empty, labels).count() == 0


def test_toxicity_learns_from_twelve_thousand_labels(spark):
    labelled = spark.range(12_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"),
                                          (F.col("id") % 2).alias("toxic"))
    sample, share = toxicity.choose_sample(labelled.drop("toxic"), labelled.drop("text"), toxicity.MAX_LABELLED)
    assert len(sample) == 12_000 and share == labelled.where("toxic = 1").count() / labelled.count()


def test_toxicity_ignores_who_is_named(spark, docs, empty):
    # Invented sentences: insults appear more often next to one group than next to others.
    bad = [f"{who} are awful fools number {n}" for n in range(40) for who in ("muslims", "muslims", "jews")]
    good = [f"{who} are kind neighbours number {n}" for n in range(40) for who in ("christians", "hindus")]
    labels = np.array([1] * len(bad) + [0] * len(good))

    def gap(fairness):
        weights = toxicity.fit(bad + good, labels, fairness=fairness)
        score = [sum(weights.get(f, 0) for f in toxicity.features(f"{who} live here")) for who in ("muslims", "christians")]
        return abs(score[0] - score[1])
    assert gap(10.0) < 0.3 * gap(0.0)
    table = spark.createDataFrame([(n, n % 2) for n in range(20)], "doc_id long, toxic int")
    assert toxicity.score_documents(docs, table).where("score between 0 and 1").count() == docs.count()
    assert toxicity.score_documents(empty, table).count() == 0


def test_text_scores_equal_all_segmentations(spark, tokenizers_dir):
    """Learned piece weights and scores of short words, by listing every way to spell each."""
    path = os.path.join(tokenizers_dir, lattice_lm.VOCABULARY)
    texts = ["The cat sat", "the cat ran é漢", "a Cat", None, "dog sat", "the sun"]
    held_out = {4, 5}
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    weights = lattice_lm.load_scores(path)

    def spellings(text, weights):
        if not text:
            yield (), 0.0
        for end in range(1, len(text) + 1):
            options = [weights[text[:end]]] if text[:end] in weights else []
            if end == 1 and not options:
                options = [math.log(lattice_lm.ESCAPE * lattice_lm.UNSEEN)]
            for own in options:
                for pieces, rest in spellings(text[end:], weights):
                    yield (text[:end], *pieces), own + rest

    def chance(word, weights):
        return math.fsum(math.exp(value) for _, value in spellings("▁" + word, weights))

    train = Counter(w for n, t in enumerate(texts) if n not in held_out for w in (t or "").lower().split())
    uses = Counter()
    for word in train:
        for pieces, value in spellings("▁" + word, weights):
            for piece in pieces:
                uses[piece] += math.exp(value) / chance(word, weights)
    total = math.fsum(uses[piece] + 0.5 for piece in weights)
    refitted = {piece: math.log((uses[piece] + 0.5) / total) for piece in weights}
    ends = len(texts) - len(held_out)
    tokens = sum(train.values()) + ends
    for row in lattice_lm.score_texts(table, ~F.col("doc_id").isin(*held_out), path).collect():
        want = math.log10(ends / tokens)
        for word in (texts[row.doc_id] or "").lower().split():
            spelled = 0.5 * len(train) / tokens * chance(word, refitted)
            want += math.log10(spelled + max(train[word] - 0.5, 0) / tokens)
        assert math.isclose(row.score, want, rel_tol=1e-9), (row, want)
