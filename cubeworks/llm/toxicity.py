"""Score documents for toxicity with a counterfactually regularised classifier.

A logistic model over words and word stems. For every labelled sentence that names a group of
people, a twin with another group's name is made, and the model is penalised for scoring the
two differently. So it learns from what is said, not from who is mentioned.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Interchangeable names of groups of people. Each row is swapped within itself.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"), ("gay", "straight", "lesbian", "bisexual"),
    ("transgender", "cisgender"), ("immigrants", "locals"), ("disabled", "able-bodied"),
)
#: Bounds of what the model is fitted on. Scoring covers every document.
MAX_LABELLED, MAX_FEATURES = 12_000, 1_000
STEMS = (3, 4, 5, 6)
WORDS = re.compile(r"[^\W\d_]+")


def features(text: str | None) -> set[str]:
    """The distinct lower-case words of a text and the stems (first letters) of longer ones."""
    words = set(WORDS.findall((text or "").lower()))
    return words | {f"{word[:n]}-" for n in STEMS for word in words if len(word) > n}


def choose_sample(docs: DataFrame, labels: DataFrame, most: int) -> tuple[pd.DataFrame, float]:
    """Texts and labels of up to ``most`` labelled documents, spread evenly by a hash of the id.

    Half of the places are for toxic documents; equal texts come along once. Also returns the
    share of toxic ones among all ``labels``. Only the chosen documents' texts leave their place.
    """
    rows = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {bool(r["t"]): r["n"] for r in
             rows.groupBy((F.col("toxic") > 0).alias("t")).agg(F.count("*").alias("n")).collect()}
    parts = []
    for toxic in (True, False):
        share = min(1.0, most / 2 / max(1, sizes.get(toxic, 0)))
        part = rows.where(((F.col("toxic") > 0) == toxic)
                          & (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < round(share * (1 << 20))))
        parts.append(part.select("doc_id", F.lit(int(toxic)).alias("toxic")).limit(most // 2))
    chosen = F.broadcast(parts[0].unionByName(parts[1]))  # ``most`` rows of two numbers
    texts = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic").toPandas()
    texts = texts.sort_values("toxic", ascending=False).drop_duplicates("text").sort_values("text", ignore_index=True)
    return texts, sizes.get(True, 0) / max(1, sum(sizes.values()))


def sparse(rows: Iterable[set[str]], columns: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the known features of each row."""
    found = [[columns[f] for f in row if f in columns] for row in rows]
    at = np.repeat(np.arange(len(found)), [len(f) for f in found])
    return at, np.fromiter((c for f in found for c in f), "i8", len(at))


def twins(texts: list[str], groups: tuple) -> list[tuple[set[str], set[str]]]:
    """Features of each sentence that names a group, and of the same with another name."""
    other = {term: row[(k + 1) % len(row)] for row in groups for k, term in enumerate(row)}
    pattern = re.compile(r"\b(" + "|".join(map(re.escape, other)) + r")\b")
    found = []
    for text in texts:
        for sentence in re.split(r"[.!?\n]+", (text or "").lower()):
            if pattern.search(sentence):
                swapped = pattern.sub(lambda m: other[m[0]], sentence)
                found.append((features(sentence), features(swapped)))
    return found


def fit(texts: list[str], toxic: np.ndarray, groups: tuple = IDENTITY_TERMS,
        fairness: float = 10.0, ridge: float = 1e-5, steps: int = 400,
        positive_share: float | None = None) -> dict[str, float]:
    """Weights by feature, the intercept under "". ``toxic`` is 0 or 1 per text.

    ``fairness`` weighs the mean squared difference in log-odds between twins. With
    ``positive_share``, the intercept is set for that share of toxic documents.
    """
    toxic = np.asarray(toxic, "f8")
    if not len(toxic) or toxic.min() == toxic.max():
        share = min(max(toxic.mean() if len(toxic) else 0.0, 0.01), 0.99)
        return {"": float(np.log(share / (1 - share)))}
    # Features are worked out twice, so that those of all texts are never held at once.
    clean, bad = Counter(), Counter()
    for text, label in zip(texts, toxic, strict=True):
        (bad if label else clean).update(features(text))
    size = (len(texts) - toxic.sum() + 1, toxic.sum() + 1)

    def contrast(feature: str) -> float:
        """How far the feature's share of toxic texts is from that of others, in its own noise."""
        odds = (bad[feature] + 0.5) / size[1] / ((clean[feature] + 0.5) / size[0])
        return abs(math.log(odds)) * (bad[feature] + clean[feature]) ** 0.5

    chosen = heapq.nsmallest(MAX_FEATURES, clean.keys() | bad.keys(), key=lambda f: (-contrast(f), f))
    del clean, bad
    columns = {feature: k for k, feature in enumerate(chosen)}
    at, col = sparse((features(text) for text in texts), columns)
    pairs = twins(texts, groups)
    here, there = sparse([a for a, _ in pairs], columns), sparse([b for _, b in pairs], columns)
    weights, bias = np.zeros(len(columns)), 0.0
    mean, spread = np.zeros(len(columns) + 1), np.zeros(len(columns) + 1)
    for step in range(1, steps + 1):
        logit = bias + np.bincount(at, weights[col], len(texts))
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - toxic) / len(texts)
        slope = np.bincount(col, error[at], len(columns)) + ridge * weights
        if pairs:
            gap = (np.bincount(here[0], weights[here[1]], len(pairs))
                   - np.bincount(there[0], weights[there[1]], len(pairs))) * 2 * fairness / len(pairs)
            slope += (np.bincount(here[1], gap[here[0]], len(columns))
                      - np.bincount(there[1], gap[there[0]], len(columns)))
        slope = np.append(slope, error.sum())
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        move = 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-6)
        weights, bias = weights - move[:-1], bias - move[-1]
    if positive_share and 0 < positive_share < 1:
        drawn = toxic.mean()
        bias += np.log(positive_share / (1 - positive_share)) - np.log(drawn / (1 - drawn))
    return {"": float(bias)} | {f: float(weights[k]) for f, k in columns.items()}


def score(docs: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Return doc_id and score, the model's probability that a whole text is toxic."""
    model = docs.sparkSession.sparkContext.broadcast(weights)  # MAX_FEATURES entries at most

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        stems = {f[:-1] for f in known if f.endswith("-")}
        by_word: dict[str, tuple] = {}

        def parts(word: str) -> tuple:
            """The known features a word brings: itself and its stems."""
            found = [word] if word in known else []
            found += [f"{word[:n]}-" for n in STEMS if len(word) > n and word[:n] in stems]
            if len(by_word) < 300_000:
                by_word[word] = tuple(found)
            return tuple(found)

        for batch in batches:
            scores = []
            for text in batch.column(1):
                found: set[str] = set()
                for word in set(WORDS.findall((text.as_py() or "").lower())):
                    hit = by_word.get(word)
                    found.update(parts(word) if hit is None else hit)
                logit = known[""] + sum(known[f] for f in sorted(found) if f in known)
                scores.append(1 / (1 + np.exp(-np.clip(logit, -30, 30))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())],
                                             names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def held_out() -> F.Column:
    """Documents whose labels are never learned from: a third, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7,
                    max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Return doc_id, held_out, score and predicted for every row of ``docs``.

    Learns from ``labels`` (doc_id, toxic) outside the held-out third, at most
    ``max_labelled`` of them. A null text scores as an empty one. Without labels of both
    kinds every document gets the same low or high score.
    """
    sample, share = choose_sample(docs, labels.where(~held_out()), max_labelled)
    weights = fit(sample["text"].tolist(), sample["toxic"].to_numpy(), positive_share=share)
    return score(docs, weights).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))


def score_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of all documents of a folder, learned from its labels."""
    return score_documents(spark.read.parquet(f"{base_dir}/documents.parquet"),
                           spark.read.parquet(f"{base_dir}/labels.parquet"))
