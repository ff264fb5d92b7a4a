"""Find the best documents for many query texts at once, by an exact dual-tree search.

Documents are read once into term counts of the queries' words. Each task then builds two
hierarchies, one over a block of documents and one over the queries, in which a node holds the
largest value of each term below it. The product of two nodes bounds every score between them,
so a pair of nodes is left out as soon as that bound is under the weakest k-th score of its
queries. Scores are whole numbers, and equal ones rank by document id.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cubeworks.llm.scratch import keep

#: Queries are served in batches of about this many terms, so that tasks can hold their trees.
BATCH_TERMS = 50_000
#: Documents and queries in a leaf, and the children of a node.
DOC_LEAF, ITEM_LEAF, CHILDREN, DEPTH = 16, 8, 8, 3
BLOCK = DOC_LEAF * CHILDREN ** (DEPTH - 1)
#: Columns of the folded vectors by which documents and queries are ordered.
FOLDED = 256
#: Stands for a null id while ids are numbers: smaller than any other, so null ranks first.
NO_ID = -(1 << 63)

#: Bytes of a term: ASCII letters, lowered, and digits, and all beyond ASCII. Others separate.
FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text: runs of letters, digits and characters beyond ASCII."""
    return (text or b"").translate(FOLD).split()


def term_counts(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """doc_id, the number of terms, and the ``known`` terms with their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, times = [], [], []
            for text in batch.column(1).cast(pa.large_binary()):
                words = terms(text.as_py())
                counts = [(known[word], n) for word, n in Counter(words).items() if word in known]
                lengths.append(len(words))
                found.append([term for term, _ in counts])
                times.append([n for _, n in counts])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                 pa.array(times, pa.list_(pa.int64()))], names=["doc_id", "n", "terms", "times"])

    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")
    return docs.select(ids, "text").mapInArrow(run, "doc_id long, n long, terms array<int>, times array<long>")


def alike(sketch: np.ndarray, leaf: int) -> np.ndarray:
    """An order of the rows in which every ``leaf`` of them are alike, by repeated halving."""
    sketch = sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1e-9)
    todo, done = [np.arange(len(sketch))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= leaf:
            done.append(rows)
            continue
        own = sketch[rows] - sketch[rows].mean(axis=0)
        across = own[np.argmax((own * own).sum(axis=1))]
        for _ in range(6):  # towards the direction in which they differ most
            across = (own @ across) @ own
            across /= max(np.linalg.norm(across), 1e-9)
        rows = rows[np.argsort(own @ across, kind="stable")]
        half = -(-len(rows) // (2 * leaf)) * leaf
        todo += [rows[half:], rows[:half]]
    return np.concatenate(done) if done else np.arange(0)


def sketches(row: np.ndarray, term: np.ndarray, value: np.ndarray, rows: int) -> np.ndarray:
    """Sparse vectors folded to a few columns, to tell which are alike."""
    return np.bincount(row * FOLDED + term % FOLDED, value, rows * FOLDED).reshape(rows, FOLDED)


def maxima(node: np.ndarray, term: np.ndarray, value: np.ndarray, nodes: int, width: int) -> list[np.ndarray]:
    """Largest value of each term in every node, for each level from the top to the leaves."""
    leaves = np.zeros((nodes, width))
    upwards = np.argsort(value, kind="stable")  # of several values for one place, the last stays
    leaves[node[upwards], term[upwards]] = value[upwards]
    levels = [leaves]
    while len(levels) < DEPTH:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), CHILDREN)))
    return levels[::-1]


class Search:
    """The best documents so far for a batch of queries, and the queries' hierarchy."""

    def __init__(self, items: list[dict[int, int]], weights: np.ndarray, top: int):
        row = np.repeat(np.arange(len(items)), [len(item) for item in items])
        term = np.array([t for item in items for t in item], "i8")
        value = np.array([n for item in items for n in item.values()], "i8") * weights[term]
        self.order = alike(sketches(row, term, value, len(items)), ITEM_LEAF)
        self.weights, self.top = weights, top
        place = np.argsort(self.order)[row]
        self.levels = maxima(place // ITEM_LEAF, term, value, -(-len(items) // ITEM_LEAF), len(weights))
        self.leaves = []
        for leaf in range(len(self.levels[-1])):
            mine = place // ITEM_LEAF == leaf
            used, column = np.unique(term[mine], return_inverse=True)
            exact = np.zeros((len(used), ITEM_LEAF), "i8")
            exact[column, place[mine] % ITEM_LEAF] = value[mine]
            self.leaves.append((used, exact))
        room = len(self.leaves) * ITEM_LEAF
        self.scores, self.ids = np.zeros((room, top), "i8"), np.zeros((room, top), "i8")
        self.pairs = 0  # pairs of leaves whose scores were computed

    def weakest(self) -> list[np.ndarray]:
        """The lowest k-th score among the queries of each node, from the top to the leaves."""
        last = self.scores[:, -1].copy()
        last[len(self.order):] = np.iinfo("i8").max  # places without a query
        levels = [last.reshape(-1, ITEM_LEAF).min(axis=1)]
        while len(levels) < DEPTH:
            levels.append(np.minimum.reduceat(levels[-1], np.arange(0, len(levels[-1]), CHILDREN)))
        return [np.maximum(level, 1) for level in reversed(levels)]

    def add(self, ids: np.ndarray, row: np.ndarray, term: np.ndarray, value: np.ndarray) -> None:
        """Compare a block of documents, given as sparse rows, with all queries."""
        order = alike(sketches(row, term, value * self.weights[term], len(ids)), DOC_LEAF)
        ids, place = ids[order], np.argsort(order)[row]
        near = np.ones((1, len(self.levels[0])), bool)
        documents = maxima(place // DOC_LEAF, term, value, -(-len(ids) // DOC_LEAF), len(self.weights))
        for level, (ours, theirs, weakest) in enumerate(zip(documents, self.levels, self.weakest(), strict=True)):
            if level:
                near = near.repeat(CHILDREN, 0)[:len(ours)].repeat(CHILDREN, 1)[:, :len(theirs)]
            rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
            # Bounds are doubles; the factor covers their rounding.
            bounds = ours[rows] @ theirs[columns].T * (1 + 1e-9)
            near[np.ix_(rows, columns)] &= bounds >= weakest[columns]
        by_leaf = np.argsort(place, kind="stable")
        place, term, value = place[by_leaf], term[by_leaf], value[by_leaf]
        dense = np.zeros((DOC_LEAF, len(self.weights)), "i8")
        for leaf in np.flatnonzero(near.any(axis=1)):
            mine = slice(*np.searchsorted(place, [leaf * DOC_LEAF, (leaf + 1) * DOC_LEAF]))
            dense[place[mine] % DOC_LEAF, term[mine]] = value[mine]
            members = ids[leaf * DOC_LEAF:(leaf + 1) * DOC_LEAF]
            for other in np.flatnonzero(near[leaf]):
                used, exact = self.leaves[other]
                self.pairs += 1
                self._rank(other * ITEM_LEAF, members, (dense[:len(members), used] @ exact))
            dense[place[mine] % DOC_LEAF, term[mine]] = 0

    def _rank(self, first: int, ids: np.ndarray, scores: np.ndarray) -> None:
        good = (scores > 0) & (scores >= self.scores[first:first + ITEM_LEAF, -1])
        for column in np.flatnonzero(good.any(axis=0)):
            item, rows = first + column, good[:, column]
            held = np.concatenate([self.scores[item], scores[rows, column]])
            names = np.concatenate([self.ids[item], ids[rows]])
            best = np.lexsort((names, -held))[:self.top]
            self.scores[item], self.ids[item] = held[best], names[best]


def search(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """Return item_id, rank, doc_id and score of the ``top`` documents for each row of ``items``.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are ignored. A
    document scores for each term it shares with the item, by the term's rarity and its
    frequency there; only scores above 0 count. Null texts have no terms. Rows with equal or
    null ids count one by one; a null doc_id ranks first among equal scores. Without documents
    or items there is no row.
    """
    spark = docs.sparkSession
    asked = keep(items.select(F.col("item_id").cast("long"), F.col("text").cast("string"),
                              F.monotonically_increasing_id().alias("item")), "items")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches = size // (6 * BATCH_TERMS) + 1
    asked = asked.withColumn("batch", F.pmod(F.xxhash64("item"), F.lit(batches)))
    found = None
    for batch in range(batches):
        part = _search_batch(docs, asked.where(F.col("batch") == batch).sort("item").collect(), top)
        found = part if found is None else found.union(part)
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ids = F.when(F.col("doc_id") != NO_ID, F.col("doc_id"))
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("item_id", "rank", ids.alias("doc_id"), "score"))


def _search_batch(docs: DataFrame, asked: list, top: int) -> DataFrame:
    """Each task's best documents for the items ``asked``, a bounded number of rows."""
    counts = [Counter(terms((row["text"] or "").encode())) for row in asked]
    known = {word: k for k, word in enumerate(sorted(set().union(*counts)))}
    index = keep(term_counts(docs, known), "term_counts")
    documents, length = index.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    holding = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * holding.get(k, 0) + 1)))
                        for k in range(len(known))], "i8")
    vectors = [{known[word]: n for word, n in count.items()} for count in counts]
    names = [(row["item"], row["item_id"]) for row in asked]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = Search(vectors, weights, top)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                found, times = part.column(2), part.column(3).flatten().to_numpy()
                row = np.repeat(np.arange(len(found)), found.value_lengths().to_numpy())
                measure = 100 - 25 + 25 * part.column(1).to_numpy()[row] * documents // length
                state.add(part.column(0).to_numpy(), row, found.flatten().to_numpy().astype("i8"),
                          1_000_000_000 * times // (1000 * times + 12 * measure))
        place, rank = np.nonzero(state.scores)
        item = state.order[place]
        yield pa.RecordBatch.from_arrays(
            [pa.array([names[k][0] for k in item], pa.int64()), pa.array([names[k][1] for k in item], pa.int64()),
             pa.array(state.ids[place, rank]), pa.array(state.scores[place, rank])],
            names=["item", "item_id", "doc_id", "score"])

    return index.where("size(terms) > 0").mapInArrow(run, "item long, item_id long, doc_id long, score long")


def rank_for_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents of a folder closest in wording to each benchmark item."""
    return search(spark.read.parquet(f"{base_dir}/documents.parquet"),
                  spark.read.parquet(f"{base_dir}/benchmark.parquet"))
