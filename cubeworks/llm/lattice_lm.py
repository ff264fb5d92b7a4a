"""Score texts with a unigram language model over all subword segmentations.

The pieces of an existing vocabulary form a lattice over each word. A forward recursion in
log space adds up every path through it, which gives the word's marginal probability rather
than that of one segmentation. The vocabulary's own scores start the piece probabilities; expected
piece counts over all distinct training words then refit them. A word seen in training keeps
its own share of the probability, less a discount that goes to the lattice, which spells all
words, seen or not.
"""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeworks.llm.scratch import keep

VOCABULARY = "piece_bpe_32k.model"
WORD_START = "▁"
#: Probability of the escape that spells a character outside the vocabulary, and of each such.
ESCAPE, UNSEEN = 1e-6, 1 / 1_114_112
REFITS, DISCOUNT = 1, 0.5
#: Words with at least this share of all tokens are looked up in each task, others by a join.
COMMON = 5e-6
PARTS = pa.schema([("row", pa.int64()), ("key", pa.int64()), ("times", pa.int32()),
                   ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("size", pa.int64()),
                   ("seen", pa.int64()), ("base", pa.float64()), ("fit", pa.float64())])


def load_scores(path: str) -> dict[str, float]:
    """Log-probabilities of the pieces of a vocabulary file, from its scores.

    Scores of merge vocabularies are negative ranks; the r-th best piece then starts with a
    weight of 1 / (r + 10). Real log-probabilities are used as they are.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    scores = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    if min(scores.values()) < -1000:
        scores = {piece: -math.log(10 - score) for piece, score in scores.items()}
    total = math.log(math.fsum(map(math.exp, scores.values())))
    return {piece: score - total for piece, score in scores.items()}


def log_sum(terms: list[float]) -> float:
    top = max(terms)
    return top if len(terms) == 1 else top + math.log(sum([math.exp(t - top) for t in terms]))


class Lattice:
    """The segmentations of a word into pieces, weighed by their log-probabilities.

    What lies before a position depends on the text up to there only, so a word reuses it for
    the start that it shares with the word before. Sorted words share the most.
    """

    def __init__(self, scores: dict[str, float]):
        # Ends of pieces that are no pieces themselves have no score, so a search can stop early.
        self.scores: dict[str, float | None] = {piece[k:]: None for piece in scores for k in range(1, len(piece))}
        self.scores |= scores
        self.unseen = math.log(ESCAPE * UNSEEN)
        self.text = ""
        #: For each end position, the start and score of the pieces that end there.
        self.ends: list[list[tuple[int, float]]] = [[]]
        #: For each position, the log-probability of all paths that lead there.
        self.total = [0.0]

    def read(self, word: str) -> str:
        """Bring ``ends`` and ``total`` to ``word``; return the text they are for."""
        text, scores, ends, total = WORD_START + word, self.scores, self.ends, self.total
        same = 0
        for ours, last in zip(text, self.text, strict=False):
            if ours != last:
                break
            same += 1
        del ends[same + 1:], total[same + 1:]
        for end in range(same + 1, len(text) + 1):
            arcs = []
            for start in range(end - 1, -1, -1):
                part = text[start:end]
                if part not in scores:
                    break
                score = scores[part]
                if score is not None:
                    arcs.append((start, score))
            if scores.get(text[end - 1]) is None:
                arcs.append((end - 1, self.unseen))
            ends.append(arcs)
            total.append(log_sum([total[start] + score for start, score in arcs]))
        self.text = text
        return text

    def log_probability(self, word: str) -> float:
        """Natural log of the word's probability, summed over all segmentations."""
        self.read(word)
        return self.total[-1]

    def expect(self, word: str, counts: dict[str, float]) -> None:
        """Add the expected number of uses of each piece in ``word``."""
        text = self.read(word)
        before, whole = self.total, self.total[-1]
        after: list[float | None] = [None] * len(text) + [0.0]
        for end in range(len(text), 0, -1):
            rest = after[end]
            if rest is None:
                continue
            for start, score in self.ends[end]:
                path, other = rest + score, after[start]
                counts[text[start:end]] += math.exp(before[start] + path - whole)
                after[start] = path if other is None else log_sum([path, other])


def refit(words: DataFrame, scores: dict[str, float]) -> dict[str, float]:
    """Piece log-probabilities from expected counts over the rows of ``words`` (word).

    Only a count per piece of the vocabulary reaches the driver. Pieces never used keep half
    a count, so every text they can spell stays possible.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, counts = Lattice(scores), defaultdict(float)
        for batch in batches:
            for word in batch.column(0).to_pylist():
                lattice.expect(word, counts)
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()),
                                          pa.array(list(counts.values()), pa.float64())], names=["piece", "uses"])

    used = dict(words.select("word").mapInArrow(run, "piece string, uses double")
                .groupBy("piece").agg(F.sum("uses")).collect())
    smoothed = {piece: used.get(piece, 0.0) + 0.5 for piece in scores}
    total = math.fsum(smoothed.values())
    return {piece: math.log(uses / total) for piece, uses in smoothed.items()}


def word_counts(docs: DataFrame, train: Column) -> DataFrame:
    """Every distinct word of ``docs`` and ``n``, how often it occurs where ``train`` holds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learn, others = Counter(), set()
            for text, flag in zip(batch.column(0).cast(pa.large_binary()), batch.column(1), strict=True):
                (learn if flag.as_py() else others).update((text.as_py() or b"").lower().split())
            words = list(learn.keys() | others)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()).cast(pa.string()), pa.array([learn[w] for w in words], pa.int64())],
                names=["word", "n"])

    return (docs.select("text", train.alias("train")).mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def score_texts(docs: DataFrame, train: Column, vocabulary: str) -> DataFrame:
    """Return doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    ``train`` marks the documents to learn from. Tokens are white-space separated words, ASCII
    letters in lower case, and one end per text; a null text has the end alone. ``base_score``
    is a smoothed word unigram model; ``score`` is the lattice model, both log10. Every row
    is scored by itself, also where a doc_id repeats; those with a null id are learned from.
    """
    train = F.coalesce(train, F.lit(True))
    counted = keep(word_counts(docs, train).sortWithinPartitions("word"), "words")
    ends = docs.where(train).count()
    totals = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    tokens, kinds = totals[0] + ends, totals[1] + (ends > 0)
    scores = load_scores(vocabulary)
    for _ in range(REFITS):
        scores = refit(counted.where("n > 0"), scores)
    spread = math.log10(tokens + 0.5 * (kinds + 1))
    words = totals[1]
    spell = math.log10(DISCOUNT * words / tokens) if words else 0.0
    stop = math.log10(max(ends, 0.5) / max(tokens, 1))

    def fit(lattice: Lattice, word: str, times: int) -> float:
        """log10 of the probability that the next token is ``word``."""
        spelled = spell + lattice.log_probability(word) / math.log(10)
        own = math.log10((times - DISCOUNT) / tokens) if times else -math.inf
        return max(own, spelled) + math.log10(1 + 10 ** -abs(own - spelled))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(scores)
        for batch in batches:
            words = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [pa.array([key_of(w.encode()) for w in words], pa.int64()), batch.column(1),
                 pa.array([fit(lattice, w, n) for w, n in zip(words, batch.column(1).to_pylist(), strict=True)],
                          pa.float64())],
                names=["key", "n", "fit"])

    judged = keep(counted.mapInArrow(judge, "key long, n long, fit double"), "judged")
    # At most 1 / COMMON words can each make up COMMON of all tokens: these go to every task.
    common = {r["key"]: (r["n"], r["fit"]) for r in
              judged.where(F.col("n") >= max(1.0, COMMON * tokens)).collect()}
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        keys: dict[bytes, int] = {}
        for batch in batches:
            rows: list[tuple] = []
            for row, doc_id, train, text in zip(*(batch.column(k).to_pylist() for k in range(3)),
                                                batch.column(3).cast(pa.large_binary()), strict=True):
                words = Counter((text.as_py() or b"").lower().split())
                size, seen, base, fit = 0, 0, 0.0, 0.0
                for word, times in words.items():
                    key = keys.get(word)
                    if key is None:
                        key = key_of(word)
                        if len(keys) < 300_000:
                            keys[word] = key
                    size += times
                    if found := known.get(key):
                        seen += times
                        base += times * math.log10(found[0] + 0.5)
                        fit += times * found[1]
                    else:
                        rows.append((row, key, times, None, None, 0, 0, 0.0, 0.0))
                rows.append((row, None, 0, doc_id, not train, size, seen, base, fit))
            columns = list(zip(*rows, strict=True)) or [()] * 9
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PARTS, strict=True)],
                                             schema=PARTS)

    parts = (docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
                         train.alias("train"), "text")
             .mapInArrow(look_up, "row long, key long, times int, doc_id long, held_out boolean, "
                                  "size long, seen long, base double, fit double"))
    rare = parts.join(judged.withColumnRenamed("fit", "word_fit"), "key", "left")
    sums = rare.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"),
        F.sum("size").alias("size"),
        F.sum(F.col("seen") + F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("seen"),
        F.sum(F.col("base") + F.when(F.col("key").isNull(), 0.0).otherwise(
            F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5))).alias("base"),
        F.sum(F.col("fit") + F.coalesce(F.col("times") * F.col("word_fit"), F.lit(0.0))).alias("fit"))
    end_base = math.log10(ends + 0.5)
    return (sums.select("doc_id", "held_out", (F.col("size") + 1).alias("n_tokens"),
                        (F.col("seen") + int(ends > 0)).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
                        (F.col("base") + end_base - (F.col("size") + 1) * spread).alias("base_score"),
                        (F.col("fit") + stop).alias("score")))


def key_of(word: bytes) -> int:
    """A word's 64-bit hash as a signed number."""
    value = xxhash.xxh64_intdigest(word)
    return value - (1 << 64) if value >> 63 else value


def score_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Score all documents of a folder; a fifth of them, by a checksum of the id, is held out."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    train = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 1
    return score_texts(spark.read.parquet(f"{base_dir}/documents.parquet"), train, path)
