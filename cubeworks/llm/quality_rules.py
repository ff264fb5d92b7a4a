"""Filter documents by quality rules whose cutoffs rarely reject good documents.

Each rule rejects documents in which one measure is too high. Its cutoff is chosen per
language from labelled documents: the strictest at which the exact binomial upper bound on
the share of good documents rejected stays below the allowed risk. The error probability is
divided among all cutoffs tried, so all bounds hold together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeworks.llm.scratch import keep

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_top")
SYMBOLS = b"#*$%&|<>"
OTHERS = bytes(b for b in range(256) if b not in SYMBOLS)
NOT_START = bytes(range(0x80, 0xC0))  # bytes that continue a character
NOT_UPPER = bytes(b for b in range(256) if not 65 <= b <= 90)

#: Measures, as SQL over the counts. The higher, the likelier junk.
MEASURES = {
    "symbols": "n_symbols / n_words", "repeats": "n_repeat_words / n_words",
    "dup_lines": "n_dup_lines / n_words", "capitals": "n_upper / word_chars", "top_word": "n_top / n_words",
}
#: Cutoffs tried for every measure, from strict to lenient.
CUTOFFS = tuple(round(0.05 * k, 2) for k in range(1, 20))


def measure(text: bytes | None) -> tuple[int, ...]:
    """The counts of one whole text, in the order of ``COUNTS``; zeros for a null text."""
    words = (text or b"").split()
    joined = b"".join(words)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated, end = 0, 0
    if len(windows) < len(words) - 2:
        for at, window in enumerate(zip(words, words[1:], words[2:], strict=False)):
            if windows[window] > 1:
                repeated += at + 3 - max(at, end)
                end = at + 3
    lines = [line for line in (text or b"").split(b"\n") if line.split()]
    return (len(words), len(joined.translate(None, NOT_START)), len(joined.translate(None, OTHERS)),
            len(lines) - len(set(lines)), repeated, len(joined.translate(None, NOT_UPPER)),
            max(Counter(words).values(), default=0))


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, lang and the counts of each row of ``docs`` (doc_id, lang, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measure(text.as_py()) for text in batch.column(2).cast(pa.large_binary())]
            columns = list(zip(*rows, strict=True)) or [()] * len(COUNTS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(c, pa.int64()) for c in columns)],
                names=["doc_id", "lang", *COUNTS])

    return docs.select(F.col("doc_id").cast("long"), "lang", "text").mapInArrow(
        run, "doc_id long, lang string, " + ", ".join(f"{c} long" for c in COUNTS))


def upper_bound(rejected: int, good: int, error: float) -> float:
    """Exact (Clopper-Pearson) upper bound on a rate seen ``rejected`` times in ``good``."""
    if rejected >= good:
        return 1.0
    ways = [math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1)
            for k in range(rejected + 1)]
    low, high = rejected / good, 1.0
    for _ in range(40):
        rate = (low + high) / 2
        p, q = math.log(rate), math.log1p(-rate) if rate < 1 else -math.inf
        chance = sum(math.exp(w + k * p + (good - k) * q) for k, w in enumerate(ways))
        low, high = (rate, high) if chance > error else (low, rate)
    return high


def choose_cutoffs(counts: DataFrame, labels: DataFrame, risk: float = 0.02,
                   error: float = 0.05) -> dict[str, dict[str, float]]:
    """Cutoffs by language and measure; a measure without a safe cutoff has none.

    ``labels`` has doc_id and quality (1: good). Only counts per language and cutoff reach
    the driver. The stratum of null languages is "".
    """
    good = (counts.where("n_words > 0").join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id")
            .groupBy(F.coalesce("lang", F.lit("")).alias("lang"))
            .agg(F.count("*").alias("good"), *[
                F.count_if(F.expr(formula) > cutoff).alias(f"{name}@{cutoff}")
                for name, formula in MEASURES.items() for cutoff in CUTOFFS]))
    strata = good.collect()
    each = error / max(1, len(strata) * len(MEASURES) * len(CUTOFFS))
    chosen: dict[str, dict[str, float]] = {}
    for row in strata:
        for name in MEASURES:
            for cutoff in CUTOFFS:
                rejected = row[f"{name}@{cutoff}"]
                if rejected <= risk * row["good"] and upper_bound(rejected, row["good"], each) <= risk:
                    chosen.setdefault(row["lang"], {})[name] = cutoff
                    break
    return chosen


def apply_rules(docs: DataFrame, labels: DataFrame, risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """Return doc_id, the counts, base_failed, broken (rules broken) and kept per document.

    A document fails the base rules with under 50 words or if over half of its words lie in
    repeated windows of three. All others are kept unless their language's cutoffs reject
    them. With too few labelled documents to bound the risk, a language has no cutoffs.
    """
    counts = keep(measured(docs), "counts")
    cutoffs = choose_cutoffs(counts, labels, risk, error)
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rules = [F.when((F.coalesce("lang", F.lit("")) == lang) & (F.col("n_words") > 0)
                    & (F.expr(MEASURES[name]) > cutoff), F.lit(name))
             for lang, own in sorted(cutoffs.items()) for name, cutoff in own.items()]
    broken = F.array_compact(F.array(*rules)) if rules else F.array().cast("array<string>")
    return (counts.withColumn("base_failed", base_failed).withColumn("broken", broken)
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0))
            .select("doc_id", *COUNTS[:5], "base_failed", "kept", "broken"))


def rate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality verdicts for all documents of a folder, with cutoffs from its labels."""
    return apply_rules(spark.read.parquet(f"{base_dir}/documents.parquet"),
                       spark.read.parquet(f"{base_dir}/labels.parquet"))
