"""Mix sources to target weights by entropy balancing.

Each document gets a rate, its expected number of copies. Among all rates that give every
source its target of words, those closest to 1 in relative entropy are exponential in the
document's size. Newton's method solves the convex dual, one number per source, by
aggregating over all documents in every step. Rates are then rounded to whole copies. Only
DataFrame functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cubeworks.llm.scratch import WORD, keep

ROUNDS, TOLERANCE = 40, 1e-9
#: Documents of one source and size are ranked in groups of about this many.
RANK_ROWS = 4096


def source_targets(sizes: DataFrame, weights: tuple = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Return key, source_size and target for each source of ``sizes`` (key, source, size).

    Sources by code point, null last, weigh ``weights``, repeating, and divide ``share``
    times all words. No target exceeds ``most`` times its source; what is over goes to the
    others by weight. The window runs over one row per source.
    """
    sources = sizes.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]),
                   (F.row_number().over(by_name) - 1) % len(weights))
    sources = sources.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
    # What a unit of weight gets if exactly the sources that reach their cap before a given
    # one are capped; the true share is the largest of these.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "key")
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    waiting = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    unit = (share * F.sum("source_size").over(everything) - before) / waiting
    return (sources.withColumn("unit", unit)
            .withColumn("unit", F.max("unit").over(everything))
            .select("key", "source_size",
                    F.coalesce(F.least("cap", F.col("unit") * F.col("weight")), "cap").alias("target")))


def solve_tilts(levels: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """Return key and tilt: the dual solution for ``levels`` (key, size, n).

    A document of ``size`` has the rate ``min(most, exp(tilt * size))``. Newton steps that
    leave the bracket known to hold the solution are replaced by its middle.
    """
    top = math.log(most)
    state = keep(levels.where("size > 0").groupBy("key").agg(F.sum(F.col("size") * F.col("n")).alias("words"))
                 .join(targets, "key")
                 .select("key", "target", "words", 
                         F.when(F.col("target") < most * F.col("words"), 0.0).otherwise(top).alias("tilt"),
                         F.lit(-50.0).alias("low"), F.lit(top).alias("high"), F.lit(False).alias("done")),
                 "tilts")
    rate = F.exp(F.least(F.lit(top), F.col("tilt") * F.col("size")))
    for _ in range(ROUNDS):
        sums = (levels.where("size > 0").join(state, "key").groupBy("key")
                .agg(F.sum(F.col("n") * F.col("size") * rate).alias("value"),
                     F.sum(F.when(F.col("tilt") * F.col("size") < top,
                                  F.col("n") * F.col("size") * F.col("size") * rate)
                           .otherwise(0.0)).alias("slope")))
        over = F.col("value") > F.col("target")
        step = F.col("tilt") - F.try_divide(F.col("value") - F.col("target"), F.col("slope"))
        middle = (F.col("low") + F.col("high")) / 2
        state = keep(
            state.join(sums, "key")
            .withColumn("high", F.when(over, F.col("tilt")).otherwise(F.col("high")))
            .withColumn("low", F.when(over, F.col("low")).otherwise(F.col("tilt")))
            .withColumn("done", F.abs(F.col("value") - F.col("target")) <= TOLERANCE * F.col("words") + 0.5)
            .withColumn("tilt", F.when(F.col("done"), F.col("tilt"))
                        .when((step > F.col("low")) & (step < F.col("high")), step).otherwise(middle))
            .select(state.columns), "tilts")
        if state.where("not done").isEmpty():
            break
    return state.select("key", "tilt")


def mix(docs: DataFrame, weights: tuple = (3, 1, 2), share: float = 1.5, most: int = 2,
        row: str | None = None) -> DataFrame:
    """Return doc_id, size, source_size, target, taken and copies for ``docs``.

    Reads doc_id, source and text. ``size`` is the number of words (null text: 0); ``taken``
    is ``copies * size``, with 0 to ``most`` copies. A source's total differs from its target
    by less than its largest document. Documents without words are taken once. A repeated
    doc_id is treated as documents of its own. The result depends on the rows alone. ``row``
    names a column that tells rows apart, null or repeated doc_id or not; it comes along.
    """
    own = [row] if row else []
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    sizes = keep(docs.select(*own, "doc_id", "source", key.alias("key"),
                             F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
                 .withColumn("part", F.xxhash64("doc_id")), "sizes")
    targets = keep(source_targets(sizes, weights, share, most), "targets")
    levels = keep(sizes.groupBy("key", "size").agg(F.count("*").alias("n")), "levels")
    tilts = solve_tilts(levels, targets, most)
    rate = (F.when(F.col("target") >= most * F.col("source_size"), float(most))
            .otherwise(F.exp(F.least(F.lit(math.log(most)), F.col("tilt") * F.col("size")))))
    rates = levels.join(targets, "key").join(tilts, "key", "left").withColumn(
        "rate", F.when(F.col("size") == 0, 1.0).otherwise(rate))
    # Copies follow the running sum of rates over documents in order of size. Neighbours are
    # nearly equal in size, so rounding errors cancel in words as well as in copies.
    by_size = Window.partitionBy("key").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    rates = keep(rates.withColumn("before", F.coalesce(F.sum(F.col("n") * F.col("rate")).over(by_size), F.lit(0.0)))
                 .withColumn("parts", F.ceil(F.col("n") / RANK_ROWS)), "rates")
    placed = (sizes.join(rates, ["key", "size"])
              .withColumn("bucket", F.pmod("part", F.col("parts"))))
    in_bucket = placed.groupBy("key", "size", "bucket").agg(F.count("*").alias("members"))
    ahead = Window.partitionBy("key", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    in_bucket = in_bucket.select("key", "size", "bucket",
                                 F.coalesce(F.sum("members").over(ahead), F.lit(0)).alias("ahead"))
    rank = (F.col("ahead") + F.row_number().over(
        Window.partitionBy("key", "size", "bucket").orderBy("part", "doc_id", *own)))

    def reached(rows: Column) -> Column:
        return F.floor(F.col("before") + rows * F.col("rate") + 0.5)

    return (placed.join(in_bucket, ["key", "size", "bucket"]).withColumn("rank", rank)
            .withColumn("copies", F.when(F.col("size") == 0, 1)
                        .otherwise(F.least(F.lit(most), reached(F.col("rank")) - reached(F.col("rank") - 1)))
                        .cast("int"))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.col("copies")).alias("taken"), "copies", *own))


def mix_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix all documents of a folder at the default source weights."""
    return mix(spark.read.parquet(f"{base_dir}/documents.parquet"))
