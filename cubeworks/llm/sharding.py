"""Shuffle documents uniformly into shards of exactly equal row counts.

How many rows each input partition sends to each bin is drawn from the law that a uniform
shuffle of all rows would give: a matrix with hypergeometric entries whose rows and columns add
up exactly. Each partition then deals its rows out in random order, the rows are exchanged, and
each bin puts its own in random order. Since the size of every bin is known beforehand, a row's
slot is final without counting again. A shard is a row of bins, so no task holds a whole shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeworks.llm.scratch import keep

#: Bins grow in number and in size alike: about the root of all rows divided by this.
ROOT_SHARE = 16


def hypergeometric(good: int, bad: int, taken: int, rng: np.random.Generator) -> int:
    """How many of ``taken`` rows drawn from ``good`` and ``bad`` ones are good.

    Inverts the distribution over the values around its mean; those left out have together a
    probability under 1e-30. Unlike numpy's own, it takes populations of any size.
    """
    low, high = max(0, taken - bad), min(good, taken)
    if low == high:
        return low
    total = good + bad
    mean = taken * (good / total)
    reach = 12 * (mean * (bad / total) * ((total - taken) / (total - 1))) ** 0.5 + 64
    low, high = max(low, int(mean - reach)), min(high, int(mean + reach) + 1)
    k = np.arange(low, high, dtype="f8")
    steps = np.log((good - k) / (k + 1)) + np.log((taken - k) / (bad - taken + k + 1))
    weights = np.concatenate([[0.0], np.cumsum(steps)])
    reached = np.cumsum(np.exp(weights - weights.max()))
    return low + int(np.searchsorted(reached, rng.random() * reached[-1], side="right"))


def draw(room: list[int], taken: int, rng: np.random.Generator) -> list[int]:
    """Deal ``taken`` rows at random into bins that have ``room``."""
    rest, dealt = sum(room), []
    for size in room:
        rest -= size
        dealt.append(hypergeometric(size, rest, taken, rng))
        taken -= dealt[-1]
    return dealt


def matrix_row(ends: np.ndarray, part: int, bins: list[int], seed: int) -> list[int]:
    """How many rows partition ``part`` sends to each of ``bins``.

    ``ends`` counts the rows up to the end of each partition. Partitions are halved until one
    is left, and the bins' room is drawn for each half. The draws depend on the half and
    ``seed`` alone, so all tasks agree on one matrix that none of them holds.
    """
    low, high, room = 0, len(ends), bins
    while high - low > 1:
        middle = (low + high) // 2
        rows = int(ends[middle - 1] - (ends[low - 1] if low else 0))
        first = draw(room, rows, np.random.default_rng([seed, low, high]))
        if part < middle:
            high, room = middle, first
        else:
            low, room = middle, [have - gone for have, gone in zip(room, first, strict=True)]
    return room


def shuffle_into_shards(docs: DataFrame, shards: int = 8, seed: int = 17) -> DataFrame:
    """``docs`` with ``shard``, from 0, and ``slot``, the place in it, gapless from 0.

    Every order of all rows is equally likely, and shards differ by one row at most. All
    columns come along unread, null or not, and rows may repeat; only columns already called
    shard or slot are replaced. An empty table gives no row.
    """
    columns = [name for name in docs.columns if name.lower() not in ("shard", "slot")]
    # Written with each row's place, so that later passes see the same partitions whatever
    # happens to the cluster in between.
    rows = keep(docs.select(F.struct(*map(F.col, columns)).alias("row"), F.spark_partition_id().alias("part"),
                            F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("at")), "unshuffled")
    counts = {row["part"]: row["count"] for row in rows.groupBy("part").count().collect()}
    ends = np.cumsum([counts.get(part, 0) for part in range(max(counts, default=0) + 1)])
    total = int(ends[-1])
    count = shards * max(1, isqrt(total) // (ROOT_SHARE * shards))
    edges = [total * k // count for k in range(count + 1)]
    bins = [edges[k + 1] - edges[k] for k in range(count)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, goes, places = None, None, None
        for batch in batches:
            parts, at = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            to, order = np.empty(len(at), "i4"), np.empty(len(at), "i8")
            for part in np.unique(parts):
                if part != known:
                    rng = np.random.default_rng([seed, int(part)])
                    goes = rng.permutation(np.repeat(np.arange(count, dtype="i4"),
                                                     matrix_row(ends, int(part), bins, seed)))
                    places, known = rng.integers(0, 1 << 62, len(goes)), part
                mine = parts == part
                to[mine], order[mine] = goes[at[mine]], places[at[mine]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(to), pa.array(order)],
                                             names=["row", "part", "at", "bin", "place"])

    dealt = rows.mapInArrow(deal, rows.selectExpr("*", "0 as bin", "0L as place").schema)
    # One partition per bin, so that a row's position in it is its place in the bin.
    placed = (dealt.repartitionById(count, F.col("bin")).sortWithinPartitions("place", "part", "at")
              .withColumn("position", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1))
              .withColumn("shard", F.expr(f"bin div {count // shards}").cast("int")))
    start = F.expr(f"{total}L * bin div {count} - {total}L * (shard * {count // shards}) div {count}")
    return placed.select(*[F.col("row").getField(name).alias(name) for name in columns], "shard",
                         (start + F.col("position")).alias("slot"))


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shuffle all documents of a folder into eight shards; return where each one went."""
    placed = shuffle_into_shards(spark.read.parquet(f"{base_dir}/documents.parquet"))
    text = F.coalesce("text", F.lit(""))
    return placed.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                         F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
