"""Find near-duplicate documents by SimHash fingerprints a few bits apart.

Distinct fingerprints are dealt into buckets in which any two close ones must meet, and are
compared there by bit planes: one machine word holds the same bit of 64 fingerprints, bitwise
carry-save counters update 64 distances at once, and a block is abandoned as soon as every
distance in it exceeds the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeworks.llm.components import connected, spanning_labels
from cubeworks.llm.scratch import keep, meeting_groups, rows_of

BUCKET_ROWS = 1024
SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words.

    ASCII letters count as lower case. A bit is set if it is in over half of the shingles'
    XXH64 hashes, repeated shingles counting each time.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(word) + 1 for word in words)]
    starts = [0, *(end + 1 for end in ends[:-1])]
    width = min(shingle_words, len(words))
    spans = zip(starts, ends[width - 1:], strict=False)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in spans), "<u8",
                         len(words) - width + 1)
    counts = np.zeros(64, "i8")
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[at:at + HASHES_AT_ONCE].view("u1").reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype="u4")
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add ``fingerprint``, a signed 64-bit integer, to the ids of ``docs`` (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(text.as_py(), shingle_words)
                              for text in batch.column(1).cast(pa.large_binary())], "u8")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view("i8"))],
                                             names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, fingerprint long")


def bit_planes(marks: np.ndarray) -> np.ndarray:
    """Row b holds bit b of all ``marks``, 64 to a machine word."""
    padded = np.zeros(-(-len(marks) // 64) * 64, "<u8")
    padded[:len(marks)] = marks
    bits = np.unpackbits(padded.view("u1").reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little")
    return np.ascontiguousarray(planes).view("<u8")


def within(queries: np.ndarray, marks: np.ndarray, planes: np.ndarray, radius: int) -> np.ndarray:
    """Boolean matrix: which of ``marks`` differ from each query in at most ``radius`` bits."""
    shape = (len(queries), planes.shape[1])
    width = radius.bit_length()
    counters = [np.zeros(shape, "<u8") for _ in range(width)]
    full = np.zeros(shape, "<u8")  # distances past what the counters hold
    ones = np.uint64(0xFFFFFFFFFFFFFFFF)

    def beyond() -> np.ndarray:
        """Distances over the radius, comparing the counters from the highest bit down."""
        over, same = full, ~np.uint64(0)
        for k in reversed(range(width)):
            if radius >> k & 1:
                same = same & counters[k]
            else:
                over, same = over | same & counters[k], same & ~counters[k]
        return over

    for plane in range(64):
        asked = np.where(queries >> np.uint64(plane) & np.uint64(1), ones, np.uint64(0))
        carry = planes[plane][None, :] ^ asked[:, None]
        for counter in counters:
            carry, counter[...] = counter & carry, counter ^ carry
        full |= carry
        if plane >= 23 and plane % 8 == 7 and (beyond() == ones).all():
            return np.zeros((len(queries), len(marks)), bool)
    near = np.ascontiguousarray(~beyond()).view("u1")
    return np.unpackbits(near, axis=1, bitorder="little", count=len(marks)).astype(bool)


def close_links(nodes: DataFrame, radius: int = 4) -> DataFrame:
    """Links (a, b) that connect all ``nodes`` (node, fingerprint) within ``radius`` bits.

    Fingerprints are cut into ``radius + 2`` strips. Two that differ in at most ``radius``
    bits agree on two whole strips at least, so they meet in the bucket of those strips.
    Within a bucket only links that span its groups are returned, not every pair.
    """
    strips = radius + 2
    edges = [64 * k // strips for k in range(strips + 1)]
    masks = [((1 << edges[k + 1]) - 1) ^ ((1 << edges[k]) - 1) for k in range(strips)]
    pairs = [masks[a] | masks[b] for a, b in combinations(range(strips), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in pairs]
    buckets = -(-rows_of(nodes) // BUCKET_ROWS) or 1
    dealt = (nodes.withColumn("strips", F.explode(F.array(*map(F.lit, signed))))
             .withColumn("bucket", F.pmod(F.xxhash64(F.col("fingerprint").bitwiseAND(F.col("strips"))),
                                          F.lit(buckets))))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node", ignore_index=True)
        labels = rows["node"].to_numpy().copy()
        marks, tiles = rows["fingerprint"].to_numpy().view("u8"), rows["tile"].to_numpy()
        left = np.flatnonzero(tiles == rows["left"][0])
        right = np.flatnonzero(tiles == rows["right"][0])
        planes = bit_planes(marks[right])
        for at in range(0, len(left), 256):
            part = left[at:at + 256]
            near = within(marks[part], marks[right], planes, radius)
            if near.any():
                spanning_labels(near, part, right, labels)
        moved = labels != rows["node"]
        return pd.DataFrame({"a": rows["node"][moved], "b": labels[moved]})

    return (meeting_groups(dealt, ["strips", "bucket"], F.col("node"), 4 * BUCKET_ROWS)
            .groupBy("strips", "bucket", "left", "right")
            .applyInPandas(compare, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Return doc_id, fingerprint and component_id of every row of ``docs`` (doc_id, text).

    Documents link when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest doc_id reachable. Texts that are null or have no words
    share fingerprint 0. Other columns of ``docs`` are ignored; an empty table gives no row.
    """
    marked = keep(fingerprints(docs, shingle_words), "fingerprints")
    nodes = keep(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "nodes")
    groups = connected(close_links(nodes.where("node is not null"), radius))
    named = (nodes.join(groups, "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_each(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` without near copies: of each component, the document that names it stays."""
    groups = near_duplicates(docs, shingle_words, radius)
    kept = groups.where("doc_id = component_id or doc_id is null").select("doc_id").distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash groups of all documents of a folder; fingerprints as 16 hex digits."""
    groups = near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
