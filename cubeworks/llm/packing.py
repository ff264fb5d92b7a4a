"""Pack tokenized documents into training sequences of fixed length.

A grouping genetic algorithm searches for packings with few sequences. Documents are dealt
into shards; several islands evolve packings of the same shard and send each other their
elites. A crossover takes whole well-filled sequences from one parent, drops the other
parent's sequences that hold the same documents, and puts displaced documents where they
fit best. What the shards could not fill is pooled and packed again.
"""

from __future__ import annotations

import json
import os
import random
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeworks.llm.scratch import keep, rows_of

TOKENIZER = "word_bpe_49k.json"
SHARD_ITEMS, ISLANDS, EPOCHS = 8192, 2, 2
POPULATION, GENERATIONS = 4, 12
MAX_CACHED = 800_000

PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long")
#: Characters for which lower-casing and composing work letter by letter.
SIMPLE = re.compile("[\x21-\x7e\xa1-\u024f]+")


class WordIds(dict):
    """Token ids, as little-endian bytes, of the stretches between spaces.

    The tokenizer never joins text across white space, so a document's ids are those of its
    stretches in turn. Common stretches come from this table. Simple ones are merged by the
    same ranked merges in tiktoken, whose start-up cost per call is far lower; all others go
    to the tokenizer itself.
    """

    def __init__(self, path: str):
        super().__init__()
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        spec = json.loads(self.tokenizer.to_str())
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"]
                     if p["type"] == "Split")
        special = {t["content"] for t in spec["added_tokens"]}
        suffix = spec["model"]["end_of_word_suffix"]
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {}
        for token, rank in spec["model"]["vocab"].items():
            if token not in special:
                core = token.removesuffix(suffix)
                ranks[bytes(byte_of[c] for c in core) + b"\0" * (core != token)] = rank
        # A zero byte stands for the end of a word.
        self.merges = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks,
                                        special_tokens={})
        self.split = regex.compile(split)

    def __missing__(self, stretch: str) -> bytes:
        if not stretch:
            ids = []
        elif SIMPLE.fullmatch(stretch):
            word = stretch.lower()
            marked = word + "\0" if word.isalpha() else self.split.sub("\\g<0>\0", word)
            ids = self.merges.encode_ordinary(marked)
        else:
            ids = self.tokenizer.encode(stretch, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) < MAX_CACHED and len(stretch) <= 40:
            self[stretch] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        text = (text or "").replace("\n", " ")
        stretches = (text.lower() if text.isascii() else text).split(" ")
        return b"".join(map(self.__getitem__, stretches))


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096,
                 end_id: int = 1) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and cut what is longer than ``capacity``.

    Returns doc_id, piece, start, length and ids_crc32 (of the piece's little-endian 32-bit
    ids). Each document ends with ``end_id``. A null text is empty: one piece of length 1.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(tokenizer_path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = words.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def best_fit(order, sizes: list[int], bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Put each item of ``order`` into the bin it fills best; open a bin if none has room."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room for exactly r
    for at, items in enumerate(bins):
        room = capacity - sum(sizes[i] for i in items)
        by_room[room].append(at)
        rooms |= 1 << room
    for item in order:
        size = sizes[item]
        if fits := rooms >> size:
            room = size + (fits & -fits).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[at].append(item)
        else:
            at, room = len(bins), capacity
            bins.append([item])
        by_room[room - size].append(at)
        rooms |= 1 << room - size
    return bins


def cross(giver: list, taker: list, sizes: list[int], capacity: int, rng: random.Random) -> list:
    """A child with well-filled bins of ``giver``, the rest as far as possible from ``taker``."""
    fills = [sum(sizes[i] for i in items) for items in giver]
    good = sorted(fills, reverse=True)[len(fills) // 2]
    given = [items for items, fill in zip(giver, fills, strict=True)
             if fill == capacity or fill >= good and rng.random() < 0.7]
    doubled = {i for items in given for i in items}
    kept, displaced = [], []
    for items in taker:
        if doubled.isdisjoint(items):
            kept.append(list(items))
        else:
            displaced += [i for i in items if i not in doubled]
    loosest = sorted(kept, key=lambda items: sum(sizes[i] for i in items))[:1 + len(kept) // 20]
    broken = {id(items) for items in loosest}
    displaced += [i for items in loosest for i in items]
    displaced.sort(key=lambda i: (-sizes[i], i))
    bins = [list(x) for x in given] + [x for x in kept if id(x) not in broken]
    return best_fit(displaced, sizes, bins, capacity)


def evolve(sizes: list[int], elites: list[list[list[int]]], capacity: int, seed: int) -> list:
    """The best packing found from ``elites`` and fresh best-fit packings of all items."""
    rng = random.Random(seed)
    least = -(-sum(sizes) // capacity)

    def worth(bins: list) -> tuple:
        return len(bins), -sum(sum(sizes[i] for i in items) ** 2 for items in bins)

    falling = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    people = [*elites, best_fit(falling, sizes, [], capacity)]
    while len(people) < POPULATION and len(min(people, key=len)) > least:
        blurred = sorted(falling, key=lambda i: -sizes[i] * rng.uniform(0.8, 1.0))
        people.append(best_fit(blurred, sizes, [], capacity))
    people.sort(key=worth)
    for _ in range(GENERATIONS):
        if len(people[0]) <= least or len(people) < 2:
            break
        mother, father = rng.sample(people, 2)
        people.append(cross(mother, father, sizes, capacity, rng))
        people = sorted(people, key=worth)[:POPULATION]
    return people[0]


def bins_of(column: pd.Series) -> list[list[int]]:
    """Bins as lists of row numbers, from each row's bin number."""
    bins: dict[int, list[int]] = {}
    for row, at in enumerate(column):
        bins.setdefault(at, []).append(row)
    return list(bins.values())


def pack_items(items: DataFrame, capacity: int, shards: int) -> DataFrame:
    """Pack ``items`` (item, length, deal, elites) shard by shard.

    Items of equal ``deal`` stay in one shard; ``elites`` holds each item's bin in every
    packing known so far. Returns item, length, shard, bin, offset and room.
    """
    state = items.withColumn("shard", F.pmod(F.xxhash64("deal"), F.lit(shards)).cast("int"))

    def island(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("item", ignore_index=True)
        known = pd.DataFrame(rows["elites"].tolist())
        bins = evolve(rows["length"].tolist(), [bins_of(known[c]) for c in known], capacity,
                      hash(key))
        at = np.empty(len(rows), "i4")
        for number, members in enumerate(bins):
            at[members] = number
        return rows[["item", "length", "shard", "island"]].assign(bin=at)

    for _ in range(EPOCHS):
        islands = state.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
        evolved = (islands.select("item", "length", "shard", "island", "elites")
                   .groupBy("shard", "island")
                   .applyInPandas(island, "item long, length long, shard int, island int, bin int"))
        # Migration: every island starts the next epoch from the elites of all of them.
        state = evolved.groupBy("shard", "item", "length").agg(
            F.transform(F.sort_array(F.collect_list(F.struct("island", "bin"))),
                        lambda x: x["bin"]).alias("elites"))

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        known = pd.DataFrame(rows["elites"].tolist())
        best = known[min(known, key=lambda c: (known[c].nunique(), c))].to_numpy()
        rows = rows.assign(bin=best).sort_values(["bin", "item"], ignore_index=True)
        lengths = rows.groupby("bin")["length"]
        return rows[["item", "length", "shard", "bin"]].assign(
            offset=lengths.cumsum() - rows["length"], room=capacity - lengths.transform("sum"))

    return state.groupBy("shard").applyInPandas(
        settle, "item long, length long, shard int, bin int, offset long, room long")


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Give each piece a place: adds sequence_id and offset to ``pieces``.

    Expects the columns of :func:`token_pieces`; repeated rows are packed as often as they
    occur. Pieces that fill a sequence alone keep one to themselves. No row gives no row.
    """
    pieces = keep(pieces.withColumn("item", F.monotonically_increasing_id()), "pieces")
    loose = pieces.where(F.col("length") < capacity)
    shards = -(-rows_of(loose) // SHARD_ITEMS) or 1
    first = keep(pack_items(loose.select("item", "length", F.col("item").alias("deal"),
                                         F.array().cast("array<int>").alias("elites")),
                            capacity, shards), "packed")
    # Sequences with room left go, whole, into fewer shards and are packed once more.
    open_bins = first.where("room > 0")
    again = pack_items(
        open_bins.select("item", "length", F.struct("shard", "bin").alias("deal"),
                         F.array(F.xxhash64("shard", "bin")).alias("elites")),
        capacity, -(-rows_of(open_bins) // SHARD_ITEMS) or 1)

    def numbered(rows: DataFrame, kind: int) -> DataFrame:
        number = (F.col("shard").cast("long") * (1 << 24) + F.col("bin")) * 4 + kind
        return rows.select("item", number.alias("sequence_id"), "offset")

    places = (numbered(first.where("room = 0"), 0).unionByName(numbered(again, 1))
              .unionByName(pieces.where(F.col("length") == capacity)
                           .select("item", (F.col("item") * 4 + 2).alias("sequence_id"),
                                   F.lit(0).cast("long").alias("offset"))))
    return pieces.join(places, "item").drop("item")


def pack_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents of a folder into sequences of 4,096 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack(token_pieces(spark.read.parquet(f"{base_dir}/documents.parquet"), path))
