"""Group near-duplicate embeddings by cosine similarity.

Spherical k-means assigns each vector to a cell. A vector is compared with its own cell and
with every other one that can hold a similar vector, block by block, as matrix products.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeworks.llm.components import connected, spanning_labels
from cubeworks.llm.scratch import keep

#: Centroids are fitted on at most FIT_ROWS vectors; every vector is assigned and compared.
FIT_ROWS, FIT_ROUNDS = 20_000, 8
CELL_ROWS, MAX_CELLS = 4096, 4096


def fit_centroids(sample: np.ndarray, cells: int) -> np.ndarray:
    """Unit centroids of spherical k-means over the unit rows of ``sample``."""
    centroids = sample[np.random.default_rng(0).permutation(len(sample))[:cells]].copy()
    for _ in range(FIT_ROUNDS):
        home = (sample @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, home, sample)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(lengths > 0, sums / np.where(lengths > 0, lengths, 1), centroids)
    return centroids


def unit(vectors: pd.Series) -> np.ndarray:
    """Rows scaled to length 1, in double precision."""
    rows = np.stack(vectors.to_numpy()).astype("f8")
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cells_in_reach(vectors: np.ndarray, centroids: np.ndarray, threshold: float) -> list[np.ndarray]:
    """For each unit vector its own cell, last, after all earlier cells that it must visit.

    The border between two cells is a plane through the origin. A vector at the sine ``s`` from
    it has a cosine of at most ``sqrt(1 - s * s)`` with anything beyond, so cells behind a border
    too far away for ``threshold`` hold no link. All others are visited, by the vector whose own
    cell has the higher number.
    """
    reach = (1 - min(max(threshold, 0.0), 1.0) ** 2) ** 0.5
    lengths = (centroids ** 2).sum(axis=1)
    found = []
    for at in range(0, len(vectors), 512):
        near = vectors[at:at + 512] @ centroids.T
        homes = near.argmax(axis=1)
        apart = lengths[homes, None] + lengths - 2 * centroids[homes] @ centroids.T
        ahead = near.max(axis=1, keepdims=True) - near
        # The margin covers rounding; it can only add visits.
        meets = ahead <= reach * np.sqrt(np.maximum(apart, 0)) + 1e-6
        found += [np.append(np.flatnonzero(row[:home]), home)
                  for row, home in zip(meets, homes, strict=True)]
    return found


def assign_cells(nodes: DataFrame, cell_rows: int, threshold: float) -> DataFrame:
    """Add ``width``, ``home`` (own cell) and ``cells`` (own and visited ones) to ``nodes``."""
    nodes = nodes.withColumn("width", F.size("embedding"))
    common = nodes.groupBy("width").count().orderBy(F.desc("count"), "width").first()
    width, total = (common["width"], common["count"]) if common else (0, 0)
    share = min(1.0, FIT_ROWS / max(total, 1))
    sample = (nodes.where((F.col("width") == width)
                          & (F.pmod(F.xxhash64("node"), F.lit(1 << 20)) < int(share * (1 << 20))))
              .select("embedding").limit(FIT_ROWS).toPandas())
    count = min(MAX_CELLS, -(-total // cell_rows), len(sample))
    centroids = fit_centroids(unit(sample["embedding"]), count) if count else np.zeros((0, width))

    def assign(batches):
        for rows in batches:
            cells = [[0]] * len(rows)
            if at := [i for i, w in enumerate(rows["width"]) if w == width and count > 1]:
                found = cells_in_reach(unit(rows["embedding"].iloc[at]), centroids, threshold)
                for i, visited in zip(at, found, strict=True):
                    cells[i] = visited.tolist()
            yield rows.assign(cells=cells, home=[c[-1] for c in cells])

    kind = nodes.schema["embedding"].dataType.simpleString()
    return nodes.mapInPandas(assign, f"node long, embedding {kind}, copies long, "
                                     "width int, cells array<int>, home int")


def deal_cells(placed: DataFrame, tile_rows: int) -> DataFrame:
    """Add ``cell``, ``tile``, ``left`` and ``right``, so that each pair to compare shares one group.

    A group is one (cell, left, right): two tiles of about ``tile_rows`` vectors, or one with
    itself. Tiles of a cell's own vectors meet all tiles of the cell; visitors do not meet
    each other.
    """
    own = F.col("home") == F.col("cell")
    rows = placed.withColumn("cell", F.explode("cells")).drop("cells")
    sizes = (rows.groupBy("width", "cell")
             .agg(F.ceil(F.count_if(own) / tile_rows).cast("int").alias("own_tiles"),
                  F.ceil(F.count_if(~own) / tile_rows).cast("int").alias("guest_tiles"))
             .where("own_tiles > 0"))
    part = F.pmod(F.xxhash64("node", F.lit("tile")),
                  F.when(own, F.col("own_tiles")).otherwise(F.col("guest_tiles"))).cast("int")
    met = F.when(own, F.col("own_tiles") + F.col("guest_tiles")).otherwise(F.col("own_tiles"))
    # There is one row of sizes per cell, MAX_CELLS at most, and one per odd vector length.
    return (rows.join(F.broadcast(sizes), ["width", "cell"])
            .withColumn("tile", F.when(own, part).otherwise(part + F.col("own_tiles")))
            .withColumn("other", F.explode(F.sequence(F.lit(0), met - 1)))
            .withColumn("left", F.least("tile", "other"))
            .withColumn("right", F.greatest("tile", "other"))
            .drop("own_tiles", "guest_tiles", "other", "home"))


def compare_groups(dealt: DataFrame, threshold: float) -> DataFrame:
    """Per vector and group: how many vectors it links with, and the smallest one it reaches."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node", ignore_index=True)
        node, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
        tiles, lows, highs = rows["tile"].to_numpy(), rows["left"][0], rows["right"][0]
        vectors = unit(rows["embedding"])
        quick = vectors.astype("f4")
        labels, links = node.copy(), np.zeros(len(rows), "i8")
        left, right = np.flatnonzero(tiles == lows), np.flatnonzero(tiles == highs)
        for at in range(0, len(left), 512):
            part = left[at:at + 512]
            # Single precision finds candidates; double precision decides the close calls.
            i, j = np.nonzero(quick[part] @ quick[right].T >= threshold - 1e-4)
            i, j = part[i], right[j]
            if lows == highs:
                i, j = i[i < j], j[i < j]
            sure = np.concatenate([np.einsum("ij,ij->i", vectors[i[k:k + 65536]],
                                             vectors[j[k:k + 65536]])
                                   for k in range(0, len(i), 65536)] or [np.zeros(0)])
            i, j = i[sure >= threshold], j[sure >= threshold]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            if len(i):
                rows_at, i = np.unique(i, return_inverse=True)
                columns_at, j = np.unique(j, return_inverse=True)
                linked = np.zeros((len(rows_at), len(columns_at)), bool)
                linked[i, j] = True
                spanning_labels(linked, rows_at, columns_at, labels)
        found = links > 0
        return pd.DataFrame({"node": node[found], "links": links[found], "low": labels[found]})

    return (dealt.groupBy("width", "cell", "left", "right")
            .applyInPandas(compare, "node long, links long, low long"))


def near_duplicates(vectors: DataFrame, threshold: float = 0.9, cell_rows: int = CELL_ROWS,
                    tile_rows: int | None = None) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for ``vectors`` (vec_id, embedding).

    Vectors link when their cosine is at least ``threshold``; no link is missed. Equal vectors
    are compared once. Cells hold about ``cell_rows`` vectors and are compared in tiles of
    ``tile_rows`` (by default as many). The better the vectors cluster, the fewer cells need
    comparing; without any clusters it is every pair. A vector that is null, zero, or has null
    or non-finite parts links with nothing, not even its copies; vectors of different length
    never link.
    """
    single = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast(
        "array<float>" if single else "array<double>").alias("embedding"))
    fine = (F.col("embedding").isNotNull() & F.col("vec_id").isNotNull()
            & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
            & F.exists("embedding", lambda x: x != 0))
    fine = F.coalesce(fine, F.lit(False))
    nodes = keep(rows.where(fine).groupBy("embedding")
                 .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")
    placed = keep(assign_cells(nodes, cell_rows, threshold), "cells")
    found = keep(compare_groups(deal_cells(placed, tile_rows or cell_rows), threshold), "found")
    groups = connected(found.select(F.col("node").alias("a"), F.col("low").alias("b")))
    totals = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = (nodes.join(totals, "node", "left").join(groups, "node", "left")
             .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"),
                     F.coalesce("component", "node").alias("c")))
    joined = rows.withColumn("fine", fine).join(
        known.withColumn("fine", F.lit(True)), ["embedding", "fine"], "left")
    return joined.select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
                         F.coalesce("c", "vec_id").alias("component_id"),
                         (F.coalesce("c", "vec_id") == F.col("vec_id")).alias("kept"))


def group_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings of a folder."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
