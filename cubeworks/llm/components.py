"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubeworks.llm.scratch import keep


def connected(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``links`` (a, b), both 64-bit integers.

    ``component`` is the smallest node reachable. Each pass first hangs every larger
    neighbour of a node on the node's smallest neighbour, then does the same for the
    smaller ones, until every component is a star around its smallest node. Links from a
    node to itself are allowed and give that node its own row unless it has others.
    """
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    stars = keep(links.where("a <> b").select(F.greatest("a", "b").alias("u"),
                                              F.least("a", "b").alias("v")).distinct(), "links")
    seen = None
    while (state := _state(stars)) != seen:
        seen = state
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        hung = (both.where("v > u").join(low, "u").where("v <> m")
                .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        hung = keep(hung, "links")
        low = hung.groupBy("u").agg(F.min("v").alias("m"))
        stars = keep(hung.join(low, "u").where("v <> m")
                     .select(F.col("v").alias("u"), F.col("m").alias("v"))
                     .unionByName(low.select("u", F.col("m").alias("v"))).distinct(), "links")
    return (nodes.join(stars.withColumnRenamed("u", "node"), "node", "left")
            .select("node", F.coalesce("v", "node").alias("component")))


def _state(stars: DataFrame) -> tuple:
    """Row count and an order-free checksum of the links."""
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def spanning_labels(linked: np.ndarray, left: np.ndarray, right: np.ndarray,
                    labels: np.ndarray) -> None:
    """Join labels along a block of links, in place.

    ``linked`` is a boolean matrix between the rows ``left`` and ``right`` index in
    ``labels``. Afterwards linked rows carry the same, smallest, label. Works on whole
    rows and columns, so a dense block of copies costs no step per pair.
    """
    touched_left, touched_right = linked.any(axis=1), linked.any(axis=0)
    linked = linked[touched_left][:, touched_right]
    left, right = left[touched_left], right[touched_right]
    far = np.iinfo(labels.dtype).max
    while linked.size:
        a, b = labels[left], labels[right]
        low_a = np.minimum(a, np.where(linked, b[None, :], far).min(axis=1))
        low_b = np.minimum(b, np.where(linked, a[:, None], far).min(axis=0))
        old = np.concatenate([a, b])
        new = np.concatenate([low_a, low_b])
        moved = new < old
        if not moved.any():
            return
        # Everything that carried an old label follows it to the smallest new one.
        names, at = np.unique(old, return_inverse=True)
        to = names.copy()
        np.minimum.at(to, at, new)
        where = np.searchsorted(names, labels)
        where[where == len(names)] = 0
        hit = names[where] == labels
        labels[hit] = to[where[hit]]
