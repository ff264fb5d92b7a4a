"""Hash a dataset into a Merkle tree, so that any row can be checked against one root.

Rows are hashed where they are read; only digests move. Each group (a language, say) has a
tree of its own, whose roots are the leaves of a last tree. Leaves are numbered in order and
dealt into blocks of whole subtrees. Within a block one window serves several levels: at each
level, lag and lead columns at fixed offsets, masked by a node's slot and the length of its
run, hold its siblings, and the row of a run's first child hashes the parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cubeworks.llm.scratch import keep

FANOUT = 8
#: Levels that one pass over a block climbs, and the leaves of such a block.
LEVELS = 3
BLOCK = FANOUT ** LEVELS
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(*values: Column) -> Column:
    """SHA-256, in hex, of values told apart by their length; ``-`` stands for null."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, values)), 256)


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add ``at``, the place of a row in its group from 0, and ``n``, the group's rows.

    Rows are dealt by ranges of (group, order), so a large group is spread over many tasks;
    the only window runs over one row per task and group.
    """
    placed = keep(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                  .withColumn("part", F.spark_partition_id())
                  .withColumn("row", F.monotonically_increasing_id()), "numbered")
    parts = placed.groupBy(group, "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(group, "part", F.sum("rows").over(whole).alias("n"),
                          (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return (placed.join(starts, [group, "part"]).withColumn("at", F.col("row") + F.col("shift"))
            .drop("part", "row", "shift"))


def _climb(nodes: DataFrame) -> DataFrame:
    """Add ``path``, a node's siblings on the way up within its block, and ``top``.

    ``nodes`` has grp, at, n and digest. ``path`` holds for each level the digests left and
    right of the way. ``top`` is the block's last digest, on the row of its first node only.
    """
    window = Window.partitionBy("grp", "block").orderBy("at")
    until_here = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nodes = nodes.withColumn("block", F.expr(f"at div {BLOCK}")).withColumn("top", F.col("digest"))
    steps = []
    for level in range(LEVELS):
        step = FANOUT ** level
        slot = F.expr(f"(at div {step}) % {FANOUT}")
        width = F.ceil(F.col("n") / step)
        run = F.least(F.lit(FANOUT), width - F.expr(f"at div {step}") + slot)
        left = [F.when(slot >= k, F.lag("top", k * step).over(window)) for k in range(FANOUT - 1, 0, -1)]
        right = [F.when(slot + k < run, F.lead("top", k * step).over(window)) for k in range(1, FANOUT)]
        is_node = (F.col("at") % step == 0) & (width > 1)
        steps.append(f"step{level}")
        nodes = (nodes.withColumn(steps[-1], F.when(is_node, F.struct(F.concat_ws("", *left).alias("left"),
                                                                      F.concat_ws("", *right).alias("right"))))
                 .withColumn("top", F.when(F.col("at") % (step * FANOUT) == 0,
                                           F.when(width > 1, F.sha2(F.concat("top", f"{steps[-1]}.right"), 256))
                                           .otherwise(F.col("top")))))
    # A row's way leads through the first leaf of each node above it: the last one before it.
    passed = [F.last(step, ignorenulls=True).over(until_here) for step in steps]
    return nodes.withColumn("path", F.array_compact(F.array(*passed))).drop(*steps)


def _tiers(leaves: DataFrame) -> list[DataFrame]:
    """``leaves``, then the tops of their blocks, and so on until each group has one node."""
    tiers = [leaves]
    while len(tiers) == 1 or not tiers[-1].where("n > 1").isEmpty():
        tiers.append(keep(_climb(tiers[-1]).where(f"at % {BLOCK} = 0")
                          .select("grp", F.col("block").alias("at"),
                                  F.ceil(F.col("n") / BLOCK).alias("n"), F.col("top").alias("digest")), "tier"))
    return tiers


def _descend(tiers: list[DataFrame], ends: DataFrame) -> DataFrame:
    """The leaves with ``path`` and whatever else ``ends`` (grp, path, ...) says of their group."""
    above = ends.withColumn("at", F.lit(0).cast("long"))
    for tier in reversed(tiers[:-1]):
        above = above.drop("n", "digest").withColumnsRenamed({"at": "block", "path": "above"})
        above = (_climb(tier).drop("top").join(above, ["grp", "block"])
                 .withColumn("path", F.concat("path", "above")).drop("block", "above"))
    return above


def proofs(docs: DataFrame, columns: tuple[str, ...] = COLUMNS, group: str = "lang",
           order: str = "doc_id", also: dict[str, Column] | None = None) -> DataFrame:
    """Return ``order``, leaf, subroot, root and path for each row of ``docs``.

    A leaf is the digest of ``columns``. Leaves of a group ascend by ``order``, null first,
    rows equal in it by digest. Runs of eight nodes become one until a single one remains: the
    group's subroot, or the leaf itself if it is alone. Subroots, ordered by group with null
    first, give ``root`` in the same way. ``path`` lists, level by level up to the root, the
    digests left and right of the way; ``folded`` and ``siblings_digest`` read it. Other
    columns of ``docs`` are ignored; ``also`` names computed ones to return. An empty table
    gives no row.
    """
    also = also or {}
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("grp"),
        F.col(order).alias("key"), row_digest(*map(F.col, columns)).alias("digest"),
        F.struct(F.lit(None).alias("_"), *[value.alias(name) for name, value in also.items()]).alias("also"))
    # Kept before it is dealt by ranges, as finding them takes a pass of its own.
    tiers = _tiers(numbered(keep(leaves, "leaves"), "grp", "key", "digest"))
    subroots = tiers[-1].select(F.lit("").alias("grp"), F.col("grp").alias("key"), "digest")
    upper = _tiers(numbered(subroots, "grp", "key"))
    nothing = F.array().cast("array<struct<left: string, right: string>>")
    ways = _descend(upper, upper[-1].select("grp", nothing.alias("path"), F.col("digest").alias("root")))
    found = _descend(tiers, keep(ways.select(F.col("key").alias("grp"), "path",
                                             F.col("digest").alias("subroot"), "root"), "subroots"))
    return found.select(F.col("key").alias(order), F.col("digest").alias("leaf"), "subroot", "root", "path",
                        *[F.col("also").getField(name).alias(name) for name in also])


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``: the dataset's own if nothing changed."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings_digest(path: Column) -> Column:
    """One digest of all siblings along ``path``, from left to right and upwards."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The Merkle tree of all documents of a folder, tried on tampered rows.

    In every row whose doc_id has a CRC-32 divisible by three, capital ASCII letters of the text
    are lowered before the row is checked; it still verifies only if it had none.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    text = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, lowered).otherwise(F.col("text"))
    seen = row_digest(*[text if name == "text" else F.col(name) for name in COLUMNS])
    return (proofs(docs, also={"seen": seen})
            .withColumn("folded_root", folded(F.col("seen"), F.col("path")))
            .select("doc_id", "leaf", "subroot", "root", siblings_digest(F.col("path")).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
