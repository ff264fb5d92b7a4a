"""Routing of stored objects and the members an upload batch promises.

All three operators are narrow transformations (no shuffle) except the arrival check,
which is one equi-join between batch members and the object listing on
``(upload_id, path)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubeworks.functions import paths

OUTPUT_KINDS = ("cube", "flat", "annotated_cube", "meta")
# Kinds whose arrival decides whether an upload is complete.
COMPLETENESS_KINDS = ("cube", "annotated_cube", "flat")


def route_objects(objects: DataFrame) -> DataFrame:
    """Parse each object's path into its identity, classify its kind and pick an action.

    Keeps every input column, so callers can carry ``upload_id``, ``modified`` and
    ``columns`` along without a join.
    """
    ident = paths.path_identity(F.col("path"))
    routed = objects.select("*", *ident)
    kind = paths.object_kind(F.col("filename"), F.col("path"), F.col("study"))
    return routed.withColumn("kind", kind).withColumn("action", paths.kind_action(F.col("kind")))


def routing_errors(routed: DataFrame) -> DataFrame:
    """Objects set aside by routing, with the reason."""
    reason = (F.when(F.col("filename").isNull(), F.lit("malformed path"))
              .otherwise(F.lit("unknown file type")))
    return routed.where(F.col("action") == "error").select(
        "file_id", "upload_id", "path", reason.alias("reason"))


def batch_members(batches: DataFrame) -> DataFrame:
    """One row per distinct (upload_id, member) with the path it is unpacked to."""
    exploded = batches.select(
        "upload_id", "site", "study", "version", "uploaded_at",
        F.explode(F.array_distinct("members")).alias("member"),
    ).where(F.col("member").isNotNull())
    return exploded.select(
        "*",
        paths.member_package(F.col("member")).alias("package"),
    ).withColumn(
        "path",
        paths.member_path(F.col("study"), F.col("package"), F.col("site"),
                          F.col("version"), F.col("member")),
    )


def unpack_members(batches: DataFrame, objects: DataFrame) -> DataFrame:
    """Each member of each batch, its unpacked path and whether an object arrived there."""
    members = batch_members(batches)
    landed = (objects.where(F.col("upload_id").isNotNull())
              .select("upload_id", "path").distinct()
              .withColumn("arrived", F.lit(True)))
    return (members.join(landed, ["upload_id", "path"], "left")
            .select("upload_id", "member", "package", "path",
                    F.coalesce("arrived", F.lit(False)).alias("arrived")))


def kind_members(members: str, kind: str):
    """Distinct members whose name contains ``.KIND.``, sorted by code point."""
    marker = f".{kind}."
    return F.array_sort(F.array_distinct(
        F.filter(F.col(members), lambda m: F.instr(m, marker) > 0)))


def expected_outputs(batches: DataFrame, kinds=OUTPUT_KINDS) -> DataFrame:
    """One row per batch and output kind with the members the batch promises."""
    per_kind = F.array(*[
        F.struct(F.lit(k).alias("kind"), kind_members("members", k).alias("members"))
        for k in kinds
    ])
    return (batches.select("upload_id", F.explode(per_kind).alias("o"))
            .select("upload_id", "o.kind", "o.members",
                    F.size("o.members").cast("long").alias("n")))


def expected_members(batches: DataFrame, kinds=COMPLETENESS_KINDS) -> DataFrame:
    """Members a batch must deliver for completeness, one row each, with kind and path.

    A member matching several kinds is listed once, under the first kind that matches
    in the order flat, annotated cube, cube.
    """
    members = batch_members(batches)
    kind = None
    for k in ("flat", "annotated_cube", "cube"):
        if k not in kinds:
            continue
        cond = F.instr("member", f".{k}.") > 0
        kind = F.when(cond, F.lit(k)) if kind is None else kind.when(cond, F.lit(k))
    return members.withColumn("kind", kind).where(F.col("kind").isNotNull())
