"""Validation of uploaded cubes and the choice of each site's contribution.

Each file is judged on its own footer (``columns``) and on whether it has any rows,
before any multi-file scan: a drifted file scanned together with others would show
its missing columns as NULL, which in a cube reads as "rolled up" and corrupts totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubeworks.functions import paths


def cell_file_ids(*cell_tables: DataFrame) -> DataFrame:
    """Distinct file ids that have at least one row in any of the cell tables.

    Aggregated per table first (map-side partial aggregation), so only one row per
    file crosses the shuffle, however many cells a file has.
    """
    ids = None
    for cells in cell_tables:
        one = cells.select("file_id").where(F.col("file_id").isNotNull()).distinct()
        ids = one if ids is None else ids.unionByName(one)
    return ids.distinct().withColumn("has_rows", F.lit(True))


def cube_uploads(routed: DataFrame, batches: DataFrame) -> DataFrame:
    """Routed cube and annotated cube objects that belong to a known upload batch."""
    cubes = routed.where(F.col("kind").isin(*paths.CUBE_KINDS) & F.col("upload_id").isNotNull())
    return cubes.join(batches.select("upload_id", "uploaded_at"), "upload_id", "inner")


def validate_cubes(routed: DataFrame, batches: DataFrame, file_ids: DataFrame) -> DataFrame:
    """Judge every uploaded cube file; ``reason`` is null for a mergeable file.

    Reasons, first match wins: ``unreadable`` (no footer), ``empty`` (no rows),
    ``site_column`` (carries its own ``site``), ``schema_drift`` (column set differs from
    the package version's reference set). The reference set is that of the earliest
    readable, non-empty file without ``site`` of the package version, by upload time
    then file id, so one bad file never changes the verdict on another.
    """
    uploads = cube_uploads(routed, batches).join(file_ids, "file_id", "left")
    colset = F.array_sort(F.array_distinct("columns"))
    judged = uploads.select(
        "file_id", "study", "package", "site", "version", "uploaded_at", "kind",
        colset.alias("colset"),
        F.when(F.col("columns").isNull(), F.lit("unreadable"))
        .when(F.col("has_rows").isNull(), F.lit("empty"))
        .when(F.array_contains("columns", "site"), F.lit("site_column"))
        .alias("pre_reason"),
    )
    reference = (judged.where(F.col("pre_reason").isNull())
                 .groupBy("study", "package", "version")
                 .agg(F.min_by("colset", F.struct("uploaded_at", "file_id")).alias("ref_colset")))
    return (judged.join(reference, ["study", "package", "version"], "left")
            .select(
                "file_id", "study", "package", "site", "version", "uploaded_at", "kind",
                F.coalesce(
                    "pre_reason",
                    F.when(~(F.col("colset") == F.col("ref_colset")), F.lit("schema_drift")),
                ).alias("reason"),
            )
            .withColumn("valid", F.col("reason").isNull()))


def select_contributions(validated: DataFrame) -> DataFrame:
    """Per site and package version, the newest valid file (upload time, then file id).

    A groupBy with ``max_by`` instead of a window: partial aggregation keeps one row per
    key on the map side, so a site with many uploads never lands in one task whole.
    """
    newest = F.max_by(F.struct("file_id", "uploaded_at", "kind"),
                      F.struct("uploaded_at", "file_id"))
    return (validated.where("valid")
            .groupBy("study", "package", "version", "site")
            .agg(newest.alias("pick"))
            .select("study", "package", "version", "site", "pick.file_id",
                    "pick.uploaded_at", "pick.kind"))
