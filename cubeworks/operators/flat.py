"""Flat tables: per-site tables that are stored and served unmerged.

Per study, package, site and version only the newest upload's file is current. The
pick is an aggregate over file metadata; the rows themselves are selected with a
semi-join, so no group of rows is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubeworks.functions import paths

FLAT_KEY = ["study", "package", "site", "version"]


def flat_uploads(routed: DataFrame, batches: DataFrame) -> DataFrame:
    """Readable flat objects that belong to an upload batch, with their upload time."""
    return (routed.where((F.col("kind") == "flat") & F.col("columns").isNotNull()
                         & F.col("upload_id").isNotNull())
            .join(batches.select("upload_id", "uploaded_at"), "upload_id", "inner")
            .select(*FLAT_KEY, "file_id", "upload_id", "uploaded_at"))


def current_flat_files(uploads: DataFrame) -> DataFrame:
    """The current file per key: newest upload, then greatest file id."""
    return (uploads.groupBy(*FLAT_KEY)
            .agg(F.max_by(F.struct("file_id", "upload_id", "uploaded_at"),
                          F.struct("uploaded_at", "file_id")).alias("pick"))
            .select(*FLAT_KEY, "pick.file_id", "pick.upload_id", "pick.uploaded_at")
            .withColumn("table_id", paths.flat_id(F.col("study"), F.col("package"),
                                                  F.col("site"), F.col("version"))))


def superseded_flat_files(uploads: DataFrame, current: DataFrame) -> DataFrame:
    """Older flat files of each key, kept and marked as archived."""
    return (uploads.join(current.select("file_id"), "file_id", "left_anti")
            .withColumn("state", F.lit("archived")))


def current_flat_rows(flat_rows: DataFrame, current: DataFrame) -> DataFrame:
    """Every row of the current files, unchanged, with the table identity."""
    ident = current.select("file_id", *FLAT_KEY, "table_id")
    return flat_rows.join(ident, "file_id", "inner")
