"""Study manifests: what each file declares, and which one is current per study version.

The first valid uploader of a study version owns it; only the owner's manifests count,
and the owner's newest one is current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubeworks.sources import manifests as toml_source


def decoded_manifests(manifest_files: DataFrame, routed: DataFrame) -> DataFrame:
    """Decoded manifests of objects routed as kind ``manifest``, with their identity."""
    objects = routed.where(F.col("kind") == "manifest").select(
        "file_id", "upload_id", "study", "site", "version")
    files = manifest_files.join(objects.select("file_id"), "file_id", "left_semi")
    return toml_source.decode(files).join(objects, "file_id", "inner")


def manifest_summary(decoded: DataFrame) -> DataFrame:
    """Prefix, description, owner, stage names, listed tables and dictionary names."""
    names = F.flatten(F.transform(F.coalesce("stages", F.array()),
                                  lambda s: F.transform(s["tables"], lambda t: t["name"])))
    return decoded.select(
        "file_id", "study_prefix", "description", "study_owner",
        F.when(F.col("parse_ok"), F.array_sort(F.transform("stages", lambda s: s["stage"])))
        .alias("stage_names"),
        F.when(F.col("parse_ok"), F.array_sort(F.array_distinct(
            F.filter(names, lambda n: n.isNotNull())))).alias("table_names"),
        F.transform("data_dictionary", lambda d: d["name"]).alias("dict_names"),
        "parse_ok",
    )


def resolve_manifests(decoded: DataFrame, batches: DataFrame) -> DataFrame:
    """Per study version: the owner site, the owner's current manifest and refusals."""
    cands = (decoded.where(F.col("parse_ok") & F.col("study_prefix").isNotNull()
                           & F.col("study").isNotNull())
             .join(batches.select("upload_id", "uploaded_at"), "upload_id", "inner")
             .select("study", "version", "site", "file_id", "uploaded_at"))
    owners = cands.groupBy("study", "version").agg(
        F.min_by("site", F.struct("uploaded_at", "file_id")).alias("owner_site"))
    return (cands.join(owners, ["study", "version"])
            .groupBy("study", "version", "owner_site")
            .agg(F.max_by(F.when(F.col("site") == F.col("owner_site"), F.col("file_id")),
                          F.when(F.col("site") == F.col("owner_site"),
                                 F.struct("uploaded_at", "file_id"))).alias("current_file_id"),
                 F.count(F.when(F.col("site") != F.col("owner_site"), F.lit(1)))
                 .cast("long").alias("n_refused"))
            .select("study", "version", "owner_site", "current_file_id", "n_refused"))


def current_manifests(resolved: DataFrame, decoded: DataFrame) -> DataFrame:
    """The decoded current manifest of each study version."""
    return resolved.join(
        decoded.drop("study", "version", "site", "upload_id")
        .withColumnRenamed("file_id", "current_file_id"),
        "current_file_id", "inner")
