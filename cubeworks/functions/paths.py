"""Column expressions for storage paths, object routing, table ids and versions.

Everything here is a built-in Spark expression, so it runs inside whole-stage codegen
on the executors and never needs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPLOAD_ROOT = "site_upload"
IDENTITY = ["study", "package", "site", "version", "filename"]

# Object kinds, and what the upload service does with each.
KIND_ACTIONS = {
    "archive": "drop",
    "meta": "process",
    "flat": "process",
    "annotated_cube": "process",
    "cube": "process",
    "other": "drop",
    "toml_ignored": "drop",
    "manifest": "process",
    "error": "error",
}
CUBE_KINDS = ("cube", "annotated_cube")
# Path fragments that mark study metadata (discovery and catalog tables).
META_PATH_MARKERS = ("/discovery__", "/catalog__", "__meta_")
# Studies whose TOML files are not manifests.
NON_MANIFEST_STUDIES = ("discovery", "catalog")


def path_identity(path: Column) -> list[Column]:
    """study, package, site, version and filename of ``site_upload/STUDY/PACKAGE/SITE/VERSION/FILE``.

    A path with any other root, another number of parts or an empty part gives nulls.
    """
    parts = F.split(path, "/", -1)
    well_formed = (
        (F.size(parts) == 6)
        & (F.get(parts, 0) == F.lit(UPLOAD_ROOT))
        & (F.size(F.filter(parts, lambda p: p == F.lit(""))) == 0)
    )
    return [
        F.when(well_formed, F.get(parts, i)).alias(name)
        for i, name in enumerate(IDENTITY, start=1)
    ]


def object_kind(filename: Column, path: Column, study: Column) -> Column:
    """Kind of a routed object; the first matching rule wins. Null filename means error."""
    parquet = filename.endswith(".parquet")
    meta = parquet & (
        filename.endswith(".meta.parquet")
        | path.contains(META_PATH_MARKERS[0])
        | path.contains(META_PATH_MARKERS[1])
        | path.contains(META_PATH_MARKERS[2])
    )
    return (
        F.when(filename.isNull(), F.lit("error"))
        .when(filename.endswith(".archive.parquet"), F.lit("archive"))
        .when(meta, F.lit("meta"))
        .when(filename.endswith(".flat.parquet"), F.lit("flat"))
        .when(filename.endswith(".annotated_cube.parquet"), F.lit("annotated_cube"))
        .when(filename.endswith(".cube.parquet"), F.lit("cube"))
        .when(parquet, F.lit("other"))
        .when(filename.endswith(".toml") & study.isin(*NON_MANIFEST_STUDIES), F.lit("toml_ignored"))
        .when(filename.endswith(".toml"), F.lit("manifest"))
        .otherwise(F.lit("error"))
    )


def kind_action(kind: Column) -> Column:
    expr = None
    for name, action in KIND_ACTIONS.items():
        expr = (F.when(kind == name, F.lit(action)) if expr is None
                else expr.when(kind == name, F.lit(action)))
    return expr.otherwise(F.lit("error"))


def member_package(member: Column) -> Column:
    """Package of a zip member: the name before its first dot, its second ``__`` piece if any."""
    stem = F.substring_index(member, ".", 1)
    return F.when(stem.contains("__"), F.get(F.split(stem, "__", -1), 1)).otherwise(stem)


def member_path(study: Column, package: Column, site: Column, version: Column,
                member: Column) -> Column:
    """Where an upload member is unpacked to; null when any part is null."""
    sep = F.lit("/")
    return F.concat(F.lit(UPLOAD_ROOT), sep, study, sep, package, sep, site, sep, version,
                    sep, member)


def aggregate_id(study: Column, package: Column, version: Column) -> Column:
    return F.concat_ws("__", study, package, version)


def flat_id(study: Column, package: Column, site: Column, version: Column) -> Column:
    return F.concat_ws("__", study, package, site, version)


def is_digits(version: Column) -> Column:
    return version.rlike("^[0-9]+$")


def numeric_version_key(version: Column) -> Column:
    """Sort key ordering all-digit versions by numeric value, ties to the longer text.

    Works for any number of digits: the value order of digit strings is the order of
    (length without leading zeros, the stripped text).
    """
    stripped = F.regexp_replace(version, "^0+", "")
    return F.struct(
        F.length(stripped).alias("digits"),
        stripped.alias("value"),
        F.length(version).alias("width"),
    )


def pad_version(version: Column) -> Column:
    """A version number as the three-digit text used in storage paths."""
    text = version.cast("string")
    return F.when(F.length(text) >= 3, text).otherwise(F.lpad(text, 3, "0"))
