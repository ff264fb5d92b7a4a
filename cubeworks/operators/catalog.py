"""Package and study catalogs served to the dashboard.

Catalogs are small, derived tables (one row per published table or per stage entry).
They are built with joins and aggregates over the profile and manifest tables; the
site directory, which is of fixed size, is the only side broadcast by hint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubeworks.functions import paths

CATALOG_COLUMNS = ["id", "study", "name", "version", "site", "type", "total"]


def package_catalog(profiles: DataFrame, tables: DataFrame) -> DataFrame:
    """One row per published table that has both data and a profile.

    ``tables`` lists published tables: ``table_id, study, package, version, site, kind``
    with ``site`` null for aggregates.
    """
    totals = profiles.select("table_id", "total").distinct()
    flat = F.col("site").isNotNull()
    return (tables.join(totals, "table_id", "inner")
            .select(F.col("table_id").alias("id"), "study",
                    F.when(flat, F.concat_ws("__", "package", "site"))
                    .otherwise(F.col("package")).alias("name"),
                    "version", "site",
                    F.when(flat, F.lit("flat")).alias("type"),
                    "total"))


def latest_numeric_version(versions: DataFrame, key) -> DataFrame:
    """Per key, the all-digit version of greatest numeric value (ties: longer text)."""
    digits = paths.is_digits(F.col("version"))
    return versions.groupBy(*key).agg(
        F.max_by(F.when(digits, F.col("version")),
                 F.when(digits, paths.numeric_version_key(F.col("version")))).alias("version"))


def latest_study_version(versions: DataFrame) -> DataFrame:
    """Per study, the greatest all-digit version by value, else the greatest text."""
    digits = paths.is_digits(F.col("version"))
    return (versions.groupBy("study").agg(
        F.max_by(F.when(digits, F.col("version")),
                 F.when(digits, paths.numeric_version_key(F.col("version")))).alias("numeric"),
        F.max("version").alias("text"))
        .select("study", F.coalesce("numeric", "text").alias("version")))


def stage_entries(current: DataFrame) -> DataFrame:
    """Inline-table stage entries of each current manifest, one row per stage and table."""
    stages = current.select("study", "version", F.explode("stages").alias("s"))
    entries = stages.select("study", "version", F.col("s.stage").alias("stage"),
                            F.posexplode("s.tables").alias("pos", "t"))
    inline = entries.where(F.col("t.inline") & F.col("t.name").isNotNull())
    # A table listed twice in one stage is one entry; the first listing describes it.
    return (inline.groupBy("study", "version", "stage", F.col("t.name").alias("table_name"))
            .agg(F.min_by(F.col("t.description"), F.col("pos")).alias("description")))


def study_catalog(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stage entries of each current manifest that match a published table."""
    entries = stage_entries(current)
    published = catalog.select(F.col("id"), "total")
    return (entries.join(published,
                         F.concat_ws("__", entries["table_name"], entries["version"])
                         == published["id"], "inner")
            .select("study", "version", "stage", "table_name", "description", "total"))


def enrich_dictionary(study_tables: DataFrame, current: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each profiled column of each catalogued table, with dictionary overrides."""
    tables = study_tables.select("study", "version", "table_name").distinct()
    cols = tables.join(
        profiles.select("table_id", "column", F.col("type").alias("profile_type"),
                        "distinct_values_count"),
        F.concat_ws("__", tables["table_name"], tables["version"]) == profiles["table_id"],
        "inner").drop("table_id")
    dictionary = (current.select("study", "version",
                                 F.posexplode("data_dictionary").alias("pos", "d"))
                  .where(F.col("d.name").isNotNull())
                  .groupBy("study", "version", F.col("d.name").alias("column"))
                  .agg(F.min_by("d", "pos").alias("d")))
    return (cols.join(dictionary, ["study", "version", "column"], "left")
            .select("study", "version", "table_name", "column",
                    F.coalesce(F.col("d.type"), F.col("profile_type")).alias("type"),
                    F.col("d.display").alias("display"),
                    F.col("d.description").alias("description"),
                    "distinct_values_count"))


def owner_display(current: DataFrame, site_directory: DataFrame) -> DataFrame:
    """Each study version's owner by display name, falling back to the owner id."""
    names = (site_directory.where(F.col("display").isNotNull())
             .groupBy("path").agg(F.min_by("display", "login").alias("display")))
    owners = current.select("study", "version", F.col("study_owner").alias("owner"))
    # The site directory is a fixed-size list of site accounts.
    return (owners.join(F.broadcast(names), owners["owner"] == names["path"], "left")
            .select("study", "version", "owner",
                    F.coalesce("display", "owner").alias("owner_display")))
