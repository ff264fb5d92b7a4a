"""Merging cube files straight from storage, without a listing or a copy of their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeworks.operators import merge, routing, validation
from cubeworks.plans.served import FAMILY_NAMES, read_aggregate
from cubeworks.plans.workspace import FAMILIES
from cubeworks.session import new_run_dir
from cubeworks.sinks import tables as sink
from cubeworks.sources.tables import SCHEMAS
from cubeworks.sources.uploaded_files import list_uploaded_files, read_cells


def merge_files(spark: SparkSession, root: str, batches: DataFrame, kind: str = "cube",
                store: str | None = None) -> DataFrame:
    """Merge the uploaded cube files under ``root`` into one aggregate per package version.

    ``batches`` (upload_id, uploaded_at) says when each upload was sent. Writes to ``store``
    the listing with each file's footer (``files/``), refused files with their reason
    (``quarantine/``) and the aggregates, which it returns. Only the footers of replaced and
    refused files are read, never their rows.
    """
    table, dims = FAMILIES[kind]
    store = store or new_run_dir(spark, "merge-files")
    files = spark.read.parquet(sink.write_table(list_uploaded_files(spark, root), f"{store}/files"))
    filled = files.where("n_rows > 0").select("file_id", F.lit(True).alias("has_rows"))
    validated = spark.read.parquet(sink.write_table(
        validation.validate_cubes(routing.route_objects(files), batches, filled), f"{store}/validated"))
    sink.write_table(validated.where(~F.col("valid")), f"{store}/quarantine")
    chosen = spark.read.parquet(sink.write_table(
        validation.select_contributions(validated).where(F.col("kind") == kind), f"{store}/contributions"))
    cells = read_cells(spark, files.join(chosen.select("file_id"), "file_id", "left_semi"), SCHEMAS[table])
    merged = merge.merge_cubes(merge.contributed_cells(cells, chosen, None, chosen.count()), dims)
    sink.write_aggregate(merge.with_level(merged, dims), f"{store}/aggregates/{FAMILY_NAMES[kind]}")
    return read_aggregate(spark, store, kind).drop("_level")
