"""Derived views of one store of raw tables.

``Workspace`` builds each intermediate DataFrame once, lazily: routed objects,
validated cubes, chosen contributions, merged aggregates, current flat tables,
profiles and catalogs. Nothing is collected; every property is a plan that Spark
optimises as a whole when an action runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeworks.functions import paths
from cubeworks.operators import catalog as catalog_ops
from cubeworks.operators import flat as flat_ops
from cubeworks.operators import manifests as manifest_ops
from cubeworks.operators import merge as merge_ops
from cubeworks.operators import profile as profile_ops
from cubeworks.operators import routing, validation
from cubeworks.sources.tables import DIAGNOSIS_DIMS, ENCOUNTER_DIMS, FLAT_COLUMNS, Tables

FAMILIES = {
    # cube kind -> (cell table, dimensions)
    "cube": ("encounter_cells", ENCOUNTER_DIMS),
    "annotated_cube": ("diagnosis_cells", DIAGNOSIS_DIMS),
}


class Workspace:
    """Lazily derived DataFrames over the raw tables in ``base_dir``.

    ``objects`` may replace the stored object listing (for example without one site's
    files, to plan a retraction); every derived view then follows it.
    """

    def __init__(self, spark: SparkSession, base_dir: str, objects: DataFrame | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.tables = Tables(spark, base_dir)
        self._objects = objects

    def pin(self, **views: DataFrame) -> "Workspace":
        """Replace derived views, for example with tables already written by a job."""
        for name, df in views.items():
            self.__dict__[name] = df
        return self

    # -- raw ------------------------------------------------------------------------
    @cached_property
    def objects(self) -> DataFrame:
        return self._objects if self._objects is not None else self.tables.stored_objects

    @cached_property
    def batches(self) -> DataFrame:
        return self.tables.upload_batches

    # -- routing and validation -------------------------------------------------------
    @cached_property
    def routed(self) -> DataFrame:
        return routing.route_objects(self.objects)

    @cached_property
    def cell_file_ids(self) -> DataFrame:
        return validation.cell_file_ids(self.tables.encounter_cells, self.tables.diagnosis_cells)

    @cached_property
    def validated(self) -> DataFrame:
        """Verdict per uploaded cube file, checkpointed: one small row per file, read by
        the quarantine, the contribution choice and the new-table check."""
        return validation.validate_cubes(self.routed, self.batches,
                                         self.cell_file_ids).checkpoint(eager=True)

    @cached_property
    def contributions(self) -> DataFrame:
        """The chosen file per site and package version, checkpointed.

        It is small (one row per site and package version) and read by every merge,
        profile and catalog, so it is computed once and written to the checkpoint folder.
        """
        return validation.select_contributions(self.validated).checkpoint(eager=True)

    @cached_property
    def contribution_rows(self) -> int:
        return self.contributions.count()

    # -- aggregates ------------------------------------------------------------------
    def merged(self, kind: str) -> DataFrame:
        """The merged aggregate of one cube family (see ``pin`` to supply a written one)."""
        pinned = self.__dict__.get(f"merged_{kind}")
        if pinned is not None:
            return pinned
        table, dims = FAMILIES[kind]
        cells = getattr(self.tables, table)
        tagged = merge_ops.contributed_cells(cells, self.contributions, kind,
                                             self.contribution_rows)
        return merge_ops.merge_cubes(tagged, dims)

    @cached_property
    def encounter_aggregate(self) -> DataFrame:
        return self.merged("cube")

    @cached_property
    def diagnosis_aggregate(self) -> DataFrame:
        return self.merged("annotated_cube")

    # -- flat tables -----------------------------------------------------------------
    @cached_property
    def flat_uploads(self) -> DataFrame:
        return flat_ops.flat_uploads(self.routed, self.batches)

    @cached_property
    def current_flats(self) -> DataFrame:
        return flat_ops.current_flat_files(self.flat_uploads)

    @cached_property
    def flat_rows(self) -> DataFrame:
        return flat_ops.current_flat_rows(self.tables.flat_rows, self.current_flats)

    # -- profiles and catalogs -------------------------------------------------------
    def _with_table_id(self, aggregate: DataFrame) -> DataFrame:
        return aggregate.withColumn(
            "table_id", paths.aggregate_id(F.col("study"), F.col("package"), F.col("version")))

    def aggregate_profiles(self, approx: bool = False) -> DataFrame:
        """Profiles of the merged aggregates (exact, or with sketch-based counts)."""
        if not approx and "profiles" in self.__dict__:
            return (self.profiles.where(F.col("table_kind") == "aggregate")
                    .select(*profile_ops.PROFILE_COLUMNS))
        out = None
        for kind, (_, dims) in FAMILIES.items():
            agg = self._with_table_id(self.merged(kind))
            cols = ["cnt", "site"] + list(dims)
            prof = (profile_ops.profile_columns_approx(agg, "table_id", cols) if approx
                    else profile_ops.profile_columns(agg, "table_id", cols))
            out = prof if out is None else out.unionByName(prof)
        return out

    def profiles_of_aggregates(self) -> DataFrame:
        """Profile and total of every merged aggregate, computed from its rows."""
        parts = []
        for kind, (_, dims) in FAMILIES.items():
            agg = self._with_table_id(self.merged(kind))
            prof = profile_ops.profile_columns(agg, "table_id", ["cnt", "site"] + list(dims))
            parts.append(prof.join(profile_ops.table_totals(agg, "table_id", "cnt"), "table_id"))
        return parts[0].unionByName(parts[1]).withColumn("table_kind", F.lit("aggregate"))

    def computed_profiles(self) -> DataFrame:
        """Profile and total of every aggregate and current flat table, from their rows."""
        flats = self.flat_rows
        prof = profile_ops.profile_columns(flats, "table_id", FLAT_COLUMNS)
        return self.profiles_of_aggregates().unionByName(
            prof.join(profile_ops.table_totals(flats, "table_id", None), "table_id")
            .withColumn("table_kind", F.lit("flat")))

    @cached_property
    def profiles(self) -> DataFrame:
        """Profile and total of every published table, aggregates and flat tables."""
        return self.computed_profiles()

    @cached_property
    def published_tables(self) -> DataFrame:
        """Identity of every published table: aggregates (site null) and current flats."""
        aggs = (self.contributions.select("study", "package", "version").distinct()
                .select(paths.aggregate_id(F.col("study"), F.col("package"), F.col("version"))
                        .alias("table_id"), "study", "package", "version",
                        F.lit(None).cast("string").alias("site")))
        flats = self.current_flats.select("table_id", "study", "package", "version", "site")
        return aggs.unionByName(flats)

    @cached_property
    def catalog(self) -> DataFrame:
        return catalog_ops.package_catalog(self.profiles, self.published_tables)

    # -- manifests -------------------------------------------------------------------
    @cached_property
    def decoded_manifests(self) -> DataFrame:
        return manifest_ops.decoded_manifests(self.tables.manifest_files, self.routed)

    @cached_property
    def resolved_manifests(self) -> DataFrame:
        return manifest_ops.resolve_manifests(self.decoded_manifests, self.batches)

    @cached_property
    def current_manifests(self) -> DataFrame:
        return manifest_ops.current_manifests(self.resolved_manifests, self.decoded_manifests)

    @cached_property
    def study_catalog(self) -> DataFrame:
        return catalog_ops.study_catalog(self.current_manifests, self.catalog)
