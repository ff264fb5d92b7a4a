"""The upload service as a stream: arriving files keep aggregates, flat tables and the catalog
current.

Each micro-batch counts the rows of its own files and keeps one line per file saying whose it is,
when it was sent and how many rows it has. From those lines the tables that the batch touches are
worked out anew: which files are valid, which one counts for each site, and the sums over the
sites. The rows of a file are copied to the store once it counts; most uploads that a newer one
has replaced by then are never copied. So a new upload replaces its site's earlier one, and late
files, another division into micro-batches or a restart lead to the same tables.

Everything a micro-batch writes carries its number and replaces what an earlier attempt at the
same batch wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cubeworks.functions import paths
from cubeworks.operators import catalog, flat, merge, validation
from cubeworks.operators.routing import route_objects
from cubeworks.plans.served import AGGREGATE_KEY, FAMILY_NAMES, read_aggregate
from cubeworks.plans.workspace import FAMILIES
from cubeworks.sinks import tables as sink
from cubeworks.sources.tables import FLAT_COLUMNS, SCHEMAS, Tables

ROW_TABLES = {kind: table for kind, (table, _) in FAMILIES.items()} | {"flat": "flat_rows"}
IDENTITY = [*AGGREGATE_KEY, "site"]
FILES = ("file_id long, upload_id string, uploaded_at timestamp, study string, package string, site string, "
         "version string, kind string, columns array<string>, n_rows long, batch_id long")
CATALOG = ("id string, study string, name string, version string, site string, type string, total long, "
           "batch_id long")


def _stored_rows(spark: SparkSession, store: str, kind: str, batch_id: int) -> DataFrame:
    """Rows of all files of one kind that have counted in a micro-batch up to this one."""
    table = ROW_TABLES[kind]
    text = [T.StructField(c, T.StringType()) for c in ("site", *AGGREGATE_KEY)]
    schema = T.StructType(SCHEMAS[table].fields + text + [T.StructField("batch_id", T.LongType())])
    return (spark.read.schema(schema).parquet(f"{store}/rows/{table}")
            .where(F.col("batch_id") <= batch_id).drop("batch_id"))


def _keep_arrivals(spark: SparkSession, base_dir: str, store: str, batch: DataFrame, batch_id: int) -> None:
    """Store a line for each of the batch's cube and flat files."""
    raw = Tables(spark, base_dir)
    number = F.lit(batch_id).cast("long").alias("batch_id")
    sink.write_table(
        route_objects(batch).where(F.col("kind").isin(*ROW_TABLES))
        .join(raw.upload_batches.select("upload_id", "uploaded_at"), "upload_id")
        .select("file_id", "upload_id", "uploaded_at", *IDENTITY, "kind", "columns", number),
        f"{store}/arrived", ["batch_id"])
    arrived = spark.read.parquet(f"{store}/arrived/batch_id={batch_id}")
    known = T.StructType.fromDDL(FILES)
    arrived = arrived.select(*[F.col(f.name).cast(f.dataType) for f in known if f.name in arrived.columns])
    counts = [_rows_of(raw, kind, arrived).groupBy("file_id").agg(F.count("*").alias("n_rows")) for kind in ROW_TABLES]
    sizes = reduce(DataFrame.unionByName, counts)
    sink.write_table(arrived.join(sizes, "file_id", "left").withColumn("n_rows", F.coalesce("n_rows", F.lit(0)))
                     .select("*", number), f"{store}/files", ["batch_id"])


def _rows_of(raw: Tables, kind: str, files: DataFrame) -> DataFrame:
    """Uploaded rows of those ``files`` that are of one kind."""
    first, last, number = files.agg(F.min("file_id"), F.max("file_id"), F.count("*")).first()
    # The range lets the scan skip what was uploaded long before.
    rows = getattr(raw, ROW_TABLES[kind]).where(F.col("file_id").between(F.lit(first), F.lit(last)))
    return merge.contributed_cells(rows, files, kind, number)


def _keep_rows(spark: SparkSession, base_dir: str, store: str, kind: str, chosen: DataFrame, batch_id: int) -> None:
    """Copy the rows of the ``chosen`` files of one kind to the store, if no earlier batch did."""
    def stored() -> DataFrame:
        return (_stored_rows(spark, store, kind, batch_id - 1)
                .join(chosen.select(*AGGREGATE_KEY).distinct(), AGGREGATE_KEY, "left_semi").select("file_id").distinct())

    before = sink.if_present(stored, spark, T.StructType([T.StructField("file_id", T.LongType())]))
    new = chosen.where(F.col("kind") == kind).join(before, "file_id", "left_anti").checkpoint()
    rows = _rows_of(Tables(spark, base_dir), kind, new).withColumn("batch_id", F.lit(batch_id).cast("long"))
    sink.write_table(rows.hint("rebalance", *AGGREGATE_KEY), f"{store}/rows/{ROW_TABLES[kind]}",
                     [*AGGREGATE_KEY, "batch_id"])


def _refresh_aggregates(spark: SparkSession, base_dir: str, store: str, files: DataFrame, touched: DataFrame,
                        batch_id: int) -> DataFrame:
    """Rebuild the aggregates of the ``touched`` package versions; return their catalog rows."""
    uploads = files.join(touched, AGGREGATE_KEY, "left_semi")
    validated = validation.validate_cubes(
        uploads.drop("uploaded_at"), uploads.select("upload_id", "uploaded_at").distinct(),
        uploads.where("n_rows > 0").select("file_id", F.lit(True).alias("has_rows"))).checkpoint()
    sink.write_table(validated.where(~F.col("valid")).withColumn("batch_id", F.lit(batch_id)),
                     f"{store}/quarantine", ["batch_id"])
    chosen = validation.select_contributions(validated).checkpoint()
    totals = []
    for kind, family in FAMILY_NAMES.items():
        _, dims = FAMILIES[kind]
        _keep_rows(spark, base_dir, store, kind, chosen, batch_id)
        cells = (_stored_rows(spark, store, kind, batch_id).join(touched, AGGREGATE_KEY, "left_semi")
                 .join(chosen.select("file_id"), "file_id", "left_semi"))
        # Replaces exactly the package versions that have rows here.
        sink.write_aggregate(merge.with_level(merge.merge_cubes(cells, dims), dims), f"{store}/aggregates/{family}")
        totals.append(read_aggregate(spark, store, kind)
                      .join(chosen.select(*AGGREGATE_KEY).distinct(), AGGREGATE_KEY, "left_semi")
                      .groupBy(*AGGREGATE_KEY).agg(F.max("cnt").alias("total")))
    totals = totals[0].unionByName(totals[1]).groupBy(*AGGREGATE_KEY).agg(F.max("total").alias("total"))
    nothing = F.lit(None).cast("string")
    return (touched.join(totals, AGGREGATE_KEY, "left")
            .select(paths.aggregate_id(*map(F.col, AGGREGATE_KEY)).alias("id"), "study", F.col("package").alias("name"),
                    "version", nothing.alias("site"), nothing.alias("type"), "total"))


def _refresh_flats(spark: SparkSession, base_dir: str, store: str, files: DataFrame, touched: DataFrame,
                   batch_id: int) -> DataFrame:
    """Store the current rows of the ``touched`` flat tables and return their catalog rows.

    A table whose current file is empty has no total.
    """
    uploads = files.where("columns is not null").join(touched, flat.FLAT_KEY, "left_semi")
    current = flat.current_flat_files(uploads).join(uploads.select("file_id", "n_rows"), "file_id")
    current = current.withColumn("kind", F.lit("flat")).checkpoint()
    _keep_rows(spark, base_dir, store, "flat", current, batch_id)
    return current.select(
        F.col("table_id").alias("id"), "study", F.concat_ws("__", "package", "site").alias("name"), "version",
        "site", F.lit("flat").alias("type"), F.when(F.col("n_rows") > 0, F.col("n_rows")).alias("total"))


def start_upload_stream(spark: SparkSession, objects: DataFrame, base_dir: str, store: str,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Follow the stored object listing ``objects``; rows and batches are read from ``base_dir``.

    There is no watermark: no file comes too late to count.
    """
    def refresh(batch: DataFrame, batch_id: int) -> None:
        _keep_arrivals(spark, base_dir, store, batch, batch_id)
        files = spark.read.schema(FILES).parquet(f"{store}/files").where(F.col("batch_id") <= batch_id)
        is_cube = F.col("kind").isin(*FAMILIES)
        new = files.where(F.col("batch_id") == batch_id)
        cubes = _refresh_aggregates(spark, base_dir, store, files.where(is_cube).drop("batch_id"),
                                    new.where(is_cube).select(*AGGREGATE_KEY).distinct(), batch_id)
        flats = _refresh_flats(spark, base_dir, store, files.where(~is_cube),
                               new.where(~is_cube).select(*flat.FLAT_KEY).distinct(), batch_id)
        sink.write_table(cubes.unionByName(flats).withColumn("batch_id", F.lit(batch_id)),
                         f"{store}/catalog_updates", ["batch_id"])

    writer = objects.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_catalog(spark: SparkSession, store: str) -> DataFrame:
    """The package catalog as of now: the newest line of each table that has data."""
    updates = spark.read.schema(CATALOG).parquet(f"{store}/catalog_updates")
    newest = F.max_by(F.struct(*catalog.CATALOG_COLUMNS[1:]), F.col("batch_id")).alias("row")
    return (updates.groupBy("id").agg(newest).select("id", "row.*").where("total is not null")
            .select(*catalog.CATALOG_COLUMNS))


def current_aggregate(spark: SparkSession, store: str, kind: str) -> DataFrame:
    """One family of aggregates as of now, without those whose last valid file was replaced."""
    live = current_catalog(spark, store).where("site is null").select(
        "study", F.col("name").alias("package"), "version")
    return read_aggregate(spark, store, kind).drop("_level").join(live, AGGREGATE_KEY, "left_semi")


def current_flat_rows(spark: SparkSession, store: str) -> DataFrame:
    """Rows of each site's current flat tables, chosen by all files that arrived."""
    files = spark.read.schema(FILES).parquet(f"{store}/files").where("kind = 'flat' and columns is not null")
    rows = _stored_rows(spark, store, "flat", 2**62)
    return (rows.join(flat.current_flat_files(files).select("file_id"), "file_id", "left_semi")
            .select(*flat.FLAT_KEY, "file_id", *FLAT_COLUMNS))
