"""Intermediate tables in the cluster's shared folder, and groups of bounded size."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubeworks.session import new_run_dir

#: A word: a run of anything but ASCII white space. ``bytes.split()`` splits alike.
WORD = r"[^\x20\x09-\x0D]+"


#: Folders that ``keep`` made for frames still in use.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def keep(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a fresh shared folder and read it back.

    Cuts the lineage: what follows neither repeats the work before it nor depends on the
    executors that did it. So the shuffle files of the write are deleted when it ends.
    """
    spark = frame.sparkSession
    path = new_run_dir(spark, f"llm/{name}")
    before = spark.conf.get(_CLEAN_SHUFFLES, "false")
    spark.conf.set(_CLEAN_SHUFFLES, "true")
    try:
        # A new frame, as one made earlier holds on to the setting of that time.
        frame.select("*").write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_SHUFFLES, before)
    kept = spark.read.schema(frame.schema).parquet(path)
    _folders[kept] = path
    return kept


def discard(kept: DataFrame) -> None:
    """Delete the folder of a frame that ``keep`` returned, once nothing reads it any more."""
    spark = kept.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop(kept))
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def rows_of(frame: DataFrame) -> int:
    """The number of rows of a kept table, read from file footers."""
    return frame.count()


def meeting_groups(rows: DataFrame, cell: list[str], by: Column, tile_rows: int) -> DataFrame:
    """Add ``tile``, ``left`` and ``right`` so that any two rows of a cell share a group.

    A group is one (cell, left, right). A cell of up to ``tile_rows`` rows is one group. A
    larger one is dealt by the hash of ``by`` into tiles of about that size, and each two
    tiles meet in a group of their own, so no task ever holds a whole large cell.
    """
    sizes = rows.groupBy(*cell).agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("tiles"))
    return (rows.join(sizes, cell)
            .withColumn("tile", F.pmod(F.xxhash64(by, F.lit("tile")), F.col("tiles")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            .withColumn("left", F.least("tile", "other"))
            .withColumn("right", F.greatest("tile", "other"))
            .drop("tiles", "other"))
