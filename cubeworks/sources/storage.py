"""Storage connectors: list uploaded objects, unpack uploaded zips, read JSON documents.

* ``list_objects`` lists files under a root with the ``binaryFile`` source, selecting
  only path, length and modification time, so file contents are never read; the
  result has the shape of the stored object listing and goes straight into routing.
* ``unpack_zips`` turns each uploaded zip into one row per member (name and bytes) on
  the executors with ``mapInArrow``; each zip is read by the task that holds it.
* ``read_nested_json`` reads documents written by ``sinks.tables.write_nested_json``
  back into flat rows, one ``explode`` per nesting level.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The scheme of a storage address, and the slashes of an empty authority.
SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(?://(?=/)|//)?"

MEMBER_SCHEMA = T.StructType([
    T.StructField("zip_path", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("error", T.StringType()),
])


def open_location(location: str) -> tuple[pa.fs.FileSystem, str]:
    """File system and path of a storage address such as Spark writes it (``file:/a b``)."""
    if location.startswith("file:/") and not location.startswith("file://"):
        location = "file://" + location[len("file:"):]
    if "://" not in location:
        return pa.fs.LocalFileSystem(), location
    return pa.fs.FileSystem.from_uri(quote(location, safe=":/@"))


def list_objects(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    """Files under ``root`` (recursively) as ``path, size_bytes, modified``.

    ``path`` is relative to ``root``, so it reads like a storage key
    (``site_upload/STUDY/PACKAGE/SITE/VERSION/FILE``).
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    files = reader.load(root).select("path", "length", "modificationTime")
    prefix = re.sub(SCHEME, "", root).rstrip("/") + "/"
    return files.select(
        F.regexp_replace(F.col("path"), SCHEME, "").alias("_abs"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified"),
    ).select(
        F.when(F.col("_abs").startswith(prefix), F.expr(f"substring(_abs, {len(prefix) + 1})"))
        .otherwise(F.col("_abs")).alias("path"),
        "size_bytes", "modified")


def read_texts(spark: SparkSession, root: str, pattern: str = "*.toml") -> DataFrame:
    """Whole files under ``root`` matching ``pattern`` as ``path, text`` (one row per file),
    for example manifests to decode with ``sources.manifests``."""
    files = (spark.read.option("recursiveFileLookup", "true")
             .option("pathGlobFilter", pattern).text(root, wholetext=True))
    return files.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("text"))


def _unzip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content").to_pylist()
        out = {"zip_path": [], "member": [], "content": [], "error": []}
        for path, blob in zip(paths, contents):
            try:
                with zipfile.ZipFile(io.BytesIO(blob or b"")) as archive:
                    for info in archive.infolist():
                        if info.is_dir():
                            continue
                        out["zip_path"].append(path)
                        out["member"].append(info.filename)
                        out["content"].append(archive.read(info))
                        out["error"].append(None)
            except zipfile.BadZipFile as exc:
                out["zip_path"].append(path)
                out["member"].append(None)
                out["content"].append(None)
                out["error"].append(str(exc))
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
            ("zip_path", pa.string()), ("member", pa.string()), ("content", pa.binary()),
            ("error", pa.string())]))


def unpack_zips(zips: DataFrame) -> DataFrame:
    """``path, content`` rows of zip files to one row per member; unreadable zips give
    one row with ``error`` set."""
    return zips.select("path", "content").mapInArrow(_unzip, MEMBER_SCHEMA)


def read_zips(spark: SparkSession, root: str) -> DataFrame:
    """Every ``*.zip`` under ``root``, unpacked into members."""
    zips = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.zip").load(root))
    return unpack_zips(zips)


def read_nested_json(spark: SparkSession, path: str, top_key: str, levels: Sequence[str],
                     leaf: T.StructType) -> DataFrame:
    """Flatten ``{top_key, doc: {level1: {level2: {... leaf}}}}`` documents into rows."""
    doc_type: T.DataType = leaf
    for _ in levels:
        doc_type = T.MapType(T.StringType(), doc_type)
    docs = spark.read.schema(f"{top_key} string, doc string").json(path)
    rows = docs.select(top_key, F.from_json("doc", doc_type).alias("node"))
    keys = [top_key]
    for level in levels:
        rows = rows.select(*keys, F.explode("node").alias(level, "node"))
        keys.append(level)
    return rows.select(*keys, *[F.col(f"node.{f.name}").alias(f.name) for f in leaf.fields])


cloudpickle.register_pickle_by_value(sys.modules[__name__])
