"""Readers for the service's raw tables, always with an explicit schema.

An explicit schema keeps versions such as ``099`` as text, stops a drifted file from
changing column types, and lets Catalyst prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
TS = T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    "site_directory": T.StructType([
        T.StructField("login", S), T.StructField("path", S), T.StructField("display", S),
    ]),
    "upload_batches": T.StructType([
        T.StructField("upload_id", S), T.StructField("site", S), T.StructField("study", S),
        T.StructField("version", S), T.StructField("uploaded_at", TS),
        T.StructField("members", T.ArrayType(S)),
    ]),
    "stored_objects": T.StructType([
        T.StructField("file_id", L), T.StructField("upload_id", S), T.StructField("path", S),
        T.StructField("size_bytes", L), T.StructField("modified", TS),
        T.StructField("columns", T.ArrayType(S)),
    ]),
    "encounter_cells": T.StructType([
        T.StructField("file_id", L), T.StructField("cnt", L), T.StructField("gender", S),
        T.StructField("age", L), T.StructField("race", S), T.StructField("visit_month", S),
        T.StructField("enc_class", S), T.StructField("inpatient", T.BooleanType()),
    ]),
    "diagnosis_cells": T.StructType([
        T.StructField("file_id", L), T.StructField("cnt", L), T.StructField("code", S),
        T.StructField("code_display", S), T.StructField("onset_year", S),
        T.StructField("gender", S),
    ]),
    "flat_rows": T.StructType([
        T.StructField("file_id", L), T.StructField("resource", S), T.StructField("subgroup", S),
        T.StructField("numerator", L), T.StructField("denominator", L),
        T.StructField("percentage", T.DoubleType()),
    ]),
    "period_rows": T.StructType([
        T.StructField("file_id", L), T.StructField("row_index", L),
        T.StructField("min_date", TS), T.StructField("max_date", TS),
    ]),
    "manifest_files": T.StructType([
        T.StructField("file_id", L), T.StructField("toml", S),
    ]),
    "ledger_deltas": T.StructType([
        T.StructField("seq", L), T.StructField("sent_at", TS), T.StructField("site", S),
        T.StructField("study", S), T.StructField("package", S), T.StructField("version", S),
        T.StructField("field", S), T.StructField("value", TS),
    ]),
}

# Dimensions of the two cube families, in file order.
ENCOUNTER_DIMS = ["gender", "age", "race", "visit_month", "enc_class", "inpatient"]
DIAGNOSIS_DIMS = ["code", "code_display", "onset_year", "gender"]
FLAT_COLUMNS = ["resource", "subgroup", "numerator", "denominator", "percentage"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """The raw tables of one store, read lazily with their schemas."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
