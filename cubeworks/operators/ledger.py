"""Upload status ledger, study periods and key-prefix lookups.

The ledger is an append-only table of status deltas plus a folded view: per key and
field, the non-null value with the greatest ``seq``. ``max_by`` is a declarative
aggregate, so the fold runs with map-side partial aggregation and works unchanged as
a streaming aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEDGER_KEY = ["site", "study", "package", "version"]
LEDGER_FIELDS = ["last_upload", "last_data_update", "last_aggregation", "last_error", "deleted"]
PERIOD_KEY = ["site", "study", "version"]


def fold_ledger(deltas: DataFrame, key=LEDGER_KEY, fields=LEDGER_FIELDS) -> DataFrame:
    """Per key, each field's latest non-null value by ``seq``; a null value never clears."""
    aggs = []
    for f in fields:
        hit = (F.col("field") == f) & F.col("value").isNotNull()
        aggs.append(F.max_by(F.when(hit, F.col("value")), F.when(hit, F.col("seq"))).alias(f))
    return deltas.groupBy(*key).agg(*aggs).select(*key, *fields)


def update_ledger(ledger: DataFrame, deltas: DataFrame) -> DataFrame:
    """``ledger`` after newer ``deltas``: what they set replaces the old value, the rest stays."""
    new = fold_ledger(deltas).select(*LEDGER_KEY, *[F.col(f).alias(f"new_{f}") for f in LEDGER_FIELDS])
    return (ledger.join(new, LEDGER_KEY, "full")
            .select(*LEDGER_KEY, *[F.coalesce(f"new_{f}", f).alias(f) for f in LEDGER_FIELDS]))


def upload_updates(routed: DataFrame, validated: DataFrame) -> DataFrame:
    """A status update (key, field, value) for every outcome of processing stored objects.

    An object is taken as processed when it was modified. Every upload of a known kind, or of
    none, counts as ``last_upload``; valid cubes and readable flat tables as
    ``last_data_update``; refused cubes and unknown files as ``last_error``. Each upload merges
    a package version anew, so ``last_aggregation`` of all sites in it is its latest cube
    file's time. Objects whose path has no identity raise nothing.
    """
    files = (routed.where(F.col("filename").isNotNull())
             .join(validated.select("file_id", "valid"), "file_id", "left"))
    kind = F.col("kind")
    outcomes = F.array_compact(F.array(
        F.when(kind.isin("meta", "flat", "cube", "annotated_cube", "error"), F.lit("last_upload")),
        F.when(F.col("valid") | ((kind == "flat") & F.col("columns").isNotNull()), F.lit("last_data_update")),
        F.when(~F.col("valid") | (kind == "error"), F.lit("last_error"))))
    updates = files.select(*LEDGER_KEY, F.explode(outcomes).alias("field"), F.col("modified").alias("value"))
    package = ["study", "package", "version"]
    judged = files.where(F.col("valid").isNotNull())
    merged_at = judged.groupBy(*package).agg(F.max("modified").alias("value"))
    merged = (judged.where("valid").select(*LEDGER_KEY).distinct().join(merged_at, package)
              .select(*LEDGER_KEY, F.lit("last_aggregation").alias("field"), "value"))
    return updates.unionByName(merged)


def as_deltas(updates: DataFrame, sent_at: Column, after: int = 0) -> DataFrame:
    """Status updates (key, field, value) as numbered deltas, in order of their value.

    ``seq`` follows the order over all tasks without passing rows through one of them: rows
    are dealt by ranges of the order, and a task's number is the upper part of its rows'
    ``seq``. Numbers start beyond ``after``, the greatest of the ledger so far; there are gaps.
    """
    order = ["value", *LEDGER_KEY, "field"]
    return (updates.repartitionByRange(*order).sortWithinPartitions(*order)
            .select((F.monotonically_increasing_id() + F.lit(after + 1)).alias("seq"), sent_at.alias("sent_at"),
                    *LEDGER_KEY, "field", "value"))


def earliest_batch_site(batches: DataFrame) -> DataFrame:
    """One row: the site of the earliest upload batch (upload time, then upload id)."""
    return batches.agg(
        F.min_by("site", F.struct("uploaded_at", "upload_id")).alias("site")
    ).where(F.col("site").isNotNull())


def by_key_prefix(table: DataFrame, lookup: DataFrame | None = None, **equal) -> DataFrame:
    """Rows whose key columns equal the given values exactly.

    ``lookup`` is an optional one-row DataFrame of parameter values computed by Spark;
    it is joined (a one-row broadcast) instead of being collected to the driver.
    """
    out = table
    for name, value in equal.items():
        if value is not None:
            out = out.where(F.col(name) == F.lit(value))
    if lookup is not None:
        out = out.join(F.broadcast(lookup), list(lookup.columns), "left_semi")
    return out


def study_periods(routed: DataFrame, period_rows: DataFrame) -> DataFrame:
    """Each site's study period per study version, from its newest metadata file.

    The newest file is the one modified last (ties: smallest path, then file id), among
    readable metadata files with at least one row. Its first row's dates are taken as
    stored, not as a minimum or maximum.
    """
    rows = period_rows.dropDuplicates(["file_id", "row_index"])
    with_rows = rows.select("file_id").distinct()
    files = (routed.where((F.col("kind") == "meta") & F.col("columns").isNotNull()
                          & F.col("site").isNotNull())
             .join(with_rows, "file_id", "left_semi"))
    # Newest first: the smallest (-modified, path, file_id), as a partial aggregate.
    order = F.struct((-F.unix_micros("modified")).alias("age"), "path", "file_id")
    picked = (files.groupBy(*PERIOD_KEY)
              .agg(F.min_by(F.struct("file_id", "modified"), order).alias("pick"))
              .select(*PERIOD_KEY, "pick.file_id", "pick.modified"))
    first_row = rows.where(F.col("row_index") == 0).select("file_id", "min_date", "max_date")
    return (picked.join(first_row, "file_id", "left")
            .select(*PERIOD_KEY, F.col("min_date").alias("earliest_date"),
                    F.col("max_date").alias("latest_date"),
                    F.col("modified").alias("last_data_update")))
