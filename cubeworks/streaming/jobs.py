"""Structured Streaming twins of the batch jobs.

* ``start_ledger_stream``      status deltas -> folded ledger (streaming ``max_by``, update mode)
* ``start_dedup_stream``       status deltas -> deltas without verbatim repeats
* ``start_completeness_stream`` batches and objects -> one ``complete``/``expired`` signal

Every job takes streaming DataFrames plus a store folder and a checkpoint folder; a
restart from the same checkpoint resumes without losing or repeating input. Sinks are
written idempotently per micro-batch id, so a retried batch leaves the same files.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cubeworks.functions import paths
from cubeworks.operators import ledger as ledger_ops
from cubeworks.operators.completeness import ON_TIME_SECONDS
from cubeworks.operators.routing import COMPLETENESS_KINDS

EXPIRY_SECONDS = 600


# -- ledger ----------------------------------------------------------------------------
def _append_updates(store: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(f"{store}/ledger_updates"))
    return write


def start_ledger_stream(deltas: DataFrame, store: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Fold status deltas into the ledger as a streaming aggregate in update mode.

    Each micro-batch writes the current rows of the keys it changed; the ledger is the
    newest written row per key (``ledger_table``).
    """
    folded = ledger_ops.fold_ledger(deltas)
    writer = (folded.writeStream.outputMode("update").foreachBatch(_append_updates(store))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ledger_table(spark: SparkSession, store: str) -> DataFrame:
    updates = spark.read.parquet(f"{store}/ledger_updates")
    key = ledger_ops.LEDGER_KEY
    fields = ledger_ops.LEDGER_FIELDS
    latest = updates.groupBy(*key).agg(
        F.max_by(F.struct(*fields), F.col("batch_id")).alias("row"))
    return latest.select(*key, *[F.col(f"row.{f}").alias(f) for f in fields])


# -- dedup -----------------------------------------------------------------------------
def start_dedup_stream(deltas: DataFrame, out_path: str, checkpoint: str,
                       window: int = 100_000_000_000, available_now: bool = True) -> StreamingQuery:
    """Drop verbatim repeats of status deltas, keeping each distinct row once.

    Event time is ``seq``, which grows with arrival, so a delta is never dropped for an old
    ``sent_at``. A delta is remembered until ``seq`` has grown by ``window``; that must cover how
    far apart repeats arrive and how far out of order the source delivers them. Where ``seq``
    counts hundredths of a microsecond, the default is about a quarter of an hour. The file sink
    with a checkpoint writes each row exactly once across restarts.
    """
    arrived = deltas.withColumn("_arrival", F.timestamp_micros("seq"))
    unique = (arrived.withWatermark("_arrival", f"{window} microseconds")
              .dropDuplicatesWithinWatermark().drop("_arrival"))
    writer = (unique.writeStream.format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# -- completeness ----------------------------------------------------------------------
SIGNAL_SCHEMA = "upload_id string, status string, at timestamp"
STATE_SCHEMA = ("uploaded_us long, expected array<string>, seen_paths array<string>, "
                "seen_us array<long>, resolved boolean")


def completeness_events(batches: DataFrame, objects: DataFrame, delay: str) -> DataFrame:
    """One event stream keyed by upload: batch arrivals with their promised paths, and
    object landings.

    Each source gets its own watermark before the union, so with Spark's default
    ``min`` policy a source that runs ahead can never expire a batch whose objects are
    still to come. ``delay`` must cover how late a file may be listed after newer ones:
    what comes later still is dropped by Spark. Rows with an empty ``upload_id`` are heartbeats: they only move event
    time forward (for example to resolve every pending batch at the end of an input).
    """
    members = F.array_distinct(F.filter("members", lambda m: F.exists(
        F.array(*[F.lit(f".{k}.") for k in COMPLETENESS_KINDS]), lambda k: F.instr(m, k) > 0)))
    expected = F.transform(members, lambda m: paths.member_path(
        F.col("study"), paths.member_package(m), F.col("site"), F.col("version"), m))
    b = (batches.withWatermark("uploaded_at", delay)
         .select("upload_id", F.lit("batch").alias("event"), F.col("uploaded_at").alias("ts"),
                 expected.alias("expected"), F.lit(None).cast("string").alias("path")))
    o = (objects.withWatermark("modified", delay).where(F.col("upload_id").isNotNull())
         .select("upload_id", F.lit("object").alias("event"), F.col("modified").alias("ts"),
                 F.lit(None).cast("array<string>").alias("expected"), "path"))
    return b.unionByName(o)


def _us(ts) -> int:
    """Microseconds since the epoch, the precision of Spark timestamps."""
    return int(pd.Timestamp(ts).value // 1_000)


def _signal(upload_id, status, at_us) -> pd.DataFrame:
    return pd.DataFrame({"upload_id": [upload_id], "status": [status],
                         "at": [pd.Timestamp(at_us, unit="us")]})


def _track(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per upload: wait for its batch and promised objects; signal once.

    Times are kept in microseconds; only the timeout API takes milliseconds.
    """
    upload_id = key[0]
    window_us = ON_TIME_SECONDS * 1_000_000
    expiry_us = EXPIRY_SECONDS * 1_000_000
    if upload_id == "":
        for _ in pdfs:
            pass
        return
    if state.exists:
        uploaded_us, expected, seen_paths, seen_us, resolved = state.get
        expected = list(expected) if expected is not None else None
        seen_paths, seen_us = list(seen_paths), list(seen_us)
    else:
        uploaded_us, expected, seen_paths, seen_us, resolved = None, None, [], [], False
    if state.hasTimedOut:
        state.remove()
        if uploaded_us is not None and not resolved:
            yield _signal(upload_id, "expired", uploaded_us + expiry_us)
        return
    for pdf in pdfs:
        for ev, ts, exp, path in zip(pdf["event"], pdf["ts"], pdf["expected"], pdf["path"]):
            if ev == "batch" and uploaded_us is None:
                uploaded_us = _us(ts)
                expected = sorted(set(exp)) if exp is not None else []
            elif ev == "object":
                seen_paths.append(path)
                seen_us.append(_us(ts))
    watermark_us = state.getCurrentWatermarkMs() * 1000
    if uploaded_us is not None and not resolved:
        on_time: dict[str, int] = {}
        for p, m in zip(seen_paths, seen_us):
            if 0 <= m - uploaded_us < window_us:
                on_time[p] = max(on_time.get(p, m), m)
        if all(p in on_time for p in expected):
            resolved = True
            at = max((on_time[p] for p in expected), default=uploaded_us)
            yield _signal(upload_id, "complete", at)
        elif watermark_us >= uploaded_us + expiry_us:
            resolved = True
            yield _signal(upload_id, "expired", uploaded_us + expiry_us)
    if resolved:
        # Keep a tombstone so repeated objects never signal again; drop landing detail.
        seen_paths, seen_us = [], []
    deadline_us = (uploaded_us + expiry_us) if uploaded_us is not None else (
        max(seen_us, default=watermark_us) + expiry_us)
    state.update((uploaded_us, expected, seen_paths, seen_us, resolved))
    state.setTimeoutTimestamp(max(deadline_us // 1000, state.getCurrentWatermarkMs() + 1))


def completeness_signals(events: DataFrame) -> DataFrame:
    """``upload_id, status, at``: one signal per upload, emitted once."""
    return (events.groupBy("upload_id")
            .applyInPandasWithState(_track, SIGNAL_SCHEMA, STATE_SCHEMA, "append",
                                    GroupStateTimeout.EventTimeTimeout))


def start_completeness_stream(events: DataFrame, out_path: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    writer = (completeness_signals(events).writeStream.format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# Executors unpickle the state function by value, without an installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
