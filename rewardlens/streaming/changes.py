"""Streaming jobs over the receipt change feed.

* ``stream_change_dedupe``: drop redelivered copies (state keyed by
  change id) and append one typed row per change to a clean change table.
* ``stream_receipt_status``: merge each batch into the status table, which
  has one row per receipt: its newest change by (modifyDate, change_id).  An
  older change never replaces a newer one, whatever the arrival order or
  batch boundaries.
* ``hourly_status_changes_stream``: count distinct changes per UTC hour and
  status; a change ingested more than 48 hours after its hour ends goes to a
  side table instead.  The rule depends only on the change itself, so the
  counts are exact for any delivery order, and per-batch partial counts are
  summed on read.  A window's final counts are also written once, when it
  closes.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rewardlens.functions.columns import MONEY, epoch_ms_to_ntz
from rewardlens.operators.relational import latest_by
from rewardlens.plans.changes import typed_changes
from rewardlens.sources.exports import default_output_root
from rewardlens.streaming.tables import (
    BATCH,
    read_batches,
    read_export_stream,
    read_latest_snapshot,
    run_stream,
    stream_checkpoint,
    write_batch,
)

HOUR_MS = 3_600_000
LATENESS_MS = 48 * HOUR_MS

STATUS_SCHEMA = T.StructType([
    T.StructField("receipt_id", T.StringType()),
    T.StructField("rewards_receipt_status", T.StringType()),
    T.StructField("points_earned", MONEY),
    T.StructField("modified_datetime", T.TimestampNTZType()),
    T.StructField("last_change_id", T.LongType()),
])

HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("changes", T.LongType()),
])

ARRIVALS_SCHEMA = T.StructType([T.StructField("max_ingested_at", T.TimestampType())])


def _root(spark: SparkSession, export_dir: str, out_dir: str | None) -> str:
    return out_dir or default_output_root(spark, export_dir)


def stream_change_dedupe(spark: SparkSession, export_dir: str, out_dir: str | None = None,
                         trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Append one clean, typed row per distinct change id to ``clean_changes``.

    The de-duplication state is keyed by change id and checkpointed, so a
    restart neither loses nor repeats a change; the Parquet file sink's
    commit log makes each appended file visible exactly once.
    """
    root = _root(spark, export_dir, out_dir)
    table = posixpath.join(root, "clean_changes")
    stream = read_export_stream(spark, export_dir, "receipt_changes", max_files_per_trigger)
    clean = typed_changes(stream.dropDuplicates(["change_id"]))
    writer = clean.writeStream.format("parquet").option("path", table).outputMode("append")
    run_stream(writer, stream_checkpoint(root, "change_dedupe"), trigger)
    return spark.read.parquet(table)


def stream_receipt_status(spark: SparkSession, export_dir: str, out_dir: str | None = None,
                          trigger: dict | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the ``receipt_status`` table, one row per receipt, from the change stream.

    Each batch writes the whole table anew from its last version, so let
    batches be large; read it with ``read_latest_snapshot``.
    """
    root = _root(spark, export_dir, out_dir)
    table = posixpath.join(root, "receipt_status")
    stream = typed_changes(read_export_stream(spark, export_dir, "receipt_changes", max_files_per_trigger))
    versions = stream.select("receipt_id", F.col("status").alias("rewards_receipt_status"), "points_earned",
                             "modified_datetime", F.col("change_id").alias("last_change_id"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        previous = read_latest_snapshot(spark, table, before=batch_id)
        merged = latest_by(batch if previous is None else batch.unionByName(previous), ["receipt_id"],
                           ["modified_datetime", "last_change_id"], ["rewards_receipt_status", "points_earned"])
        write_batch(merged.select(*STATUS_SCHEMA.fieldNames()), table, batch_id)

    run_stream(versions.writeStream.outputMode("append").foreachBatch(upsert),
               stream_checkpoint(root, "receipt_status"), trigger)
    saved = read_latest_snapshot(spark, table)
    return spark.createDataFrame([], STATUS_SCHEMA) if saved is None else saved


def _hour_start_ms(modify_ms) -> F.Column:
    return F.floor(modify_ms / F.lit(HOUR_MS)).cast("long") * F.lit(HOUR_MS)


def hourly_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current hourly counts: the per-batch partial counts summed."""
    return (read_batches(spark, table, HOURLY_SCHEMA)
            .groupBy("window_start", "status")
            .agg(F.sum("changes").cast("bigint").alias("changes")))


def _newly_closed(counts: DataFrame, arrivals: DataFrame, batch_id: int) -> DataFrame:
    """Counts of the windows that close with this batch.

    A window closes once a change has arrived more than 48 hours after its
    end: if changes arrive in order, none can still count for it.
    """
    latest = F.unix_millis("max_ingested_at")
    seen = arrivals.where(F.col(BATCH) <= batch_id).agg(
        F.max(latest).alias("now"), F.max(F.when(F.col(BATCH) < batch_id, latest)).alias("before")).first()
    if seen["now"] is None:
        return counts.limit(0)
    closes = F.timestamp_add("MILLISECOND", F.lit(HOUR_MS + LATENESS_MS), F.col("window_start"))
    closed = closes < epoch_ms_to_ntz(F.lit(seen["now"]))
    if seen["before"] is not None:
        closed = closed & (closes >= epoch_ms_to_ntz(F.lit(seen["before"])))
    return counts.where(closed)


def closed_hourly_windows(spark: SparkSession, root: str) -> DataFrame:
    """The final counts of every window that has closed so far."""
    return read_batches(spark, posixpath.join(root, "closed_status_changes"), HOURLY_SCHEMA) \
        .select(*HOURLY_SCHEMA.fieldNames())


def stream_hourly_status_changes(spark: SparkSession, export_dir: str,
                                 out_dir: str | None = None, trigger: dict | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Count status changes per hour and status from the change stream.

    Writes per-batch counts to ``hourly_status_changes``, too-late changes
    to ``late_status_changes``, the batch's latest arrival time to
    ``hourly_status_arrivals`` and each window, once it has closed, to
    ``closed_status_changes``; returns the current counts.
    """
    root = _root(spark, export_dir, out_dir)
    counts_table = posixpath.join(root, "hourly_status_changes")
    late_table = posixpath.join(root, "late_status_changes")
    arrivals_table = posixpath.join(root, "hourly_status_arrivals")
    stream = read_export_stream(spark, export_dir, "receipt_changes", max_files_per_trigger)
    deduped = stream.dropDuplicates(["change_id"]).select(
        "change_id", F.col("rewardsReceiptStatus").alias("status"), "modifyDate", "ingested_at",
        _hour_start_ms(F.col("modifyDate")).alias("start_ms"))
    too_late = F.unix_micros("ingested_at") > (F.col("start_ms") + F.lit(HOUR_MS + LATENESS_MS)) \
        * F.lit(1000)

    def split(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(batch.where(too_late).select(
                "change_id", "status", epoch_ms_to_ntz("modifyDate").alias("modified_datetime"),
                "ingested_at"), late_table, batch_id)
            write_batch(batch.where(~too_late)
                        .groupBy(epoch_ms_to_ntz("start_ms").alias("window_start"), "status")
                        .agg(F.count(F.lit(1)).alias("changes")), counts_table, batch_id)
            write_batch(batch.agg(F.max("ingested_at").alias("max_ingested_at")),
                        arrivals_table, batch_id)
            arrivals = read_batches(spark, arrivals_table, ARRIVALS_SCHEMA)
            write_batch(_newly_closed(hourly_counts(spark, counts_table), arrivals, batch_id),
                        posixpath.join(root, "closed_status_changes"), batch_id)
        finally:
            batch.unpersist()

    writer = deduped.writeStream.outputMode("append").foreachBatch(split)
    run_stream(writer, stream_checkpoint(root, "hourly_status_changes"), trigger)
    return hourly_counts(spark, counts_table)
