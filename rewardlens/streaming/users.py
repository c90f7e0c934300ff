"""Streaming recovery and merge of landing user export files.

Each micro-batch salvages its lines (rejects go to a quarantine partition
of the batch), then writes a new snapshot of the user table: the previous
committed snapshot merged with the batch's recovered documents.  Snapshots
keep each row's provenance (export line beats user export; greater
(file, line) beats smaller), so batches may arrive in any order.  A re-run
batch rebuilds its own snapshot from the same previous one.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.plans import model
from rewardlens.plans.users import merge_users, merge_versions, salvage_lines, versions_from_lines
from rewardlens.sources.exports import default_output_root, read_export
from rewardlens.streaming.tables import (
    read_export_stream,
    read_latest_snapshot,
    run_stream,
    stream_checkpoint,
    write_batch,
)


def _root(spark: SparkSession, export_dir: str, out_dir: str | None) -> str:
    return out_dir or default_output_root(spark, export_dir)


def current_users(spark: SparkSession, export_dir: str, root: str) -> DataFrame:
    """The current user documents merged with the export lines of all batches so far."""
    users = model.user_table(read_export(spark, export_dir, "user_docs"))
    no_lines = salvage_lines(read_export(spark, export_dir, "user_export_lines")).limit(0)
    return merge_users(users, read_latest_snapshot(spark, posixpath.join(root, "user_stream")), no_lines)


def stream_user_export(spark: SparkSession, export_dir: str, out_dir: str | None = None,
                       trigger: dict | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Recover and merge user export lines as they land; return the user table."""
    root = _root(spark, export_dir, out_dir)
    table = posixpath.join(root, "user_stream")
    quarantine = posixpath.join(root, "user_stream_quarantine")
    stream = read_export_stream(spark, export_dir, "user_export_lines", max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        salvaged = salvage_lines(batch).persist()
        try:
            write_batch(salvaged.where(F.col("status") == "rejected")
                        .select("file_name", "line_no", "line"), quarantine, batch_id)
            previous = read_latest_snapshot(spark, table, before=batch_id)
            versions = versions_from_lines(salvaged.where(F.col("status") == "ok"))
            merged = merge_versions(versions if previous is None else versions.unionByName(previous))
            write_batch(merged, table, batch_id)
        finally:
            salvaged.unpersist()

    writer = stream.writeStream.outputMode("append").foreachBatch(merge)
    run_stream(writer, stream_checkpoint(root, "user_export"), trigger)
    return current_users(spark, export_dir, root).select(*model.USER_COLUMNS)
