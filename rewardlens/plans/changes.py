"""The receipt change feed: clean changes, current state, history, as-of views.

The feed redelivers changes as exact copies and delivers them out of
``modifyDate`` order.  Every job first reduces it to one row per
``change_id`` and orders by ``modifyDate`` then ``change_id``, never by
arrival, so results do not depend on delivery.

Latest-change lookups are single combinable aggregates (``max`` over a
struct of the ordering and the values), so even a receipt with a huge
number of changes is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rewardlens.functions.columns import epoch_ms_to_ntz, ntz_to_epoch_ms, parse_decimal_text
from rewardlens.operators.relational import latest_by
from rewardlens.plans import model
from rewardlens.sources.exports import default_output_root, read_export
from rewardlens.sources.sinks import read_table, save_table, table_exists

AS_OF_DEFAULT = "2021-02-01 00:00:00"


def typed_changes(changes: DataFrame) -> DataFrame:
    """Change rows in typed form (decimal points, zone-less UTC times)."""
    return changes.select(
        "change_id",
        F.col("receiptId").alias("receipt_id"),
        F.col("rewardsReceiptStatus").alias("status"),
        parse_decimal_text("pointsEarned").alias("points_earned"),
        epoch_ms_to_ntz("finishedDate").alias("finished_datetime"),
        epoch_ms_to_ntz("modifyDate").alias("modified_datetime"),
        "ingested_at",
    )


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change id (redelivered copies are identical)."""
    return changes.dropDuplicates(["change_id"])


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per receipt: its newest change (greatest modifyDate, then change_id)
    and its number of distinct change ids."""
    per_change = (changes.groupBy("receiptId", "change_id")
                  .agg(F.first("modifyDate").alias("modifyDate"),
                       F.first("rewardsReceiptStatus").alias("status"),
                       F.first("pointsEarned").alias("pointsEarned"),
                       F.first("finishedDate").alias("finishedDate")))
    newest = F.max(F.struct("modifyDate", "change_id", "status", "pointsEarned",
                            "finishedDate")).alias("_c")
    return (per_change.groupBy("receiptId")
            .agg(newest, F.count(F.lit(1)).alias("changes"))
            .select("receiptId", "changes", "_c.*"))


def applied_changes(receipts: DataFrame, changes: DataFrame) -> DataFrame:
    """Receipts (model columns) with their newest change applied.

    A change replaces status, points, finish and modify time only when its
    modifyDate is later than the receipt's.  Also returns ``changes``.
    """
    latest = latest_changes(changes)
    receipts = receipts.select(*model.RECEIPT_COLUMNS)
    joined = receipts.join(latest, receipts["receipt_id"] == latest["receiptId"], "left")
    newer = F.col("modifyDate").isNotNull() & (
        F.col("modified_datetime").isNull()
        | (epoch_ms_to_ntz("modifyDate") > F.col("modified_datetime")))

    def pick(from_change, current):
        return F.when(newer, from_change).otherwise(F.col(current))

    replaced = {
        "rewards_receipt_status": pick(F.col("status"), "rewards_receipt_status"),
        "points_earned": pick(parse_decimal_text("pointsEarned"), "points_earned"),
        "finished_datetime": pick(epoch_ms_to_ntz("finishedDate"), "finished_datetime"),
        "modified_datetime": pick(epoch_ms_to_ntz("modifyDate"), "modified_datetime"),
    }
    cols = [replaced.get(c, F.col(c)).alias(c) for c in model.RECEIPT_COLUMNS]
    return joined.select(*cols, F.coalesce("changes", F.lit(0)).cast("bigint").alias("changes"))


def orphan_change_rows(changes: DataFrame, receipt_docs: DataFrame) -> DataFrame:
    """Distinct changes naming a receipt id that the receipt export lacks."""
    ids = receipt_docs.select(F.col("_id").alias("_rid"))
    distinct = distinct_changes(changes.select("change_id", "receiptId",
                                               "rewardsReceiptStatus", "ingested_at"))
    missing = distinct.join(ids, distinct["receiptId"] == ids["_rid"], "left_anti")
    return missing.select("change_id", F.col("receiptId").alias("receipt_id"),
                          F.col("rewardsReceiptStatus").alias("status"), "ingested_at")


def _root(spark: SparkSession, export_dir: str, out_dir: str | None) -> str:
    return out_dir or default_output_root(spark, export_dir)


def orphan_changes(spark: SparkSession, export_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine changes for unknown receipts; returns the saved quarantine."""
    root = _root(spark, export_dir, out_dir)
    rows = orphan_change_rows(read_export(spark, export_dir, "receipt_changes"),
                              read_export(spark, export_dir, "receipt_docs"))
    save_table(rows, root, "orphan_changes")
    return read_table(spark, root, "orphan_changes")


def apply_receipt_changes(spark: SparkSession, export_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Apply all changes seen so far to the current receipt documents, and save the result.

    Each run adds its feed to the saved ``receipt_changes_seen`` table, so
    feeds may arrive in any order and overlap: the outcome is that of one run
    over all of them.  Changes of unknown receipts go to ``orphan_changes``,
    and apply once their receipt is exported.
    """
    root = _root(spark, export_dir, out_dir)
    docs = read_export(spark, export_dir, "receipt_docs")
    changes = read_export(spark, export_dir, "receipt_changes")
    seen = changes
    if table_exists(spark, root, "receipt_changes_seen"):
        seen = seen.unionByName(read_table(spark, root, "receipt_changes_seen"))
    save_table(distinct_changes(seen), root, "receipt_changes_seen")
    seen = read_table(spark, root, "receipt_changes_seen")
    save_table(orphan_change_rows(seen, docs), root, "orphan_changes")
    save_table(applied_changes(model.receipt_table(docs), seen), root, "receipt_current")
    current = read_table(spark, root, "receipt_current")
    return current.select("receipt_id", "rewards_receipt_status", "points_earned",
                          "finished_datetime", "modified_datetime", "changes")


def receipt_status_as_of(spark: SparkSession, export_dir: str,
                         as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Each receipt scanned by ``as_of`` with its status as it stood then.

    Versions are the document (dated by its modifyDate) and each distinct
    change, counted when dated at or before ``as_of``.  The latest wins;
    on equal dates the document beats a change, then the greater change id.
    """
    cutoff = ntz_to_epoch_ms(as_of)
    docs = read_export(spark, export_dir, "receipt_docs").where(F.col("dateScanned") <= cutoff)
    changes = read_export(spark, export_dir, "receipt_changes").where(
        F.col("modifyDate") <= cutoff)
    doc_versions = docs.where(F.col("modifyDate") <= cutoff).select(
        F.col("_id").alias("receipt_id"), F.col("modifyDate").alias("_date"),
        F.lit(1).alias("_prio"), F.lit(None).cast("long").alias("_change"),
        F.col("rewardsReceiptStatus").alias("status"), F.lit(False).alias("from_change"))
    change_versions = changes.select(
        F.col("receiptId").alias("receipt_id"), F.col("modifyDate").alias("_date"),
        F.lit(0).alias("_prio"), F.col("change_id").alias("_change"),
        F.col("rewardsReceiptStatus").alias("status"), F.lit(True).alias("from_change"))
    winners = latest_by(doc_versions.unionByName(change_versions), ["receipt_id"],
                        ["_date", "_prio", "_change"], ["status", "from_change"])
    scanned = docs.select(F.col("_id").alias("receipt_id"))
    joined = scanned.join(winners, "receipt_id", "left")
    return joined.select(
        "receipt_id", F.col("status").alias("status_as_of"),
        epoch_ms_to_ntz("_date").alias("version_datetime"),
        F.coalesce("from_change", F.lit(False)).alias("from_change"))


def receipt_status_history(spark: SparkSession, export_dir: str) -> DataFrame:
    """Distinct changes of known receipts numbered in time order per receipt."""
    ids = read_export(spark, export_dir, "receipt_docs").select(F.col("_id").alias("_rid"))
    changes = distinct_changes(read_export(spark, export_dir, "receipt_changes").select(
        "change_id", "receiptId", "rewardsReceiptStatus", "modifyDate"))
    known = changes.join(ids, changes["receiptId"] == ids["_rid"], "left_semi")
    order = Window.partitionBy("receiptId").orderBy("modifyDate", "change_id")
    seq = F.row_number().over(order)
    prev = F.lag("rewardsReceiptStatus").over(order)
    out = known.select(
        F.col("receiptId").alias("receipt_id"), "change_id", seq.cast("int").alias("seq"),
        F.col("rewardsReceiptStatus").alias("status"),
        epoch_ms_to_ntz("modifyDate").alias("modified_datetime"),
        prev.alias("previous_status"))
    return out.withColumn(
        "status_changed",
        F.col("previous_status").isNull() | (F.col("previous_status") != F.col("status")))
