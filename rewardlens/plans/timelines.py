"""Receipts in time order: points balances of users, and times from scan to finish."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rewardlens.functions.columns import epoch_ms_to_ntz, month_start, parse_decimal_text
from rewardlens.operators.running import with_running_totals
from rewardlens.plans import changes, model
from rewardlens.session import checkpoint_dir
from rewardlens.sources.exports import default_output_root, read_export
from rewardlens.sources.sinks import read_table, save_table


def user_points_ledger(spark: SparkSession, export_dir: str) -> DataFrame:
    """Every award of points, numbered per user in time order, with the balance after it."""
    checkpoint_dir(spark)
    awards = read_export(spark, export_dir, "receipt_docs").select(
        F.col("_id").alias("receipt_id"), F.col("userId").alias("user_id"),
        epoch_ms_to_ntz("pointsAwardedDate").alias("awarded_datetime"),
        parse_decimal_text("pointsEarned").alias("points")).dropna()
    ledger = with_running_totals(awards, ["user_id"], ["awarded_datetime", "receipt_id"], {"balance": "points"})
    return ledger.select("receipt_id", "user_id", "seq", "awarded_datetime", "points",
                         F.col("balance").cast(T.DecimalType(28, 2)).alias("balance"))


def _at_share(share: Fraction, rows: str):
    """The 1-based rank ``ceil(share * rows)``, in whole numbers."""
    return F.expr(f"({share.numerator} * {rows} + {share.denominator - 1}) div {share.denominator}")


def receipt_finish_durations(spark: SparkSession, export_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exact spread of the time from scan to finish, per scan month.

    Status and finish time are those after the change feed.  Saves
    ``receipt_finish_duration``, one row per finished receipt that has a finish
    time; one finished before its scan has a negative duration.
    """
    checkpoint_dir(spark)
    root = out_dir or default_output_root(spark, export_dir)
    receipts = changes.applied_changes(model.receipt_table(read_export(spark, export_dir, "receipt_docs")),
                                       read_export(spark, export_dir, "receipt_changes"))
    dated = receipts.select(
        "receipt_id", month_start("scanned_datetime").alias("scan_month"),
        (F.col("rewards_receipt_status") == "FINISHED").alias("finished"),
        F.timestamp_diff("MILLISECOND", F.col("scanned_datetime"), F.col("finished_datetime")).alias("duration_ms"))
    timed = dated.where(F.col("finished") & F.col("duration_ms").isNotNull())
    save_table(timed.select("receipt_id", "scan_month", "duration_ms"), root, "receipt_finish_duration")
    timed = read_table(spark, root, "receipt_finish_duration")

    months = dated.groupBy("scan_month").agg(
        F.count(F.lit(1)).alias("receipts"), F.count_if("finished").alias("finished"))
    counts = timed.groupBy("scan_month").agg(F.count(F.lit(1)).alias("timed"))
    ranked = with_running_totals(timed, ["scan_month"], ["duration_ms", "receipt_id"], {}).join(counts, "scan_month")
    marks = {"min_ms": F.lit(1), "median_ms": _at_share(Fraction(1, 2), "timed"),
             "p90_ms": _at_share(Fraction(9, 10), "timed"), "max_ms": F.col("timed")}
    spread = ranked.groupBy("scan_month").agg(
        F.max("timed").alias("timed"),
        *[F.max(F.when(F.col("seq") == rank, F.col("duration_ms"))).alias(name) for name, rank in marks.items()])
    return months.join(spread, "scan_month", "left").select(
        "scan_month", "receipts", "finished", F.coalesce("timed", F.lit(0)).cast("bigint").alias("timed"), *marks)
