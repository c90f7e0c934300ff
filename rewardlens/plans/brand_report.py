"""A saved report of finished receipts per month and brand that is kept current as changes arrive.

The report is stored by scan month.  A run compares which receipts are finished
now with which were at the last run, works out the months of the receipts that
differ, and rewrites those months alone.  A run that fails can be repeated: the
list of finished receipts, against which the next run compares, is saved last.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.functions.columns import PRICE, epoch_ms_to_ntz, month_start, ntz_to_epoch_ms, parse_decimal_text
from rewardlens.operators.items import ITEM_LIST, code_usage
from rewardlens.operators.relational import latest_by
from rewardlens.plans import model
from rewardlens.plans.changes import applied_changes
from rewardlens.sources.sinks import read_table, save_table, table_exists

REPORT, FINISHED, LATEST = "brand_report", "brand_report_receipts", "brand_report_changes"
CHANGE = ["rewardsReceiptStatus", "pointsEarned", "finishedDate"]


def finished_receipts(receipts: DataFrame, changes: DataFrame) -> DataFrame:
    """(receipt_id, scan_month, items): receipts whose newest status is FINISHED, with a digest of their items."""
    current = applied_changes(model.receipt_table(receipts), changes).where("rewards_receipt_status = 'FINISHED'")
    items = receipts.select(F.col("_id").alias("receipt_id"), F.xxhash64(F.col(ITEM_LIST)).alias("items"))
    return current.select("receipt_id", month_start("scanned_datetime").alias("scan_month")).join(items, "receipt_id")


def brand_months(receipts: DataFrame, finished: DataFrame, months: list[dt.date]) -> DataFrame:
    """The report's rows for some months.  Each month also has one row without a brand, so that none is ever empty."""
    low, high = min(months), max(months) + dt.timedelta(days=31)
    dated = (receipts.where(F.col("dateScanned").between(ntz_to_epoch_ms(low), ntz_to_epoch_ms(high)))
             .select("_id", ITEM_LIST, month_start(epoch_ms_to_ntz("dateScanned")).alias("scan_month"))
             .where(F.col("scan_month").isin(months)))
    counted = dated.join(finished.select(F.col("receipt_id").alias("_id")), "_id", "left_semi")
    rows = code_usage(counted, ["scan_month"]).groupBy("scan_month", "brand_code").agg(
        F.sum("receipts").alias("receipts"), F.sum("items").alias("items"),
        F.round(F.sum(parse_decimal_text("price_text", PRICE)), 2).cast("decimal(38,2)").alias("spend"))
    marks = receipts.sparkSession.createDataFrame([(m, None, 0, 0, None) for m in months], rows.schema)
    return rows.unionByName(marks)


def refresh_brand_report(receipts: DataFrame, changes: DataFrame, out_dir: str) -> DataFrame:
    """Bring the report under ``out_dir`` up to date with all receipts and some further changes, and return it.

    ``changes`` may repeat earlier ones and come in any order: the newest
    change of each receipt is kept between runs.  Only months whose finished
    receipts changed are written, and nothing at all without new changes.
    """
    spark, path = receipts.sparkSession, posixpath.join(out_dir, REPORT)
    changes = changes.select("receiptId", "modifyDate", "change_id", *CHANGE)
    known = read_table(spark, out_dir, LATEST) if table_exists(spark, out_dir, LATEST) else changes.limit(0)
    latest = latest_by(changes.unionByName(known), ["receiptId"], ["modifyDate", "change_id"], CHANGE)
    if not latest.join(known, ["receiptId", "modifyDate", "change_id"], "left_anti").isEmpty():
        save_table(latest, out_dir, LATEST)
        latest = read_table(spark, out_dir, LATEST)
    finished = finished_receipts(receipts, latest).checkpoint()
    if table_exists(spark, out_dir, FINISHED):
        before = read_table(spark, out_dir, FINISHED)
        columns = finished.columns
        differ = finished.join(before, columns, "left_anti").union(before.join(finished, columns, "left_anti"))
    else:
        differ = finished
    months = sorted(r.scan_month for r in differ.select("scan_month").where("scan_month IS NOT NULL").distinct().collect())
    if months:
        (brand_months(receipts, finished, months).repartition("scan_month").write.partitionBy("scan_month").mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(path))
        save_table(finished, out_dir, FINISHED)
    return read_brand_report(spark, out_dir)


def read_brand_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Finished receipts, their items and spend per scan month and brand code, as last saved."""
    schema = "brand_code string, receipts bigint, items bigint, spend decimal(38,2), scan_month date"
    if not table_exists(spark, out_dir, FINISHED):
        return spark.createDataFrame([], schema)
    saved = spark.read.schema(schema).parquet(posixpath.join(out_dir, REPORT))
    return saved.where("receipts > 0").select("scan_month", "brand_code", "receipts", "items", "spend")
