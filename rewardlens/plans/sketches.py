"""Approximate answers for large exports: distinct counts, quantiles, heavy hitters.

* Distinct receipts or users per brand code use HyperLogLog++
  (``approx_count_distinct``): each task keeps one small register array per
  code, so no (code, receipt) or (code, user) pairs are shuffled.
* Spend quantiles use Spark's mergeable quantile summaries
  (``percentile_approx``) per status.
* Heavy hitters need a count per code; that count is a plain combinable
  aggregate whose shuffle is bounded by the number of distinct codes, so the
  reported counts are exact, which is within any error allowance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.functions.columns import parse_decimal_text
from rewardlens.operators.items import explode_items, items_column
from rewardlens.sources.exports import read_export

# Relative standard deviation of the HyperLogLog++ sketches.
DISTINCT_RSD = 0.02

# Accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_brand_receipt_counts(spark: SparkSession, export_dir: str,
                                rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct receipts per non-NULL item brand code."""
    items = explode_items(read_export(spark, export_dir, "receipt_docs"), ["brandCode"],
                          keep=["_id"])
    coded = items.select("_id", F.col("item.brandCode").alias("brand_code")) \
        .where(F.col("brand_code").isNotNull())
    return coded.groupBy("brand_code").agg(
        F.approx_count_distinct("_id", rsd).alias("approx_receipts"))


def approx_users_per_brand(spark: SparkSession, export_dir: str,
                           rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct users per non-NULL item brand code.

    Each receipt contributes its distinct codes once (``array_distinct`` in
    the row), then a sketch of user ids is kept per code.
    """
    receipts = read_export(spark, export_dir, "receipt_docs")
    codes = F.array_compact(F.array_distinct(F.transform(
        items_column(receipts, ["brandCode"]), lambda it: it.getField("brandCode"))))
    pairs = receipts.select("userId", F.explode(codes).alias("brand_code"))
    return pairs.groupBy("brand_code").agg(
        F.approx_count_distinct("userId", rsd).alias("approx_users"))


def approx_spend_quantiles(spark: SparkSession, export_dir: str,
                           accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90 and p99 of receipt spend per status, with exact n."""
    spent = parse_decimal_text("totalSpent")
    receipts = read_export(spark, export_dir, "receipt_docs").select(
        F.col("rewardsReceiptStatus").alias("status"), spent.alias("spent")) \
        .where(F.col("spent").isNotNull())
    q = F.percentile_approx("spent", [0.5, 0.9, 0.99], accuracy)
    agg = receipts.groupBy("status").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    money = "decimal(18,2)"
    return agg.select("status", "n", F.col("_q")[0].cast(money).alias("p50"),
                      F.col("_q")[1].cast(money).alias("p90"),
                      F.col("_q")[2].cast(money).alias("p99"))


def heavy_hitter_brands(spark: SparkSession, export_dir: str, phi: float = 0.01) -> DataFrame:
    """Brand codes carrying at least ``phi`` of all coded item lines, with counts.

    The total of coded lines is a one-row aggregate, read back and passed on
    as a literal threshold; with no coded lines nothing is reported.
    """
    items = explode_items(read_export(spark, export_dir, "receipt_docs"), ["brandCode"], keep=[])
    per_code = (items.select(F.col("item.brandCode").alias("brand_code"))
                .where(F.col("brand_code").isNotNull())
                .groupBy("brand_code").agg(F.count(F.lit(1)).alias("approx_items")))
    total = per_code.agg(F.sum("approx_items").alias("n")).first()["n"] or 0
    return per_code.where((F.lit(total) > 0) & (F.col("approx_items") >= F.lit(phi * total)))
