"""Pairs of items and brands against the pair count and the items themselves."""

from __future__ import annotations

from pyspark.sql import functions as F

from rewardlens.plans import model, quality


def test_pairs_match_the_count_and_the_items(spark, sf001):
    pairs = quality.barcode_brand_pairs(spark, sf001)
    assert pairs.count() == quality.barcode_pair_count(spark, sf001).first().n > 0
    assert pairs.where("NOT (by_barcode OR by_user_flagged_barcode)").count() == 0
    assert pairs.groupBy("receipt_item_id", "brand_id").count().where("count > 1").count() == 0


def test_long_numbers_are_no_invalid_money(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/receipt_docs.parquet").limit(2).withColumn("rewardsReceiptItemList", F.lit(None).cast("string"))
    texts = docs.withColumn("totalSpent", F.lit("12345678901234567890")).withColumn("pointsEarned", F.lit("1.2.3"))
    assert {r.text for r in model.invalid_money_rows(texts).collect()} == {"1.2.3"}
