"""Links between receipt items and brands: by the keys they share, or by likeness of their texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.operators.items import items_column
from rewardlens.operators.likeness import resembling_names
from rewardlens.plans.model import receipt_item_table
from rewardlens.plans.quality import ITEM_NOT_FOUND_BARCODE
from rewardlens.session import checkpoint_dir
from rewardlens.sources.exports import read_export

TEXT_FIELDS = ("brandCode", "description", "rewardsGroup")


def unlinked_texts(receipts: DataFrame, brands: DataFrame) -> DataFrame:
    """(text, items): texts of the items whose brand code is missing or unknown, and how many items have each.

    Items are counted by their three texts before anything is joined, so a
    code that a tenth of all items carry is a few rows.
    """
    items = receipts.select(F.explode(items_column(receipts, TEXT_FIELDS)).alias("item")).select("item.*")
    counted = items.groupBy(*TEXT_FIELDS).agg(F.count(F.lit(1)).alias("items"))
    known = brands.select(F.col("brandCode").alias("code"), F.lit(True).alias("coded")).where("code IS NOT NULL").distinct()
    # Items without a code match nothing, but are dealt by their description, not all to one task.
    counted = counted.withColumn("coded", F.col("brandCode").isNotNull()).withColumn(
        "code", F.coalesce("brandCode", "description", "rewardsGroup"))
    unlinked = counted.join(known, ["code", "coded"], "left_anti")
    texts = F.explode(F.array_compact(F.array_distinct(F.array(*TEXT_FIELDS))))
    return unlinked.select("items", texts.alias("text")).groupBy("text").agg(F.sum("items").alias("items"))


def suggest_brand_links(spark: SparkSession, export_dir: str) -> DataFrame:
    """Suggest brands for items whose brand code is missing or unknown.

    Each text of such items (brand code, description, rewards group) comes with
    the brands whose names it resembles most, if at least by half, and the
    number of those items that have the text.
    """
    checkpoint_dir(spark)
    brands = read_export(spark, export_dir, "brand_docs")
    texts = unlinked_texts(read_export(spark, export_dir, "receipt_docs"), brands).checkpoint()
    found = resembling_names(texts, brands.select("name").where("name IS NOT NULL").distinct())
    return (found.join(texts, "text").join(brands.select("_id", "name"), "name")
            .select(F.col("text").alias("item_text"), F.col("_id").alias("brand_id"), F.col("name").alias("brand_name"),
                    "likeness", "items"))


def resolve_brands(items: DataFrame, brands: DataFrame) -> DataFrame:
    """Add ``brand_id``, ``matched_on`` and ``candidates`` to model items: the brand that each most likely belongs to.

    Brands match on brand code, barcode or user-flagged barcode.  One that
    matches on an earlier key beats one that doesn't; then the smaller id wins.
    The brands of a key are one row, so each item is looked up without being
    multiplied, and its candidates are compared within its row.
    """
    brands = brands.select("_id", "brandCode", F.nullif("barcode", F.lit(ITEM_NOT_FOUND_BARCODE)).alias("barcode"))
    one = F.struct(F.col("_id").alias("id"), "brandCode", "barcode")
    for key, column in (("brand_code", "brandCode"), ("barcode", "barcode"), ("user_flagged_barcode", "barcode")):
        found = brands.where(F.col(column).isNotNull()).groupBy(F.col(column).alias(key)).agg(F.collect_set(one).alias(f"_by_{key}"))
        items = items.join(found, key, "left")
    nothing = F.array().cast("array<struct<id:string,brandCode:string,barcode:string>>")
    candidates = F.array_union(F.array_union(*[F.coalesce(c, nothing) for c in ("_by_brand_code", "_by_barcode")]),
                               F.coalesce("_by_user_flagged_barcode", nothing))

    def misses(brand: Column) -> Column:
        pairs = (("brandCode", "brand_code"), ("barcode", "barcode"), ("barcode", "user_flagged_barcode"))
        return F.struct(*[F.coalesce(brand[own] != F.col(key), F.lit(True)).alias(key) for own, key in pairs], brand["id"].alias("id"))

    items = items.withColumn("_brands", candidates).withColumn("_best", F.array_min(F.transform("_brands", misses)))
    matched = F.when(~F.col("_best.brand_code"), "brand_code").when(~F.col("_best.barcode"), "barcode").when(
        ~F.col("_best.user_flagged_barcode"), "user_flagged_barcode")
    return (items.withColumn("brand_id", F.col("_best.id")).withColumn("matched_on", matched)
            .withColumn("candidates", F.size("_brands").cast("bigint"))
            .drop("_brands", "_best", "_by_brand_code", "_by_barcode", "_by_user_flagged_barcode"))


def resolve_item_brands(spark: SparkSession, export_dir: str) -> DataFrame:
    """Link each receipt item to the one brand it most likely belongs to, with the key that says so."""
    checkpoint_dir(spark)
    items = receipt_item_table(read_export(spark, export_dir, "receipt_docs"), ["barcode", "userFlaggedBarcode", "brandCode"])
    return resolve_brands(items, read_export(spark, export_dir, "brand_docs")).where("candidates > 0").select(
        "receipt_item_id", "receipt_id", "brand_id", "matched_on", "candidates")
