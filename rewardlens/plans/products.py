"""Products, brands and their manufacturers as receipt items show them."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rewardlens.functions.columns import PRICE, epoch_ms_to_ntz, month_start, nested_oid, parse_decimal_text
from rewardlens.operators.items import code_usage, items_column, receipt_codes
from rewardlens.session import checkpoint_dir
from rewardlens.sources.exports import default_output_root, read_export
from rewardlens.sources.sinks import read_table, save_table

ITEM_NOT_FOUND_BARCODE = "4011"
ITEM_NOT_FOUND_TEXT = "ITEM NOT FOUND"


def brands_bought_together(spark: SparkSession, export_dir: str,
                           min_share: Fraction = Fraction(1, 1000)) -> DataFrame:
    """Pairs of brand codes on at least ``min_share`` of the receipts that have any code.

    ``lift`` says how many times more often the pair occurs than it would if
    its codes were bought independently.  A pair can't be more frequent than
    either of its codes, so only codes that reach the share are paired: at
    most the mean number of codes a receipt divided by ``min_share``.
    """
    checkpoint_dir(spark)
    # The codes are a small part of the receipts and are read three times.
    codes = receipt_codes(read_export(spark, export_dir, "receipt_docs"), include_null=False).checkpoint()
    total = codes.select("_id").distinct().count()

    def frequent(receipts):
        return F.col(receipts) * F.lit(min_share.denominator) >= F.lit(min_share.numerator * total)

    per_code = codes.groupBy("brand_code").agg(F.count(F.lit(1)).alias("receipts")).where(frequent("receipts"))
    baskets = (codes.join(per_code.select("brand_code"), "brand_code", "left_semi")
               .groupBy("_id").agg(F.sort_array(F.collect_list("brand_code")).alias("codes")))
    firsts = baskets.select("codes", F.posexplode("codes").alias("_pos", "brand_a"))
    pairs = firsts.select("brand_a", F.explode(F.slice("codes", F.col("_pos") + 2, F.size("codes"))).alias("brand_b"))
    together = pairs.groupBy("brand_a", "brand_b").agg(F.count(F.lit(1)).alias("receipts")).where(frequent("receipts"))
    for side in ("a", "b"):
        together = together.join(per_code.select(F.col("brand_code").alias(f"brand_{side}"),
                                                 F.col("receipts").alias(f"receipts_{side}")), f"brand_{side}")
    lift = (F.col("receipts").cast("double") * F.lit(float(total))
            / (F.col("receipts_a").cast("double") * F.col("receipts_b").cast("double")))
    return together.select("brand_a", "brand_b", "receipts", "receipts_a", "receipts_b", lift.alias("lift"))


def product_catalog(receipts: DataFrame, brands: DataFrame) -> DataFrame:
    """One row per item barcode with its most frequent description and brand code.

    Each item gives one row for its description and one for its code, each
    receipt one per distinct barcode.  They are counted per barcode, kind and
    value before they meet per barcode, so a frequent barcode is no hot spot.
    """
    parsed = receipts.select("dateScanned", items_column(receipts, ["barcode", "description", "brandCode"])
                             .alias("_items"))

    def row(barcode, kind, value):
        return F.struct(barcode.alias("barcode"), F.lit(kind).alias("kind"), value.cast("string").alias("value"))

    barcodes = F.array_distinct(F.transform("_items", lambda it: it.getField("barcode")))
    rows = F.concat(
        F.transform("_items", lambda it: row(it.getField("barcode"), "description", it.getField("description"))),
        F.transform("_items", lambda it: row(it.getField("barcode"), "code", it.getField("brandCode"))),
        F.transform(barcodes, lambda b: row(b, "receipt", F.lit(None))))
    known = (parsed.select("dateScanned", F.explode(rows).alias("r")).select("dateScanned", "r.*")
             .where(F.col("barcode") != ITEM_NOT_FOUND_BARCODE))
    kind = F.col("kind")
    text = F.when(kind == "description", F.trim("value")).otherwise(F.col("value"))
    counted = known.groupBy("barcode", "kind", text.alias("value")).agg(
        F.count(F.lit(1)).alias("n"), F.min("dateScanned").alias("first"), F.max("dateScanned").alias("last"))

    def most_frequent(condition):
        # The least (-count, text) is the most frequent text, the smallest one on a tie.
        return F.min(F.when(condition & F.col("value").isNotNull(),
                            F.struct((-F.col("n")).alias("order"), "value"))).getField("value")

    described = (kind == "description") & ~F.col("value").isin("", ITEM_NOT_FOUND_TEXT)
    catalog = counted.groupBy("barcode").agg(
        most_frequent(described).alias("description"),
        most_frequent(kind == "code").alias("brand_code"),
        F.sum(F.when(kind == "description", F.col("n"))).alias("items"),
        F.sum(F.when(kind == "receipt", F.col("n"))).alias("receipts"),
        epoch_ms_to_ntz(F.min("first")).alias("first_scan"),
        epoch_ms_to_ntz(F.max("last")).alias("last_scan"))
    exported = brands.select("barcode", F.lit(True).alias("_exported")).distinct()
    return (catalog.join(exported, "barcode", "left")
            .withColumn("in_brand_export", F.coalesce("_exported", F.lit(False))).drop("_exported"))


def build_product_catalog(spark: SparkSession, export_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the catalogue of products seen on receipts, which fills the gaps of the brand export."""
    root = out_dir or default_output_root(spark, export_dir)
    save_table(product_catalog(read_export(spark, export_dir, "receipt_docs"),
                               read_export(spark, export_dir, "brand_docs")), root, "product_catalog")
    return read_table(spark, root, "product_catalog")


def manufacturer_month_report(spark: SparkSession, export_dir: str) -> DataFrame:
    """Receipts, items and item spend per scan month and manufacturer.

    Items belong to the manufacturers of the brands that carry their code, and
    count once for each.  Brands without a manufacturer form one of their own.
    Items and spend are summed per code before codes are linked; only the
    receipt count links receipts themselves.
    """
    receipts = read_export(spark, export_dir, "receipt_docs").select(
        "_id", "rewardsReceiptItemList", month_start(epoch_ms_to_ntz("dateScanned")).alias("scan_month"))
    makers = read_export(spark, export_dir, "brand_docs").select(
        F.col("brandCode").alias("brand_code"), nested_oid("cpg").alias("cpg_id")).distinct()
    per_code = code_usage(receipts, ["scan_month"]).groupBy("scan_month", "brand_code").agg(
        F.sum("items").alias("items"), F.sum(parse_decimal_text("price_text", PRICE)).alias("spend"))
    sold = per_code.join(makers, "brand_code").select(
        "scan_month", "cpg_id", F.lit(0).cast("bigint").alias("receipts"), "items", "spend")
    seen = (receipt_codes(receipts, ["_id", "scan_month"], include_null=False).join(makers, "brand_code")
            .select("_id", "scan_month", "cpg_id").distinct()
            .groupBy("scan_month", "cpg_id").agg(F.count(F.lit(1)).alias("receipts"))
            .select("scan_month", "cpg_id", "receipts", F.lit(0).cast("bigint").alias("items"),
                    F.lit(None).cast(sold.schema["spend"].dataType).alias("spend")))
    report = sold.unionByName(seen).groupBy("scan_month", "cpg_id").agg(
        F.sum("receipts").alias("receipts"), F.sum("items").alias("items"),
        F.round(F.sum("spend"), 2).cast(T.DecimalType(38, 2)).alias("spend"))
    names = read_export(spark, export_dir, "cpg_docs").select(
        F.col("_id").alias("cpg_id"), F.col("name").alias("manufacturer_name"), F.lit(True).alias("_known"))
    return report.join(names, "cpg_id", "left").select(
        "scan_month", "cpg_id", "manufacturer_name", F.coalesce("_known", F.lit(False)).alias("known_manufacturer"),
        "receipts", "items", "spend")
