"""Data-quality checks: missing values, contradictions, orphans and join keys.

Counting checks are single aggregates with map-side partial results.  Join
checks never build item-brand pairs: both sides are reduced to counts per
key first (``operators.relational.pair_count``), so a brand code carried by
an eighth of all items costs one multiplication.  The brand export does
not grow with receipts, and adaptive execution chooses how to join it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.functions.columns import epoch_ms_to_ntz, parse_decimal_text
from rewardlens.functions.items import ITEM_FIELDS
from rewardlens.operators.items import code_usage, explode_items, receipt_codes
from rewardlens.operators.profile import null_profile
from rewardlens.operators.relational import join_any_key, key_counts, orphans, pair_count
from rewardlens.plans import model
from rewardlens.session import checkpoint_dir
from rewardlens.sources.exports import default_output_root, read_export
from rewardlens.sources.sinks import read_table, save_table

# The barcode value that marks an item the scanner could not identify.
ITEM_NOT_FOUND_BARCODE = "4011"

# Sums of two-place money keep two places and room for any realistic total.
MONEY_SUM = "decimal(38,2)"


def _docs(spark: SparkSession, export_dir: str, name: str) -> DataFrame:
    return read_export(spark, export_dir, name)


def _one_count(df: DataFrame, condition=None) -> DataFrame:
    """One row ``n``: rows meeting ``condition`` (all rows when None); 0 when empty."""
    n = F.count(F.lit(1)) if condition is None else F.count_if(condition)
    return df.agg(n.cast("bigint").alias("n"))


# --------------------------------------------------------------------------
# Receipt field contradictions
# --------------------------------------------------------------------------

def bonus_mismatch(spark: SparkSession, export_dir: str) -> DataFrame:
    """Receipts where exactly one of bonus points and bonus reason is NULL."""
    r = _docs(spark, export_dir, "receipt_docs")
    return _one_count(r, F.col("bonusPointsEarned").isNull()
                      != F.col("bonusPointsEarnedReason").isNull())


def points_without_award_date(spark: SparkSession, export_dir: str) -> DataFrame:
    """Receipts with parsed points (zero included) but no points award time."""
    r = _docs(spark, export_dir, "receipt_docs")
    return _one_count(r, parse_decimal_text("pointsEarned").isNotNull()
                      & F.col("pointsAwardedDate").isNull())


def item_count_mismatch(spark: SparkSession, export_dir: str) -> DataFrame:
    """Receipts whose stated item count differs from the summed item quantities.

    Quantities are summed inside each receipt's own row with ``aggregate``
    over the parsed list, so no item rows are generated or shuffled.
    """
    r = _docs(spark, export_dir, "receipt_docs").where(F.col("purchasedItemCount").isNotNull())
    zero = F.lit(0).cast("bigint")
    shaped = r.select(
        F.col("_id").alias("receipt_id"),
        F.col("rewardsReceiptStatus").alias("rewards_receipt_status"),
        F.col("purchasedItemCount").alias("purchased_item_count"),
        model.parse_items_of(r, ["quantityPurchased"]).alias("_items"))
    summed = shaped.where(F.size("_items") > 0).select(
        "receipt_id", "rewards_receipt_status", "purchased_item_count",
        F.aggregate("_items", zero, lambda acc, it: acc + F.coalesce(
            it.getField("quantityPurchased"), zero)).alias("quantity_sum"),
        F.size("_items").cast("bigint").alias("item_rows"))
    return (summed.where(F.col("purchased_item_count") != F.col("quantity_sum"))
            .withColumn("difference", F.col("purchased_item_count") - F.col("quantity_sum")))


def _total_vs_items(r: DataFrame, receipt_field: str, item_field: str,
                    names: tuple[str, str, str, str]) -> DataFrame:
    """Receipts whose parsed ``receipt_field`` differs from the summed item field.

    ``names`` are the output names of the receipt total, the item sum, and
    the counts of items with and without a parsed value.  Only receipts with
    a parsed total and at least one item with a parsed value are compared;
    the sum is taken inside each receipt's row, so no item rows are
    generated or shuffled.
    """
    total, summed_name, with_value, without_value = names
    zero = F.lit(0).cast(MONEY_SUM)
    shaped = r.where(F.col(receipt_field).isNotNull()).select(
        F.col("_id").alias("receipt_id"),
        F.col("rewardsReceiptStatus").alias("rewards_receipt_status"),
        parse_decimal_text(receipt_field).alias(total),
        F.transform(model.parse_items_of(r, [item_field]),
                    lambda it: parse_decimal_text(it.getField(item_field))).alias("_values"))
    valued = shaped.where(F.col(total).isNotNull()).select(
        "receipt_id", "rewards_receipt_status", total,
        F.filter("_values", lambda v: v.isNotNull()).alias("_values"),
        F.size("_values").alias("_rows"))
    summed = valued.where(F.size("_values") > 0).select(
        "receipt_id", "rewards_receipt_status", total,
        F.aggregate("_values", zero, lambda acc, v: acc + v).cast(MONEY_SUM).alias(summed_name),
        F.size("_values").cast("bigint").alias(with_value),
        (F.col("_rows") - F.size("_values")).cast("bigint").alias(without_value))
    return (summed.where(F.col(total) != F.col(summed_name))
            .withColumn("difference", (F.col(total) - F.col(summed_name)).cast(MONEY_SUM)))


def spend_mismatch(spark: SparkSession, export_dir: str) -> DataFrame:
    """Receipts whose stated total spend differs from the summed item final prices.

    Items without a parsed price are left out of the sum and counted apart.
    """
    return _total_vs_items(_docs(spark, export_dir, "receipt_docs"), "totalSpent", "finalPrice",
                           ("total_spent", "item_spend", "priced_items", "unpriced_items"))


def points_mismatch(spark: SparkSession, export_dir: str) -> DataFrame:
    """Receipts whose points earned differ from the summed item points earned.

    Items without parsed points are left out of the sum and counted apart.
    """
    return _total_vs_items(_docs(spark, export_dir, "receipt_docs"), "pointsEarned",
                           "pointsEarned",
                           ("points_earned", "item_points", "pointed_items", "unpointed_items"))


# Purchases scanned more than this many days later count as late receipts.
LATE_RECEIPT_DAYS = 30

_DAY_MS = 86_400_000


def late_receipts(spark: SparkSession, export_dir: str,
                  days: int = LATE_RECEIPT_DAYS) -> DataFrame:
    """Receipts scanned more than ``days`` whole days after their purchase.

    Late scans distort month-by-month reporting, which is by scan time.
    The test is on the raw epoch milliseconds, so it is exact and the
    ``purchaseDate IS NOT NULL`` filter reaches the Parquet scan.
    """
    r = _docs(spark, export_dir, "receipt_docs").where(F.col("purchaseDate").isNotNull())
    lag = F.col("dateScanned") - F.col("purchaseDate")
    return r.where(lag > F.lit(days * _DAY_MS)).select(
        F.col("_id").alias("receipt_id"),
        F.col("userId").alias("user_id"),
        F.col("rewardsReceiptStatus").alias("rewards_receipt_status"),
        epoch_ms_to_ntz("purchaseDate").alias("purchased_datetime"),
        epoch_ms_to_ntz("dateScanned").alias("scanned_datetime"),
        F.floor(lag / F.lit(_DAY_MS)).cast("bigint").alias("days_late"))


# --------------------------------------------------------------------------
# Users
# --------------------------------------------------------------------------

def orphan_receipts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Receipts whose userId matches no user id (NULL userId included).

    Receipts are counted per user first, so a very active user is one row.
    """
    per_user = _docs(spark, export_dir, "receipt_docs").groupBy("userId").agg(F.count(F.lit(1)).alias("receipts"))
    users = _docs(spark, export_dir, "user_docs").select("_id").distinct()
    return orphans(per_user, users, "userId", "_id").agg(F.coalesce(F.sum("receipts"), F.lit(0)).cast("bigint").alias("n"))


def orphan_users(spark: SparkSession, export_dir: str) -> DataFrame:
    """User ids named by receipts but missing from the user export."""
    receipts = _docs(spark, export_dir, "receipt_docs").where(F.col("userId").isNotNull())
    per_user = (receipts.groupBy(F.col("userId").alias("user_id"))
                .agg(F.count(F.lit(1)).alias("receipts"),
                     epoch_ms_to_ntz(F.min("dateScanned")).alias("first_scan"),
                     epoch_ms_to_ntz(F.max("dateScanned")).alias("last_scan")))
    users = _docs(spark, export_dir, "user_docs").select("_id").distinct()
    return orphans(per_user, users, "user_id", "_id")


def duplicate_users(spark: SparkSession, export_dir: str) -> DataFrame:
    """User ids found in two or more user rows, with their number of rows."""
    users = _docs(spark, export_dir, "user_docs")
    return (users.groupBy(F.col("_id").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def missing_signup_source(spark: SparkSession, export_dir: str) -> DataFrame:
    """Consumer user rows (copies counted) with no sign-up source."""
    users = _docs(spark, export_dir, "user_docs")
    return _one_count(users, (F.col("role") == "consumer") & F.col("signUpSource").isNull())


# --------------------------------------------------------------------------
# Brand categories and flags
# --------------------------------------------------------------------------

def category_domains(spark: SparkSession, export_dir: str) -> DataFrame:
    """Distinct category codes and category labels, NULL listed once each."""
    brands = _docs(spark, export_dir, "brand_docs")
    pairs = F.explode(F.array(
        F.struct(F.lit("category_code").alias("column_name"),
                 F.col("categoryCode").alias("value")),
        F.struct(F.lit("category").alias("column_name"), F.col("category").alias("value")),
    ))
    return brands.select(pairs.alias("p")).select("p.*").distinct()


def label_consistency(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per category label: brands, brands missing a code, distinct codes."""
    brands = _docs(spark, export_dir, "brand_docs")
    return brands.groupBy("category").agg(
        F.count(F.lit(1)).alias("brands"),
        F.count_if(F.col("categoryCode").isNull()).alias("missing_codes"),
        F.count_distinct("categoryCode").alias("distinct_codes"))


def default_flags(spark: SparkSession, export_dir: str) -> DataFrame:
    """Brands with a missing top-brand flag read as false (opt-in view)."""
    brands = _docs(spark, export_dir, "brand_docs")
    return brands.select(F.col("_id").alias("brand_id"),
                         F.coalesce("topBrand", F.lit(False)).alias("top_brand"))


def fill_flags(df: DataFrame, columns: list[str]) -> DataFrame:
    """Read NULL in the given boolean columns as false (e.g. the item ``deleted`` flag)."""
    return df.fillna(False, subset=columns)


def default_item_flags(spark: SparkSession, export_dir: str) -> DataFrame:
    """Item rows (receipt id, position) with a missing deleted flag read as false."""
    items = explode_items(_docs(spark, export_dir, "receipt_docs"), ["deleted"],
                          keep=[F.col("_id").alias("receipt_id")])
    return fill_flags(items.select("receipt_id", "item_position",
                                   F.col("item.deleted").alias("deleted")), ["deleted"])


# --------------------------------------------------------------------------
# Items against brands
# --------------------------------------------------------------------------

def _items(spark: SparkSession, export_dir: str, fields: list[str]) -> DataFrame:
    receipts = _docs(spark, export_dir, "receipt_docs")
    return explode_items(receipts, fields, keep=[F.col("_id").alias("receipt_id")])


def _brand_keys(spark: SparkSession, export_dir: str, column: str) -> DataFrame:
    """(_k, _nb): brand rows per non-NULL value of ``column``."""
    brands = _docs(spark, export_dir, "brand_docs")
    return key_counts(brands, column, "_nb")


def brand_code_pair_count(spark: SparkSession, export_dir: str) -> DataFrame:
    """Item-brand pairs sharing a brand code (pairs, not items)."""
    items = _items(spark, export_dir, ["brandCode"])
    brands = _docs(spark, export_dir, "brand_docs")
    return pair_count(items, F.col("item.brandCode"), brands, "brandCode")


def brand_code_coverage(spark: SparkSession, export_dir: str) -> DataFrame:
    """Distinct non-NULL item brand codes, and how many no brand carries."""
    codes = (receipt_codes(_docs(spark, export_dir, "receipt_docs"), keep=[],
                           include_null=False).distinct())
    known = _brand_keys(spark, export_dir, "brandCode")
    joined = codes.join(known, codes["brand_code"] == known["_k"], "left")
    return joined.agg(F.count(F.lit(1)).alias("total_codes"),
                      F.count_if(F.col("_k").isNull()).alias("missing_codes"))


def barcode_pair_count(spark: SparkSession, export_dir: str) -> DataFrame:
    """Item-brand pairs where the brand barcode equals the item barcode or the
    user-flagged barcode; a pair matching on both counts once.

    Each item expands to its distinct non-NULL barcode values; per value the
    items are counted and multiplied by the brands carrying that barcode.
    """
    items = _items(spark, export_dir, ["barcode", "userFlaggedBarcode"])
    keys = F.array_compact(F.array_distinct(F.array(
        F.col("item.barcode"), F.col("item.userFlaggedBarcode"))))
    per_key = key_counts(items.select(F.explode(keys).alias("k")), "k", "_ni")
    brands = _brand_keys(spark, export_dir, "barcode")
    joined = per_key.join(brands, "_k")
    return joined.agg(F.coalesce(F.sum(F.col("_ni") * F.col("_nb")), F.lit(0))
                      .cast("bigint").alias("n"))


def barcode_brand_pairs(spark: SparkSession, export_dir: str) -> DataFrame:
    """Every pair of an item and a brand linked by the item's barcode or its user-flagged barcode.

    A pair that matches on both is one row, with both flags set.
    """
    checkpoint_dir(spark)
    items = (model.receipt_item_table(_docs(spark, export_dir, "receipt_docs"))
             .select("receipt_item_id", "receipt_id", "barcode", "user_flagged_barcode"))
    brands = _docs(spark, export_dir, "brand_docs").select(
        F.col("_id").alias("brand_id"), F.col("name").alias("brand_name"), F.col("barcode").alias("brand_barcode"))
    pairs = join_any_key(items, ["barcode", "user_flagged_barcode"], brands, "brand_barcode")
    return pairs.select("receipt_item_id", "brand_id", "receipt_id", "brand_name", *[
        F.coalesce(F.col(c) == F.col("brand_barcode"), F.lit(False)).alias(f"by_{c}")
        for c in ("barcode", "user_flagged_barcode")])


def missing_brand_codes(spark: SparkSession, export_dir: str) -> DataFrame:
    """Item brand codes no brand carries (exact text), with item and receipt counts."""
    per_code = code_usage(_docs(spark, export_dir, "receipt_docs")).groupBy("brand_code").agg(
        F.sum("items").alias("items"), F.sum("receipts").alias("receipts"))
    known = _brand_keys(spark, export_dir, "brandCode")
    return per_code.join(known, per_code["brand_code"] == known["_k"], "left_anti")


def case_variant_brand_codes(spark: SparkSession, export_dir: str) -> DataFrame:
    """Item codes that match no brand exactly but match once trimmed and upper-cased."""
    def norm(c):
        return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))

    items = _items(spark, export_dir, ["brandCode"])
    per_code = key_counts(items, F.col("item.brandCode"), "items") \
        .withColumnRenamed("_k", "brand_code")
    brands = _docs(spark, export_dir, "brand_docs").where(F.col("brandCode").isNotNull())
    exact = brands.select(F.col("brandCode").alias("_k")).distinct()
    by_norm = (
        brands.groupBy(norm(F.col("brandCode")).alias("normalized_code"))
        .agg(F.count(F.lit(1)).alias("matching_brands")))
    missing = per_code.join(exact, per_code["brand_code"] == exact["_k"], "left_anti")
    return (missing.withColumn("normalized_code", norm(F.col("brand_code")))
            .join(by_norm, "normalized_code")
            .select("brand_code", "normalized_code", "matching_brands", "items"))


def unidentified_items(spark: SparkSession, export_dir: str) -> DataFrame:
    """Items with a NULL barcode or the item-not-found barcode, with model ids.

    Ids are the same as the item table's: receipt-level offsets plus the
    item position.  The flagged items are filtered before they meet the
    offsets, so only they are shuffled.
    """
    receipts = _docs(spark, export_dir, "receipt_docs")
    offsets = model.item_id_offsets(receipts)
    fields = ["barcode", "description", "brandCode", "finalPrice"]
    keyed = receipts.select("_id", "rewardsReceiptItemList",
                            F.xxhash64("rewardsReceiptItemList").alias("_doc_key"))
    items = explode_items(keyed, fields, keep=[F.col("_id").alias("receipt_id"), "_doc_key"])
    flagged = items.where(F.col("item.barcode").isNull()
                          | (F.col("item.barcode") == ITEM_NOT_FOUND_BARCODE))
    joined = flagged.join(offsets, ["receipt_id", "_doc_key"])
    return joined.select(
        (F.col("_offset") + F.col("item_position")).alias("receipt_item_id"), "receipt_id",
        F.col("item.barcode").alias("barcode"), F.col("item.description").alias("description"),
        F.col("item.brandCode").alias("brand_code"),
        parse_decimal_text(F.col("item.finalPrice")).alias("final_price"))


# Candidate keys for linking items to brands: (name, item field, brand field).
JOIN_KEY_CANDIDATES = (("brand_code", "brandCode", "brandCode"),
                       ("barcode", "barcode", "barcode"),
                       ("user_flagged_barcode", "userFlaggedBarcode", "barcode"))


def compare_join_keys(spark: SparkSession, export_dir: str) -> DataFrame:
    """Candidate item-to-brand keys by matched items, pairs and match percent.

    Item lists are parsed once: every item emits one tagged row per
    candidate key plus one row that counts it, and a partially aggregated
    ``groupBy(candidate, key)`` reduces them to one row per distinct key.
    Those rows meet the brands' per-key counts, and one aggregate yields every candidate's matched items and
    item-brand pairs without building any pair.
    """
    receipts = _docs(spark, export_dir, "receipt_docs")
    items = model.parse_items_of(receipts, sorted({c[1] for c in JOIN_KEY_CANDIDATES}))
    per_item = F.transform(items, lambda it: F.array(
        _tagged("_all", F.lit(None), F.lit(1)),
        *[_tagged(name, it.getField(field), F.lit(1)) for name, field, _ in JOIN_KEY_CANDIDATES]))
    keys = (receipts.select(F.explode(F.flatten(per_item)).alias("t")).select("t.*")
            .groupBy("kind", "key").agg(F.sum("n").alias("n")))
    brands = _docs(spark, export_dir, "brand_docs")
    brand_keys = None
    for name, _, brand_field in JOIN_KEY_CANDIDATES:
        one = key_counts(brands, brand_field, "_nb").select(
            F.lit(name).alias("_kind"), "_k", "_nb")
        brand_keys = one if brand_keys is None else brand_keys.unionByName(one)
    linked = keys.join(brand_keys, (F.col("kind") == F.col("_kind"))
                       & (F.col("key") == F.col("_k")), "left")
    kind, matched = F.col("kind"), F.col("_nb").isNotNull()
    sums = [F.coalesce(F.sum(F.when(kind == "_all", F.col("n"))), F.lit(0)).alias("_all")]
    for name, _, _ in JOIN_KEY_CANDIDATES:
        sums.append(F.coalesce(F.sum(F.when((kind == name) & matched, F.col("n"))), F.lit(0))
                    .cast("bigint").alias(f"{name}_items"))
        sums.append(F.coalesce(F.sum(F.when(kind == name, F.col("n") * F.col("_nb"))), F.lit(0))
                    .cast("bigint").alias(f"{name}_pairs"))
    wide = linked.agg(*sums)
    rows = wide.select("_all", F.explode(F.array(*[
        F.struct(F.lit(name).alias("candidate"), F.col(f"{name}_items").alias("matched_items"),
                 F.col(f"{name}_pairs").alias("pairs"))
        for name, _, _ in JOIN_KEY_CANDIDATES])).alias("c"))
    return rows.select(
        "c.candidate", "c.matched_items", "c.pairs",
        F.try_divide(F.col("c.matched_items") * F.lit(100.0), F.col("_all"))
        .alias("matched_percent"))


def category_receipt_counts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per brand category: receipts, item-brand links and linked brands (by code).

    Links and brands come from item counts per code.  Only the receipt count
    needs receipts, each with the few categories that its own codes name.
    """
    receipts = _docs(spark, export_dir, "receipt_docs")
    carriers = (_docs(spark, export_dir, "brand_docs").where(F.col("brandCode").isNotNull())
                .groupBy(F.col("brandCode").alias("brand_code"), "category")
                .agg(F.count(F.lit(1)).alias("brands")))
    per_code = code_usage(receipts).groupBy("brand_code").agg(F.sum("items").alias("items"))
    none = F.lit(0).cast("bigint")
    linked = per_code.join(carriers, "brand_code").select(
        "category", none.alias("receipts"), (F.col("items") * F.col("brands")).alias("links"), "brands")
    seen = (receipt_codes(receipts, include_null=False).join(carriers.drop("brands"), "brand_code")
            .select("_id", "category").distinct()
            .groupBy("category").agg(F.count(F.lit(1)).alias("receipts"))
            .select("category", "receipts", none.alias("links"), none.alias("brands")))
    return linked.unionByName(seen).groupBy("category").agg(
        *[F.sum(c).alias(c) for c in ("receipts", "links", "brands")])


# --------------------------------------------------------------------------
# Keys, null profile, field activity, report
# --------------------------------------------------------------------------

def audit_keys(spark: SparkSession, export_dir: str) -> DataFrame:
    """Violations of the model's declared keys and relationships.

    Each export is scanned once and reduced to row counts per key; the
    receipt side's keys then meet those of brands and users by kind.
    """
    receipts = _docs(spark, export_dir, "receipt_docs")
    brands = _docs(spark, export_dir, "brand_docs")

    def per_id(name):
        return _docs(spark, export_dir, name).groupBy(F.col("_id").alias("key")).agg(F.count(F.lit(1)).alias("n"))

    def id_checks(name):
        key, n = F.col("key"), F.col("n")
        return [F.coalesce(F.sum(F.when(key.isNull(), n)), F.lit(0)).alias(f"{name}_id_null"),
                F.count_if(key.isNotNull() & (n > 1)).alias(f"{name}_id_duplicate")]

    parsed = receipts.select("_id", "userId", model.parse_items_of(receipts, ["brandCode", "barcode"]).alias("_items"))
    per_item = F.flatten(F.transform("_items", lambda it: F.array(
        _tagged("code", it.getField("brandCode"), F.lit(1)), _tagged("barcode", it.getField("barcode"), F.lit(1)))))
    tagged = F.concat(
        F.array(_tagged("receipt", F.col("_id"), F.lit(1)), _tagged("user", F.col("userId"), F.lit(1)),
                _tagged("itemless", F.lit(None), (F.coalesce(F.size("_items"), F.lit(0)) <= 0).cast("int"))),
        F.coalesce(per_item, F.array().cast(_TAGGED_ARRAY)))
    keys = (parsed.select(F.explode(tagged).alias("t")).select("t.*")
            .groupBy("kind", "key").agg(F.sum("n").alias("n")))
    users = per_id("user_docs")
    known = (key_counts(brands, "brandCode").select(F.lit("code").alias("kind"), F.col("_k").alias("key"), "_n")
             .unionByName(key_counts(brands, "barcode").select(F.lit("barcode").alias("kind"), F.col("_k").alias("key"), "_n"))
             .unionByName(users.select(F.lit("user").alias("kind"), "key", F.col("n").alias("_n"))))
    kind, key, n, matches = F.col("kind"), F.col("key"), F.col("n"), F.col("_n")

    def violating(condition):
        return F.coalesce(F.sum(F.when(condition, n)), F.lit(0))

    receipt_side = keys.join(known, ["kind", "key"], "left").agg(
        violating((kind == "receipt") & key.isNull()).alias("receipt_id_null"),
        F.count_if((kind == "receipt") & key.isNotNull() & (n > 1)).alias("receipt_id_duplicate"),
        violating((kind == "user") & matches.isNull()).alias("receipt_user_orphan"),
        violating((kind == "code") & key.isNotNull() & matches.isNull()).alias("item_brand_code_orphan"),
        violating((kind == "code") & (matches >= 2)).alias("item_brand_code_ambiguous"),
        violating((kind == "barcode") & (matches >= 2)).alias("item_barcode_ambiguous"),
        violating(kind == "itemless").alias("receipt_without_items"))
    brand_ids = per_id("brand_docs")
    found = (_long(brand_ids.agg(*id_checks("brand")))
             .unionByName(_long(users.agg(*id_checks("user"))))
             .unionByName(_long(receipt_side)))
    return found.select(F.col("check_name").alias("constraint_name"), F.col("value").alias("violations"))


def null_profile_model(spark: SparkSession, export_dir: str) -> DataFrame:
    """Percent NULL of every column of the four model tables (65 rows)."""
    brands = model.brand_table(_docs(spark, export_dir, "brand_docs"))
    users = model.user_table(_docs(spark, export_dir, "user_docs"))
    receipt_docs = _docs(spark, export_dir, "receipt_docs")
    receipts = model.receipt_table(receipt_docs)
    # The generated item id is never NULL, so the profile needs no numbering.
    items = model.receipt_items_unnumbered(receipt_docs).select(
        F.lit(0).cast("bigint").alias("receipt_item_id"), "receipt_id",
        *[m for _, m, _ in ITEM_FIELDS])
    return (null_profile(brands, "brand")
            .unionByName(null_profile(users, "user"))
            .unionByName(null_profile(receipts, "receipt"))
            .unionByName(null_profile(items, "receiptitem")))


def field_activity(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per raw item field: items carrying it, first and last scan time seen."""
    receipts = _docs(spark, export_dir, "receipt_docs")
    items = explode_items(receipts, None, keep=["dateScanned"])
    aggs = []
    for raw, _, _ in ITEM_FIELDS:
        present = F.col("item").getField(raw).isNotNull()
        aggs += [F.count_if(present).alias(f"n_{raw}"),
                 F.min(F.when(present, F.col("dateScanned"))).alias(f"lo_{raw}"),
                 F.max(F.when(present, F.col("dateScanned"))).alias(f"hi_{raw}")]
    wide = items.agg(*aggs)
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(raw).alias("field"), F.col(f"n_{raw}").alias("populated"),
                 epoch_ms_to_ntz(F.col(f"lo_{raw}")).alias("first_seen"),
                 epoch_ms_to_ntz(F.col(f"hi_{raw}")).alias("last_seen"))
        for raw, _, _ in ITEM_FIELDS])).alias("r"))
    return long.select("r.*")


QUALITY_CHECKS = ("bonus_mismatch", "points_without_award_date", "orphan_receipts",
                  "missing_signup_source", "unidentified_items", "brand_code_pairs",
                  "brand_codes_total", "brand_codes_missing", "barcode_pairs",
                  "duplicate_user_ids")


_TAGGED_ARRAY = "array<struct<kind:string,key:string,n:bigint>>"


def _tagged(kind: str, key, n) -> Column:
    return F.struct(F.lit(kind).alias("kind"), key.cast("string").alias("key"),
                    n.cast("bigint").alias("n"))


def receipt_key_counts(receipts: DataFrame) -> DataFrame:
    """(kind, key, n): every receipt-side count the findings need, from one scan.

    Each receipt row emits tagged rows: its two field contradictions and its
    unidentified items (key NULL), its user id, each item's brand code, and
    each item's distinct barcode values.  One partially aggregated
    ``groupBy(kind, key)`` reduces them to one row per distinct key, so the
    item list is parsed once and the shuffle is bounded by distinct codes,
    barcodes and user ids rather than by items.
    """
    items = model.parse_items_of(receipts, ["brandCode", "barcode", "userFlaggedBarcode"])
    unidentified = F.filter(items, lambda it: it.getField("barcode").isNull()
                            | (it.getField("barcode") == ITEM_NOT_FOUND_BARCODE))
    per_receipt = F.array(
        _tagged("bonus_mismatch", F.lit(None),
                (F.col("bonusPointsEarned").isNull()
                 != F.col("bonusPointsEarnedReason").isNull()).cast("int")),
        _tagged("points_without_award_date", F.lit(None),
                (parse_decimal_text("pointsEarned").isNotNull()
                 & F.col("pointsAwardedDate").isNull()).cast("int")),
        _tagged("unidentified_items", F.lit(None),
                F.when(items.isNull(), F.lit(0)).otherwise(F.size(unidentified))),
        _tagged("user", F.col("userId"), F.lit(1)))
    per_item = F.flatten(F.transform(items, lambda it: F.concat(
        F.array(_tagged("code", it.getField("brandCode"), F.lit(1))),
        F.transform(F.array_compact(F.array_distinct(F.array(
            it.getField("barcode"), it.getField("userFlaggedBarcode")))),
            lambda k: _tagged("barcode", k, F.lit(1))))))
    rows = F.concat(per_receipt, F.coalesce(per_item, F.array().cast(_TAGGED_ARRAY)))
    return (receipts.select(F.explode(rows).alias("t")).select("t.*")
            .groupBy("kind", "key").agg(F.sum("n").alias("n")))


def quality_findings(spark: SparkSession, export_dir: str) -> DataFrame:
    """All named quality counts as (check_name, value).

    Receipts are scanned and their items parsed once (``receipt_key_counts``).
    The reduced key rows are left-joined, by kind, to brand codes, brand
    barcodes and user ids, and a single aggregate computes every receipt
    finding; users are grouped once for the user findings.  Each one-row
    result becomes one row per finding.
    """
    keys = receipt_key_counts(_docs(spark, export_dir, "receipt_docs"))
    users = _docs(spark, export_dir, "user_docs").groupBy(F.col("_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_if((F.col("role") == "consumer") & F.col("signUpSource").isNull())
        .alias("missing_source"))
    codes = _brand_keys(spark, export_dir, "brandCode").select(
        F.col("_k").alias("_code"), F.col("_nb").alias("_code_brands"))
    barcodes = _brand_keys(spark, export_dir, "barcode").select(
        F.col("_k").alias("_barcode"), F.col("_nb").alias("_barcode_brands"))
    known_users = users.select(F.col("user_id").alias("_user"))
    kind = F.col("kind")
    linked = (keys
              .join(codes, (kind == "code") & (F.col("key") == F.col("_code")), "left")
              .join(barcodes, (kind == "barcode") & (F.col("key") == F.col("_barcode")), "left")
              .join(known_users, (kind == "user") & (F.col("key") == F.col("_user")), "left"))

    def summed(value):
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")

    def total_of(name):
        return summed(F.when(kind == name, F.col("n")))

    is_code = (kind == "code") & F.col("key").isNotNull()
    receipt_side = linked.agg(
        total_of("bonus_mismatch").alias("bonus_mismatch"),
        total_of("points_without_award_date").alias("points_without_award_date"),
        summed(F.when((kind == "user") & F.col("_user").isNull(), F.col("n")))
        .alias("orphan_receipts"),
        total_of("unidentified_items").alias("unidentified_items"),
        summed(F.col("n") * F.col("_code_brands")).alias("brand_code_pairs"),
        F.count_if(is_code).cast("bigint").alias("brand_codes_total"),
        F.count_if(is_code & F.col("_code").isNull()).cast("bigint").alias("brand_codes_missing"),
        summed(F.col("n") * F.col("_barcode_brands")).alias("barcode_pairs"))
    user_side = users.agg(
        summed(F.col("missing_source")).alias("missing_signup_source"),
        F.count_if(F.col("copies") > 1).cast("bigint").alias("duplicate_user_ids"))
    return _long(receipt_side).unionByName(_long(user_side))


def _long(wide: DataFrame) -> DataFrame:
    """A one-row frame of named counts as (check_name, value) rows."""
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(name).alias("value"))
        for name in wide.columns])).alias("f")).select("f.*")


def quality_report(spark: SparkSession, export_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all quality checks and save one findings table, replacing the last run."""
    root = out_dir or default_output_root(spark, export_dir)
    save_table(quality_findings(spark, export_dir).coalesce(1), root, "quality_findings")
    return read_table(spark, root, "quality_findings")
