"""The four-table model: brand, user, receipt and receiptitem.

The model flattens the exports without filtering, de-duplicating, trimming
or filling anything: user copies stay, text keeps its case and spaces,
NULL stays NULL.  Times become zone-less UTC wall time, money and points
become exact two-place decimals (unparseable text becomes NULL and is
listed by ``invalid_money_text``), and item lines get dense ids ordered by
(receipt id, position in the list).

``*_table`` functions return lazy DataFrames; ``build_*`` jobs save them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rewardlens.functions.columns import epoch_ms_to_ntz, is_decimal_text, nested_oid, parse_decimal_text
from rewardlens.functions.items import ITEM_FIELDS, MONEY_ITEM_FIELDS, item_model_columns
from rewardlens.operators.dense_ids import with_running_offsets
from rewardlens.operators.items import ITEM_LIST, explode_items, items_column
from rewardlens.operators.profile import column_fill
from rewardlens.session import checkpoint_dir, scratch_folder
from rewardlens.sources.exports import default_output_root, read_export
from rewardlens.sources.json_exports import read_brand_json, read_receipt_json, read_user_json
from rewardlens.sources.sinks import read_table, save_table

BRAND_COLUMNS = ["brand_id", "barcode", "brand_code", "category", "category_code",
                 "cpg_id", "top_brand", "name"]
USER_COLUMNS = ["user_id", "state", "created_datetime", "last_login_datetime", "role",
                "active", "sign_up_source"]
RECEIPT_COLUMNS = ["receipt_id", "bonus_points_earned", "bonus_points_earned_reason",
                   "created_datetime", "scanned_datetime", "finished_datetime",
                   "modified_datetime", "points_awarded_datetime", "points_earned",
                   "purchased_datetime", "purchased_item_count", "rewards_receipt_status",
                   "total_spent", "user_id"]
RECEIPT_ITEM_COLUMNS = ["receipt_item_id", "receipt_id"] + [m for _, m, _ in ITEM_FIELDS]

MODEL_TABLES = ("brand", "user", "receipt", "receiptitem")

# Item lines whose documents one task takes in, on average, to number them.
ITEMS_PER_TASK = 250_000


def brand_table(brand_docs: DataFrame) -> DataFrame:
    """Brand documents as the typed brand table."""
    return brand_docs.select(
        F.col("_id").alias("brand_id"),
        F.col("barcode"),
        F.col("brandCode").alias("brand_code"),
        F.col("category"),
        F.col("categoryCode").alias("category_code"),
        nested_oid("cpg").alias("cpg_id"),
        F.col("topBrand").alias("top_brand"),
        F.col("name"),
    )


def user_columns(docs: DataFrame) -> list:
    """The typed user columns of user documents (export rows or salvaged lines)."""
    return [
        F.col("_id").alias("user_id"),
        F.col("state"),
        epoch_ms_to_ntz("createdDate").alias("created_datetime"),
        epoch_ms_to_ntz("lastLogin").alias("last_login_datetime"),
        F.col("role"),
        F.col("active"),
        F.col("signUpSource").alias("sign_up_source"),
    ]


def user_table(user_docs: DataFrame) -> DataFrame:
    """User documents as the typed user table; repeated copies stay."""
    return user_docs.select(*user_columns(user_docs))


def receipt_table(receipt_docs: DataFrame) -> DataFrame:
    """Receipt documents as the typed 14-column receipt table (no item list)."""
    return receipt_docs.select(
        F.col("_id").alias("receipt_id"),
        F.col("bonusPointsEarned").alias("bonus_points_earned"),
        F.col("bonusPointsEarnedReason").alias("bonus_points_earned_reason"),
        epoch_ms_to_ntz("createDate").alias("created_datetime"),
        epoch_ms_to_ntz("dateScanned").alias("scanned_datetime"),
        epoch_ms_to_ntz("finishedDate").alias("finished_datetime"),
        epoch_ms_to_ntz("modifyDate").alias("modified_datetime"),
        epoch_ms_to_ntz("pointsAwardedDate").alias("points_awarded_datetime"),
        parse_decimal_text("pointsEarned").alias("points_earned"),
        epoch_ms_to_ntz("purchaseDate").alias("purchased_datetime"),
        F.col("purchasedItemCount").alias("purchased_item_count"),
        F.col("rewardsReceiptStatus").alias("rewards_receipt_status"),
        parse_decimal_text("totalSpent").alias("total_spent"),
        F.col("userId").alias("user_id"),
    )


def parse_items_of(receipt_docs: DataFrame, fields=None):
    """The parsed item list column of receipt documents (text or nested array)."""
    return items_column(receipt_docs, fields)


def receipt_items_unnumbered(receipt_docs: DataFrame, fields=None) -> DataFrame:
    """Item rows with ``receipt_id``, ``item_position`` and typed item columns."""
    exploded = explode_items(receipt_docs, fields, keep=[F.col("_id").alias("receipt_id")])
    return exploded.select("receipt_id", "item_position",
                           *item_model_columns(F.col("item"), fields))


def _list_key(receipt_docs: DataFrame):
    """A cheap per-document key that separates documents sharing a receipt id."""
    return F.xxhash64(F.col(ITEM_LIST))


def _list_length(receipt_docs: DataFrame):
    if isinstance(receipt_docs.schema[ITEM_LIST].dataType, T.ArrayType):
        n = F.size(F.col(ITEM_LIST))
    else:
        n = F.json_array_length(F.col(ITEM_LIST))
    return F.greatest(F.coalesce(n, F.lit(0)), F.lit(0))


def _item_counts(receipt_docs: DataFrame) -> DataFrame:
    """(receipt_id, _doc_key, _n): the number of items of each receipt document that has any.

    These key rows are materialised once, so the list text is tokenised by
    one pass instead of by both the range sampling and the numbering pass.
    """
    keys = receipt_docs.select(F.col("_id").alias("receipt_id"),
                               _list_key(receipt_docs).alias("_doc_key"),
                               _list_length(receipt_docs).alias("_n"))
    return keys.where(F.col("_n") > 0).checkpoint(eager=True)


def _offsets(counts: DataFrame, num_ranges: int | None) -> DataFrame:
    return with_running_offsets(counts, ["receipt_id", "_doc_key"], "_n", "_offset", num_ranges).drop("_n")


def item_id_offsets(receipt_docs: DataFrame, num_ranges: int | None = None) -> DataFrame:
    """(receipt_id, _doc_key, _offset): items numbered before each receipt document.

    Documents are ordered by receipt id (then by the list's hash, which only
    matters if an id repeats); an item's id is its document's offset plus
    its 1-based position.  Only these small key rows are range-partitioned
    and checkpointed.
    """
    return _offsets(_item_counts(receipt_docs), num_ranges)


def receipt_item_table(receipt_docs: DataFrame, fields=None,
                       num_ranges: int | None = None) -> DataFrame:
    """Item rows with dense ids 1..N ordered by receipt id, then list position.

    The documents meet their offsets in as many tasks as the number of items
    asks for, so what one task reads doesn't grow with the export.
    """
    counts = _item_counts(receipt_docs)
    offsets = _offsets(counts, num_ranges)
    docs = receipt_docs.select("_id", ITEM_LIST, _list_key(receipt_docs).alias("_doc_key"))
    tasks = -(-(counts.agg(F.sum("_n")).first()[0] or 0) // ITEMS_PER_TASK)
    if tasks > int(receipt_docs.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        docs = docs.repartition(tasks, "_id", "_doc_key")
    keyed = docs.join(offsets, (docs["_id"] == offsets["receipt_id"])
                      & (docs["_doc_key"] == offsets["_doc_key"])).drop(offsets["_doc_key"])
    keyed = keyed.drop("receipt_id")
    exploded = explode_items(keyed, fields, keep=[F.col("_id").alias("receipt_id"), "_offset"])
    model = [m for raw, m, _ in ITEM_FIELDS if fields is None or raw in set(fields)]
    return exploded.select(
        (F.col("_offset") + F.col("item_position")).alias("receipt_item_id"), "receipt_id",
        *item_model_columns(F.col("item"), fields)).select("receipt_item_id", "receipt_id", *model)


def invalid_money_rows(receipt_docs: DataFrame) -> DataFrame:
    """Money and points text on receipts and items that is not a number.

    One row per offending value: receipt id, item position (NULL for a
    receipt field), raw field name and the text unchanged.
    """
    receipt_level = receipt_docs.select(
        F.col("_id").alias("receipt_id"),
        F.lit(None).cast("int").alias("item_position"),
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("field"), F.col(f).alias("text"))
            for f in ("pointsEarned", "totalSpent")
        ])).alias("v"))
    items = explode_items(receipt_docs, MONEY_ITEM_FIELDS, keep=[F.col("_id").alias("receipt_id")])
    item_level = items.select(
        "receipt_id", "item_position",
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("field"), F.col("item").getField(f).alias("text"))
            for f in MONEY_ITEM_FIELDS
        ])).alias("v"))
    both = receipt_level.unionByName(item_level)
    flat = both.select("receipt_id", "item_position",
                       F.col("v.field").alias("field"), F.col("v.text").alias("text"))
    return flat.where(F.col("text").isNotNull() & ~is_decimal_text("text"))


def _root(spark: SparkSession, export_dir: str, out_dir: str | None) -> str:
    return out_dir or default_output_root(spark, export_dir)


def build_brand(spark: SparkSession, export_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the brand table and return it as saved."""
    root = _root(spark, export_dir, out_dir)
    save_table(brand_table(read_export(spark, export_dir, "brand_docs")), root, "brand")
    return read_table(spark, root, "brand")


def build_user(spark: SparkSession, export_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the user table (copies kept) and return it as saved."""
    root = _root(spark, export_dir, out_dir)
    save_table(user_table(read_export(spark, export_dir, "user_docs")), root, "user")
    return read_table(spark, root, "user")


def build_receipt(spark: SparkSession, export_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the receipt table and the invalid money list; return the receipt table."""
    root = _root(spark, export_dir, out_dir)
    docs = read_export(spark, export_dir, "receipt_docs")
    save_table(receipt_table(docs), root, "receipt")
    save_table(invalid_money_rows(docs), root, "invalid_money_text")
    return read_table(spark, root, "receipt")


def build_receipt_item(spark: SparkSession, export_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Save the receipt item table with dense ids and return it as saved."""
    root = _root(spark, export_dir, out_dir)
    checkpoint_dir(spark)
    docs = read_export(spark, export_dir, "receipt_docs")
    save_table(receipt_item_table(docs), root, "receiptitem")
    return read_table(spark, root, "receiptitem")


def invalid_money_text(spark: SparkSession, export_dir: str) -> DataFrame:
    """Quarantine list of money and points text that does not parse."""
    return invalid_money_rows(read_export(spark, export_dir, "receipt_docs"))


def save_model(brands: DataFrame, users: DataFrame, receipts: DataFrame, root: str) -> None:
    """Build and save the four model tables and the invalid money list, each replaced whole.

    Item lists are parsed once, into a nested column on shared storage; every
    receipt table then reads only the parts that it needs.
    """
    spark = brands.sparkSession
    save_table(brand_table(brands), root, "brand")
    save_table(user_table(users), root, "user")
    with scratch_folder(spark, "parsed-receipts") as parsed:
        receipts.withColumn(ITEM_LIST, items_column(receipts)).write.parquet(parsed)
        receipts = spark.read.parquet(parsed)
        save_table(receipt_table(receipts), root, "receipt")
        save_table(invalid_money_rows(receipts), root, "invalid_money_text")
        save_table(receipt_item_table(receipts), root, "receiptitem")


def register_model(spark: SparkSession, root: str) -> None:
    """Make the saved model tables available to ``spark.sql`` under their names."""
    for name in MODEL_TABLES:
        read_table(spark, root, name).createOrReplaceTempView(name)


def load_model(spark: SparkSession, export_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and save the model from the Parquet exports; return each table's saved row count.

    A rerun produces identical tables and item ids.
    """
    root = _root(spark, export_dir, out_dir)
    save_model(*[read_export(spark, export_dir, name) for name in ("brand_docs", "user_docs", "receipt_docs")], root)
    counts = None
    for name in MODEL_TABLES:
        one = read_table(spark, root, name).agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(name).alias("table_name"), "rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def load_json_exports(spark: SparkSession, brands: str, users: str, receipts: str, out_dir: str) -> DataFrame:
    """Build the model from raw JSON exports, one document per line, plain or gzipped.

    Takes the paths of the three collections, saves the tables under
    ``out_dir``, registers them for ``spark.sql`` and returns the number of rows
    and of filled values for each of their columns.
    """
    save_model(read_brand_json(spark, brands), read_user_json(spark, users), read_receipt_json(spark, receipts),
               out_dir)
    register_model(spark, out_dir)
    fills = [column_fill(read_table(spark, out_dir, name), name) for name in MODEL_TABLES]
    return reduce(DataFrame.unionByName, fills)
