"""Item-line operators over receipt documents.

Items live inside their receipt row, so every per-item or per-receipt
question is answered by generating rows from the list (``posexplode``) in
the same task that read the receipt: no join back to the receipt and no
shuffle until the final aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardlens.functions.items import parse_items

ITEM_LIST = "rewardsReceiptItemList"


def items_column(receipts: DataFrame, fields: Iterable[str] | None = None) -> Column:
    """The parsed item list of ``receipts`` with the requested raw fields."""
    return parse_items(ITEM_LIST, fields, receipts.schema[ITEM_LIST].dataType)


def explode_items(receipts: DataFrame, fields: Iterable[str] | None,
                  keep: Iterable[Column | str] = ("_id",)) -> DataFrame:
    """One row per item element: the ``keep`` columns, ``item_position`` and ``item``.

    ``item_position`` is 1-based.  NULL and empty lists give no rows; a NULL
    element gives one row whose item is NULL.
    """
    exploded = receipts.select(
        *keep, F.posexplode(items_column(receipts, fields)).alias("_pos", "item"))
    return (exploded.withColumn("item_position", (F.col("_pos") + 1).cast("int"))
            .drop("_pos"))


def receipt_codes(receipts: DataFrame, keep: Iterable[Column | str] = ("_id",),
                  include_null: bool = True) -> DataFrame:
    """One row per receipt and distinct item ``brandCode`` on it (``brand_code``).

    The per-receipt de-duplication happens inside the row (``array_distinct``),
    so a later count of receipts per code is a plain, partially aggregated
    count instead of a two-level distinct count keyed by receipt.
    """
    items = items_column(receipts, ["brandCode"])
    codes = F.array_distinct(F.transform(items, lambda it: it.getField("brandCode")))
    if not include_null:
        codes = F.array_compact(codes)
    return receipts.select(*keep, F.explode(codes).alias("brand_code"))


def code_usage(receipts: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """What each receipt adds to its items' brand codes, ready to be summed per code.

    Every item with a code gives a row with ``items`` 1 and its price text, and
    every distinct code of a receipt one more with ``receipts`` 1.  Items and
    receipts per code are then plain sums over one scan, with no distinct count.
    """
    keep = list(keep)
    parsed = receipts.select(*keep, items_column(receipts, ["brandCode", "finalPrice"]).alias("_items"))

    def usage(code, price, items, of_receipt):
        return F.struct(code.alias("brand_code"), price.cast("string").alias("price_text"),
                        F.lit(items).cast("bigint").alias("items"),
                        F.lit(of_receipt).cast("bigint").alias("receipts"))

    lines = F.transform("_items", lambda it: usage(it.getField("brandCode"), it.getField("finalPrice"), 1, 0))
    codes = F.array_distinct(F.transform("_items", lambda it: it.getField("brandCode")))
    rows = F.concat(lines, F.transform(codes, lambda c: usage(c, F.lit(None), 0, 1)))
    return (parsed.select(*keep, F.explode(rows).alias("_use")).select(*keep, "_use.*")
            .where(F.col("brand_code").isNotNull()))
