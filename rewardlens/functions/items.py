"""Receipt item lines: the sparse item fields and how to read them.

Receipts carry their item lines as a JSON array of objects (text in the
Parquet exports, a nested array in raw JSON files).  Each object has any
subset of 34 camelCase fields.  ``parse_items`` reads only the fields a job
needs, which keeps the JSON parser from materialising the other 30-odd
fields of every item.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rewardlens.functions.columns import MONEY, parse_decimal_text

_TEXT, _MONEY, _LONG, _FLAG = "text", "money", "long", "flag"

# The item fields in model column order: raw camelCase name, model column
# name, and kind (text copied as is, money/points decimal text, long
# quantity, boolean flag).
ITEM_FIELDS: list[tuple[str, str, str]] = [
    ("barcode", "barcode", _TEXT),
    ("description", "description", _TEXT),
    ("finalPrice", "final_price", _MONEY),
    ("itemPrice", "item_price", _MONEY),
    ("targetPrice", "target_price", _MONEY),
    ("discountedItemPrice", "discounted_item_price", _MONEY),
    ("priceAfterCoupon", "price_after_coupon", _MONEY),
    ("originalFinalPrice", "original_final_price", _MONEY),
    ("needsReview", "needs_review", _FLAG),
    ("needsReviewReason", "needs_review_reason", _TEXT),
    ("partnerItemId", "partner_item_id", _TEXT),
    ("preventTargetGapPoints", "prevent_target_gap_points", _FLAG),
    ("quantityPurchased", "quantity_purchased", _LONG),
    ("userFlaggedBarcode", "user_flagged_barcode", _TEXT),
    ("userFlaggedNewItem", "user_flagged_new_item", _FLAG),
    ("userFlaggedPrice", "user_flagged_price", _MONEY),
    ("userFlaggedQuantity", "user_flagged_quantity", _LONG),
    ("userFlaggedDescription", "user_flagged_description", _TEXT),
    ("pointsEarned", "points_earned", _MONEY),
    ("pointsNotAwardedReason", "points_not_awarded_reason", _TEXT),
    ("pointsPayerId", "points_payer_id", _TEXT),
    ("rewardsGroup", "rewards_group", _TEXT),
    ("rewardsProductPartnerId", "rewards_product_partner_id", _TEXT),
    ("originalMetaBriteBarcode", "original_metabrite_barcode", _TEXT),
    ("originalMetaBriteDescription", "original_metabrite_description", _TEXT),
    ("originalMetaBriteQuantityPurchased", "original_metabrite_quantity_purchased", _LONG),
    ("originalMetaBriteItemPrice", "original_metabrite_item_price", _MONEY),
    ("metabriteCampaignId", "metabrite_campaign_id", _TEXT),
    ("brandCode", "brand_code", _TEXT),
    ("competitorRewardsGroup", "competitor_rewards_group", _TEXT),
    ("originalReceiptItemText", "original_receipt_item_text", _TEXT),
    ("itemNumber", "item_number", _TEXT),
    ("competitiveProduct", "competitive_product", _FLAG),
    ("deleted", "deleted", _FLAG),
]

_RAW_TYPE = {_TEXT: T.StringType(), _MONEY: T.StringType(),
             _LONG: T.LongType(), _FLAG: T.BooleanType()}
_BY_RAW = {raw: (model, kind) for raw, model, kind in ITEM_FIELDS}

MONEY_ITEM_FIELDS = [raw for raw, _, kind in ITEM_FIELDS if kind == _MONEY]


def snake_case(raw_field: str) -> str:
    """Model column name of a raw item field."""
    return _BY_RAW[raw_field][0]


def item_schema(fields: Iterable[str] | None = None) -> T.StructType:
    """Struct type of one raw item, restricted to ``fields`` when given."""
    wanted = [raw for raw, _, _ in ITEM_FIELDS] if fields is None else list(fields)
    return T.StructType([T.StructField(raw, _RAW_TYPE[_BY_RAW[raw][1]]) for raw in wanted])


def parse_items(items: Column | str, fields: Iterable[str] | None = None,
                source_type: T.DataType | None = None) -> Column:
    """The item list as ``array<struct>`` holding the requested raw fields.

    JSON text is parsed with ``from_json`` and a schema of only those
    fields.  A list that is already an array (raw JSON read with a schema)
    is passed through.  Unparseable text gives NULL, like a missing list.
    """
    c = F.col(items) if isinstance(items, str) else items
    if source_type is not None and isinstance(source_type, T.ArrayType):
        return c
    return F.from_json(c, T.ArrayType(item_schema(fields)))


def item_model_columns(item: Column, fields: Iterable[str] | None = None) -> list[Column]:
    """Typed model columns of one parsed item, in model order."""
    wanted = None if fields is None else set(fields)
    out = []
    for raw, model, kind in ITEM_FIELDS:
        if wanted is not None and raw not in wanted:
            continue
        value = item.getField(raw)
        if kind == _MONEY:
            value = parse_decimal_text(value, MONEY)
        out.append(value.alias(model))
    return out
