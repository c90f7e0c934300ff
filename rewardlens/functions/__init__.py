"""Column expressions shared by all jobs (all built-in, codegen-friendly)."""

from rewardlens.functions.columns import (
    DECIMAL_TEXT_PATTERN,
    MONEY,
    NTZ_EPOCH,
    epoch_ms_to_ntz,
    is_decimal_text,
    month_start,
    ntz_to_epoch_ms,
    nested_oid,
    parse_decimal_text,
)
from rewardlens.functions.items import (
    ITEM_FIELDS,
    item_model_columns,
    item_schema,
    parse_items,
    snake_case,
)

__all__ = [
    "DECIMAL_TEXT_PATTERN", "MONEY", "NTZ_EPOCH", "epoch_ms_to_ntz",
    "is_decimal_text", "month_start", "ntz_to_epoch_ms", "nested_oid",
    "parse_decimal_text", "ITEM_FIELDS", "item_model_columns", "item_schema",
    "parse_items", "snake_case",
]
