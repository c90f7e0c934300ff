"""Readers for the raw exports and writers for the model tables."""

from rewardlens.sources.exports import (
    EXPORT_TABLES,
    default_output_root,
    read_export,
    register_views,
)
from rewardlens.sources.json_exports import (
    read_brand_json,
    read_receipt_json,
    read_user_json,
)
from rewardlens.sources.sinks import read_table, save_table, saved_path

__all__ = [
    "EXPORT_TABLES", "default_output_root", "read_export", "register_views",
    "read_brand_json", "read_receipt_json", "read_user_json",
    "read_table", "save_table", "saved_path",
]
