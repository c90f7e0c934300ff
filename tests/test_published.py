"""The published model: what it holds, reruns, and a check that fails."""

from __future__ import annotations

import pytest

from rewardlens.plans import published
from rewardlens.sources.exports import read_export


def exports(spark, folder):
    return [read_export(spark, folder, name) for name in ("brand_docs", "user_docs", "receipt_docs")]


def test_rerun_publishes_the_same_model(spark, odd, out_dir):
    first = sorted(published.publish_clean_model(spark, odd, out_dir).collect())
    before = {name: published.read_published(spark, out_dir, name) for name in published.KEYS}
    assert sorted(published.publish_clean_model(spark, odd, out_dir).collect()) == first
    for name, rows in before.items():
        again = published.read_published(spark, out_dir, name)
        assert again.exceptAll(rows).isEmpty() and rows.exceptAll(again).isEmpty()
    assert published.violations(before) == []


def test_items_name_their_brand(spark, sf001, out_dir):
    published.publish_clean_model(spark, sf001, out_dir)
    items, brands = (published.read_published(spark, out_dir, name) for name in ("receiptitem", "brand"))
    linked = items.alias("i").join(brands.alias("b"), "brand_id")
    assert linked.count() == items.where("brand_id IS NOT NULL").count() > 0
    assert items.where("brand_id IS NULL AND brand_code IS NOT NULL").isEmpty()
    # An item with a code has a brand of that code, or one found by barcode if no exported brand has the code.
    other = linked.where("i.brand_code != b.brand_code OR (i.brand_code IS NOT NULL AND b.brand_code IS NULL)")
    assert other.where("b.barcode != i.barcode AND b.barcode != i.user_flagged_barcode").isEmpty()


def test_failed_check_keeps_the_earlier_model(spark, sf001, out_dir):
    brands, users, receipts = exports(spark, sf001)
    published.publish_model(brands, users, receipts, out_dir)
    rows = published.read_published(spark, out_dir, "brand").count()
    with pytest.raises(ValueError, match="brand.brand_id is NULL or repeated"):
        published.publish_model(brands.union(brands.limit(1)), users, receipts, out_dir)
    assert published.read_published(spark, out_dir, "brand").count() == rows
