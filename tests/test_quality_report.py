"""The findings table equals the individual checks it summarises."""

from __future__ import annotations

import pytest

from compare import data_dir
from rewardlens.plans import quality
from rewardlens.sources.sinks import read_table


def _individual(spark, export_dir):
    coverage = quality.brand_code_coverage(spark, export_dir).first()
    return {
        "bonus_mismatch": quality.bonus_mismatch(spark, export_dir).first()["n"],
        "points_without_award_date":
            quality.points_without_award_date(spark, export_dir).first()["n"],
        "orphan_receipts": quality.orphan_receipts(spark, export_dir).first()["n"],
        "missing_signup_source": quality.missing_signup_source(spark, export_dir).first()["n"],
        "unidentified_items": quality.unidentified_items(spark, export_dir).count(),
        "brand_code_pairs": quality.brand_code_pair_count(spark, export_dir).first()["n"],
        "brand_codes_total": coverage["total_codes"],
        "brand_codes_missing": coverage["missing_codes"],
        "barcode_pairs": quality.barcode_pair_count(spark, export_dir).first()["n"],
        "duplicate_user_ids": quality.duplicate_users(spark, export_dir).count(),
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_findings_equal_individual_checks(spark, scale):
    export_dir = data_dir(scale)
    got = {r["check_name"]: r["value"]
           for r in quality.quality_findings(spark, export_dir).collect()}
    assert got == _individual(spark, export_dir)


def test_report_is_saved_and_replaced(spark, out_dir):
    export_dir = data_dir("sf0.001")
    first = {tuple(r) for r in quality.quality_report(spark, export_dir, out_dir).collect()}
    second = {tuple(r) for r in quality.quality_report(spark, export_dir, out_dir).collect()}
    assert first == second and len(first) == 10
    assert read_table(spark, out_dir, "quality_findings").count() == 10
