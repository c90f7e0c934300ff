"""Every exactly-defined query equals its plain SQL statement on the sample exports."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, data_dir
from rewardlens.plans import business, causes, changes, links, model, products, published, quality, timelines, users
from rewardlens.plans.reference_sql import reference_sql

QUERIES = {
    "latest_scan": business.latest_scan,
    "reporting_periods": business.reporting_periods,
    "brands_by_receipts_month": business.brands_by_receipts_month,
    "top_brands_previous_month": business.top_brands_previous_month,
    "avg_spend_by_status": business.avg_spend_by_status,
    "avg_items_by_status": business.avg_items_by_status,
    "status_summary": business.status_summary,
    "compare_statuses": business.compare_statuses,
    "monthly_status_trend": business.monthly_status_trend,
    "brand_month_ranks": business.brand_month_ranks,
    "compare_brand_ranks": business.compare_brand_ranks,
    "cohort_brand_spend": business.cohort_brand_spend,
    "cohort_brand_spend_dedup": business.cohort_brand_spend_dedup,
    "cohort_brand_transactions": business.cohort_brand_transactions,
    "cohort_brand_leaders": business.cohort_brand_leaders,
    "signup_cohort_activity": business.signup_cohort_activity,
    "user_receipt_summary": business.user_receipt_summary,
    "brand_month_spend": business.brand_month_spend,
    "state_receipt_activity": business.state_receipt_activity,
    "bonus_mismatch": quality.bonus_mismatch,
    "points_without_award_date": quality.points_without_award_date,
    "orphan_receipts": quality.orphan_receipts,
    "orphan_users": quality.orphan_users,
    "duplicate_users": quality.duplicate_users,
    "missing_signup_source": quality.missing_signup_source,
    "category_domains": quality.category_domains,
    "label_consistency": quality.label_consistency,
    "default_flags": quality.default_flags,
    "brand_code_pair_count": quality.brand_code_pair_count,
    "brand_code_coverage": quality.brand_code_coverage,
    "barcode_pair_count": quality.barcode_pair_count,
    "missing_brand_codes": quality.missing_brand_codes,
    "case_variant_brand_codes": quality.case_variant_brand_codes,
    "unidentified_items": quality.unidentified_items,
    "compare_join_keys": quality.compare_join_keys,
    "category_receipt_counts": quality.category_receipt_counts,
    "item_count_mismatch": quality.item_count_mismatch,
    "spend_mismatch": quality.spend_mismatch,
    "points_mismatch": quality.points_mismatch,
    "late_receipts": quality.late_receipts,
    "audit_keys": quality.audit_keys,
    "null_profile_model": quality.null_profile_model,
    "field_activity": quality.field_activity,
    "invalid_money_text": model.invalid_money_text,
    "dedupe_users": users.dedupe_users,
    "receipt_status_as_of": changes.receipt_status_as_of,
    "receipt_status_history": changes.receipt_status_history,
    "quality_issue_causes": causes.quality_issue_causes,
    "resolve_item_brands": links.resolve_item_brands,
    "suggest_brand_links": links.suggest_brand_links,
    "brands_bought_together": products.brands_bought_together,
    "manufacturer_month_report": products.manufacturer_month_report,
    "user_points_ledger": timelines.user_points_ledger,
}

WRITING_QUERIES = {
    "build_brand": model.build_brand,
    "build_user": model.build_user,
    "build_receipt": model.build_receipt,
    "build_receipt_item": model.build_receipt_item,
    "load_model": model.load_model,
    "publish_clean_model": published.publish_clean_model,
    "orphan_changes": changes.orphan_changes,
    "apply_receipt_changes": changes.apply_receipt_changes,
    "build_product_catalog": products.build_product_catalog,
    "receipt_finish_durations": timelines.receipt_finish_durations,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(WRITING_QUERIES))
def test_job_matches_sql(spark, name, scale, out_dir):
    export_dir = data_dir(scale)
    result = WRITING_QUERIES[name](spark, export_dir, out_dir)
    assert_same_rows(result, export_dir, reference_sql(name))
