"""Receipt checks on small receipt exports built by the test, odd rows included."""

from __future__ import annotations

import json
import os
from decimal import Decimal

import pytest

from rewardlens.plans import business, quality

DAY = 86_400_000
SCAN = 1_612_137_600_000  # 2021-02-01 00:00 UTC

RECEIPT_SCHEMA = (
    "_id string, bonusPointsEarned bigint, bonusPointsEarnedReason string, createDate bigint, "
    "dateScanned bigint, finishedDate bigint, modifyDate bigint, pointsAwardedDate bigint, "
    "pointsEarned string, purchaseDate bigint, purchasedItemCount bigint, "
    "rewardsReceiptItemList string, rewardsReceiptStatus string, totalSpent string, "
    "userId string")


def _receipt(rid, items, total=None, points=None, purchase=None, scan=SCAN,
             status="FINISHED", user="u1"):
    text = None if items is None else (items if isinstance(items, str) else json.dumps(items))
    return (rid, None, None, scan, scan, None, scan, None, points, purchase, None, text,
            status, total, user)


@pytest.fixture()
def exports(spark, out_dir):
    # Made-up receipts covering the edge cases of the checks below.
    rows = [
        # 30 days exactly is not late; one millisecond more is.
        _receipt("r01", [], purchase=SCAN - 30 * DAY),
        _receipt("r02", [], purchase=SCAN - 30 * DAY - 1),
        _receipt("r03", None, purchase=None),
        # Spend: matches, differs, only unparseable prices, NULL element, NULL list.
        _receipt("r04", [{"finalPrice": "1.50"}, {"finalPrice": "2.50"}], total="4.00"),
        _receipt("r05", [{"finalPrice": "1.50"}, {"finalPrice": ""}, None], total="4.00",
                 points="10", status="REJECTED"),
        _receipt("r06", [{"finalPrice": "abc"}], total="4.00"),
        _receipt("r07", None, total="4.00"),
        _receipt("r08", [{"finalPrice": "1.005"}], total="not a number"),
        # Points: item points sum to 7.5 against 10 on the receipt.
        _receipt("r09", [{"pointsEarned": "5"}, {"pointsEarned": "2.5"}, {}], points="10"),
        _receipt("r10", "[", total="1.00"),
    ]
    df = spark.createDataFrame(rows, RECEIPT_SCHEMA)
    df.write.parquet(os.path.join(out_dir, "receipt_docs.parquet"))
    spark.createDataFrame([("u1", "WI"), ("u1", "WI")], "_id string, state string") \
        .write.parquet(os.path.join(out_dir, "user_docs.parquet"))
    return out_dir


def test_late_receipts_boundary(spark, exports):
    got = {r["receipt_id"]: r["days_late"] for r in quality.late_receipts(spark, exports).collect()}
    assert got == {"r02": 30}


def test_spend_mismatch(spark, exports):
    got = {r["receipt_id"]: (r["total_spent"], r["item_spend"], r["priced_items"],
                             r["unpriced_items"], r["difference"])
           for r in quality.spend_mismatch(spark, exports).collect()}
    assert got == {"r05": (Decimal("4.00"), Decimal("1.50"), 1, 2, Decimal("2.50"))}


def test_points_mismatch(spark, exports):
    got = {r["receipt_id"]: (r["item_points"], r["pointed_items"], r["unpointed_items"],
                             r["difference"])
           for r in quality.points_mismatch(spark, exports).collect()}
    assert got == {"r09": (Decimal("7.50"), 2, 1, Decimal("2.50"))}


def test_state_activity_counts_a_repeated_user_once(spark, exports):
    rows = business.state_receipt_activity(spark, exports).collect()
    assert [(r["state"], r["users"], r["receipts"], r["finished_receipts"]) for r in rows] \
        == [("WI", 1, 10, 9)]


def test_missing_item_flags_read_as_false(spark, tmp_path):
    rows = [("a", '[{"deleted":true},{},{"deleted":false}]'), ("b", None)]
    spark.createDataFrame(rows, "_id string, rewardsReceiptItemList string").write.parquet(f"{tmp_path}/receipt_docs.parquet")
    got = quality.default_item_flags(spark, str(tmp_path)).orderBy("item_position").collect()
    assert [tuple(r) for r in got] == [("a", 1, True), ("a", 2, False), ("a", 3, False)]


def test_missing_deleted_flags_read_as_false(spark, out_dir):
    items = [{"deleted": True}, {"deleted": False}, {"barcode": "1"}, None]
    spark.createDataFrame([_receipt("r1", items), _receipt("r2", None)], RECEIPT_SCHEMA).write.parquet(
        os.path.join(out_dir, "receipt_docs.parquet"))
    got = quality.default_item_flags(spark, out_dir).collect()
    assert {tuple(r) for r in got} == {("r1", 1, True), ("r1", 2, False), ("r1", 3, False), ("r1", 4, False)}
