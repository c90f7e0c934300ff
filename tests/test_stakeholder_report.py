"""The stakeholder report equals plain counting over the updated users and receipts."""

from __future__ import annotations

import json
from collections import defaultdict
from decimal import Decimal, InvalidOperation

from compare import data_dir
from rewardlens.plans import business, changes, stakeholder, users
from rewardlens.plans.stakeholder import stakeholder_report
from rewardlens.functions.columns import ntz_to_epoch_ms
from rewardlens.sources.exports import read_export


def number(text):
    try:
        return Decimal(text)
    except (InvalidOperation, TypeError):
        return None


def test_answers_equal_plain_counting(spark, out_dir, monkeypatch):
    exports, saved, save = data_dir("sf0.001"), [], stakeholder.save_table
    monkeypatch.setattr(stakeholder, "save_table", lambda df, *args: (saved.append(df), save(df, *args))[1])
    report = {tuple(r) for r in stakeholder_report(spark, exports, out_dir + "/report").collect()}
    # Only a shuffle keeps the ranking before it in many tasks.
    assert saved[0]._jdf.queryExecution().optimizedPlan().toString().startswith("Repartition 1, true")
    status = {r["receipt_id"]: r["rewards_receipt_status"]
              for r in changes.apply_receipt_changes(spark, exports, out_dir + "/plain").collect()}
    periods = business.reporting_periods(spark, exports).first().asDict()
    cohort = {r["user_id"] for r in users.upsert_users(spark, exports, out_dir + "/plain").collect()
              if r["created_datetime"] and r["created_datetime"] >= periods["cohort_cutoff"]}

    values, spends = defaultdict(lambda: defaultdict(Decimal)), defaultdict(list)
    for r in read_export(spark, exports, "receipt_docs").collect():
        items = json.loads(r["rewardsReceiptItemList"] or "[]")
        codes = {i["brandCode"] for i in items if i.get("brandCode")}
        for month in ("recent", "previous"):
            start, end = (ntz_to_epoch_ms(periods[f"{month}_{side}"]) for side in ("start", "end"))
            if start <= r["dateScanned"] < end:
                for code in codes:
                    values[f"top_brands_{month}"][code] += 1
        if r["userId"] in cohort:
            for code in codes:
                values["cohort_transactions"][code] += 1
            for item in items:
                price = number(item.get("finalPrice"))
                if item.get("brandCode") and price is not None:
                    values["cohort_spend"][item["brandCode"]] += price
        if status[r["_id"]] in ("FINISHED", "REJECTED"):
            values["total_items"][status[r["_id"]]] += r["purchasedItemCount"] or 0
            if number(r["totalSpent"]) is not None:
                spends[status[r["_id"]]].append(number(r["totalSpent"]))
    values["mean_spend"] = {s: sum(v) / len(v) for s, v in spends.items()}

    expected = set()
    for question, subjects in values.items():
        kept = 1 if question.startswith("cohort") else 5
        for subject, value in subjects.items():
            rank = 1 + sum(other > value for other in subjects.values())
            if rank <= kept:
                expected.add((question, subject, rank, round(float(value), 6)))
    assert {(q, s, rank, round(v, 6)) for q, s, rank, v in report} == expected
