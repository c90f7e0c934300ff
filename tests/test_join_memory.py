"""Joins with a large side keep only their small side in a task's memory."""

from __future__ import annotations

import json
import re
from decimal import Decimal

from rewardlens.plans import business, inference


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cohort_joins_hold_only_the_cohort(spark):
    items = json.dumps([{"brandCode": "A", "finalPrice": "1.50"}, {"brandCode": "A", "finalPrice": "2"}])
    receipts = spark.createDataFrame([("r1", "u1", items), ("r2", "u1", items), ("r3", "u2", items), ("r4", None, items)],
                                     "_id string, userId string, rewardsReceiptItemList string")
    cohort = spark.createDataFrame([("u1", 2), ("u3", 1)], "user_id string, copies long")
    for answer, expected in ((business.cohort_spend(receipts, cohort), ("A", Decimal("14.00"))),
                             (business.cohort_transactions(receipts, cohort), ("A", 2))):
        assert "ShuffledHashJoin" in _plan(answer)
        assert [tuple(row) for row in answer.collect()] == [expected]


def _token_model(spark) -> inference.BrandCodeModel:
    tokens = spark.createDataFrame([("word:cola", "COLA", 9, 9, 0.1)],
                                   "token string, vote_code string, n_best long, n_token long, vote_prior double")
    return inference.BrandCodeModel(tokens, "OTHER", 0.5, 1.0)


def test_item_tokens_stream_past_the_token_table(spark):
    items = spark.createDataFrame([("r1", 1, ["word:cola", "word:x"]), ("r1", 2, ["word:x"]), ("r2", 1, [])],
                                  "receipt_id string, item_position int, tokens array<string>")
    filled = inference.predict_brand_codes(_token_model(spark), items, keep=())
    assert "ShuffledHashJoin" in _plan(filled)
    assert {(r["receipt_id"], r["item_position"]): r["inferred_brand_code"] for r in filled.collect()} == {
        ("r1", 1): "COLA", ("r1", 2): "OTHER", ("r2", 1): "OTHER"}


def test_votes_are_dealt_out_by_item_before_they_are_grouped(spark):
    items = spark.createDataFrame([("r1", 1, ["word:cola", "word:x"])],
                                  "receipt_id string, item_position int, tokens array<string>")
    votes = inference._token_votes(_token_model(spark).tokens, items, list(inference.ITEM_KEY), [])
    for plan in (_plan(votes), _plan(votes.groupBy(*inference.ITEM_KEY, "vote_code").count())):
        assert plan.count("Exchange hashpartitioning(receipt_id") == 1


def test_more_votes_are_grouped_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(inference, "VOTES_PER_TASK", 2)
    items = spark.createDataFrame([(f"r{i:02}", 1, ["word:cola", "word:x"]) for i in range(29)] + [("r29", 1, None), ("r30", 1, [])],
                                  "receipt_id string, item_position int, tokens array<string>")
    filled = inference.predict_brand_codes(_token_model(spark), items, keep=())
    assert re.findall(r"Exchange hashpartitioning\(receipt_id#\d+, item_position#\d+, (\d+)\)", _plan(filled)) == ["30"]
    assert sorted((r["receipt_id"], r["inferred_brand_code"]) for r in filled.collect()) == [
        (f"r{i:02}", "COLA" if i < 29 else "OTHER") for i in range(31)]
