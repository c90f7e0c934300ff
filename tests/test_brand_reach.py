"""Estimated reach of brands against exact counts, and further periods from the saved summaries."""

from __future__ import annotations

import pytest

from compare import data_dir, duckdb_rows
from rewardlens.plans.reach import SUMMARIES, brand_reach, reach
from rewardlens.sources.sinks import read_table

EXACT = """
WITH items AS (
    SELECT DISTINCT CAST(make_timestamp(dateScanned * 1000) AS DATE) AS day, userId, j.value ->> 'brandCode' AS code
    FROM receipt_docs, json_each(rewardsReceiptItemList) j
)
SELECT days, code, count(DISTINCT userId)
FROM items, (SELECT unnest({periods}) AS days)
WHERE code IS NOT NULL AND day > (SELECT max(CAST(make_timestamp(dateScanned * 1000) AS DATE)) FROM receipt_docs) - CAST(days AS INTEGER)
GROUP BY ALL"""


def check(estimates, exports, periods):
    exact = {(days, code): n for days, code, n in duckdb_rows(exports, EXACT.format(periods=periods))[1]}
    got = {(r.days, r.brand_code): r.approx_users for r in estimates.collect()}
    assert got.keys() == exact.keys() and len(exact) > 50
    assert all(abs(got[k] - n) <= max(3, n / 4) for k, n in exact.items())
    assert sum(abs(got[k] - n) > n / 10 for k, n in exact.items()) <= len(exact) / 20


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimates_are_near_exact_counts(spark, scale, out_dir):
    exports = data_dir(scale)
    check(brand_reach(spark, exports, out_dir), exports, [7, 28, 90])
    check(reach(read_table(spark, out_dir, SUMMARIES), [60]), exports, [60])
