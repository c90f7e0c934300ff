"""Periods of steady fill against trying every split, and planted changes found from receipts."""

from __future__ import annotations

import json
import math
import random
from itertools import combinations

import numpy as np

from rewardlens.plans.fill_changes import change_days, field_fill_changes


def cost(n, k):
    return -2 * sum(x * math.log(x / n) for x in (k, n - k) if x)


def every_split(items, filled):
    days, found = len(items), []
    for count in range(days):
        for starts in combinations(range(1, days), count):
            bounds = [0, *starts, days]
            total = sum(cost(sum(items[a:b]), sum(filled[a:b])) for a, b in zip(bounds, bounds[1:]))
            found.append((round(total + 20 * count, 6), count, starts))
    return list(min(found)[2])


def test_cheapest_split():
    pick, changes = random.Random(1), 0
    for _ in range(150):
        items = [pick.randrange(1, 60) for _ in range(9)]
        shares = sorted(pick.choice((0, 0.1, 0.5, 0.9, 1)) for _ in range(9))
        filled = [round(n * s) for n, s in zip(items, shares)]
        got = change_days(np.array(items), np.array(filled))
        assert got == every_split(items, filled)
        changes += len(got)
    assert changes > 100


def test_planted_changes_are_found(spark, tmp_path):
    rows = []
    for day in range(40):
        items = [{"barcode": "1", **({"itemNumber": ""} if day < 12 else {}), **({"deleted": True} if day >= 30 and i % 2 else {})}
                 for i in range(20)]
        rows.append((f"r{day}", day * 86_400_000 + 5, json.dumps(items)))
    rows += [("none", 50 * 86_400_000, None), ("empty", 51 * 86_400_000, "[]")]
    spark.createDataFrame(rows, "_id string, dateScanned long, rewardsReceiptItemList string").write.parquet(f"{tmp_path}/receipt_docs.parquet")
    got = sorted((r.field, str(r.change_date), r.share_before, r.share_after) for r in field_fill_changes(spark, str(tmp_path)).collect())
    assert got == [("deleted", "1970-01-31", 0.0, 0.5), ("itemNumber", "1970-01-13", 1.0, 0.0)]
