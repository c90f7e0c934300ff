"""Repeated scans against a comparison of all pairs, over small receipts that the test builds."""

from __future__ import annotations

import json
import random
from collections import Counter

from rewardlens.plans.resubmitted import resubmitted_receipts

SCHEMA = "_id string, dateScanned long, userId string, pointsEarned string, rewardsReceiptItemList string"


def made_up_receipts():
    rng = random.Random(5)
    lines = [{"barcode": b, "description": d, "finalPrice": p} for b in ("1", None) for d in ("milk", "", None) for p in ("2.00", "2", None)]
    lines = [{k: v for k, v in line.items() if v is not None} for line in lines]
    rows = []
    for i in range(120):
        if i and rng.random() < 0.4:  # a copy of an earlier list, often changed a little
            items = json.loads(rng.choice(rows)[4] or "[]")
            items = items[rng.randrange(2):] + rng.choices(lines, k=rng.randrange(2))
        else:
            items = [*rng.choices(lines, k=rng.randrange(7)), {"description": f"only {i}"}]
        rows.append((f"r{i:03}", rng.randrange(40), rng.choice(["a", "b", None]), rng.choice(["1.5", "x", None]), json.dumps(items)))
    same = json.dumps(lines[:4] * 2)
    rows += [(f"s{i:03}", 7, "a", None, same) for i in range(60)]
    return [*rows, ("none", 1, "a", None, None), ("bare", 1, "a", None, "[]"), ("nulls", 1, "a", None, "[null, null, {}]")]


def brute_force(rows):
    bags = {r[0]: Counter(json.dumps(item or {}, sort_keys=True) for item in json.loads(r[4] or "[]")) for r in rows}
    found = set()
    for receipt in rows:
        best = None
        for other in rows:
            shared = (bags[receipt[0]] & bags[other[0]]).total()
            either = (bags[receipt[0]] | bags[other[0]]).total()
            if (other[1], other[0]) < (receipt[1], receipt[0]) and shared >= 3 and 2 * shared >= either:
                best = min(best or (1,), (-shared, other[1], other[0], other[2]))
        if best:
            found.add((receipt[0], best[2], -best[0], receipt[2] is not None and receipt[2] == best[3]))
    return found


def test_equals_brute_force(spark):
    rows = made_up_receipts()
    got = resubmitted_receipts(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = brute_force(rows)
    assert {tuple(r)[:4] for r in got} == expected and len(got) == len(expected) > 60
    points = {r[0]: r[3] for r in rows}
    assert all(str(r.points_earned) == ("1.50" if points[r.receipt_id] == "1.5" else "None") for r in got)


def test_no_receipts(spark):
    assert resubmitted_receipts(spark.createDataFrame([], SCHEMA)).count() == 0
