"""Running totals and ranks equal plain loops, also for a key that spans many ranges."""

from __future__ import annotations

import random

from rewardlens.operators.relational import with_rank
from rewardlens.operators.running import with_running_totals


def test_running_totals_of_a_large_key(spark):
    rng = random.Random(3)
    rows = [("hot" if n % 3 else f"user {n % 40}", rng.randrange(5), n, rng.randrange(-9, 9)) for n in range(600)]
    df = spark.createDataFrame(rows, "key string, day int, id int, amount bigint").repartition(5)
    got = with_running_totals(df, ["key"], ["day", "id"], {"balance": "amount"}, num_ranges=16)
    expected, state = [], {}
    for key, day, n, amount in sorted(rows):
        seq, balance = state.get(key, (0, 0))
        state[key] = (seq + 1, balance + amount)
        expected.append((key, day, n, amount, *state[key]))
    assert sorted(tuple(r) for r in got.collect()) == expected


def test_ranks_leave_gaps_after_ties(spark):
    df = spark.createDataFrame([("a", 5), ("a", 5), ("a", 3), ("b", 1)], "grp string, value int")
    assert sorted(tuple(r) for r in with_rank(df, ["grp"], "value").collect()) == [
        ("a", 3, 3), ("a", 5, 1), ("a", 5, 1), ("b", 1, 1)]
