"""Hard negatives against scoring every pair."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rewardlens.llm import hard_negatives as module
from rewardlens.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, rank int"


def vectors(count, dimensions, scale, seed):
    pick = random.Random(seed)
    rows = []
    for i in range(count):
        label = pick.choice((1, 1, 1, 2, 3))
        vector = [float(np.float32(pick.gauss(0.4, 1) * scale)) for _ in range(dimensions)]
        rows.append((i, label, vector, 0))
    same = rows[5][2]
    rows += [(i, i % 3, same, 0) for i in range(count, count + 40)]  # a very common vector
    odd = [(None, 1, same, 0), (9001, None, same, 0), (9002, 1, None, 0), (9003, 1, [None] * dimensions, 0),
           (9004, 1, [math.nan] * dimensions, 0), (9005, 2, [math.inf] * dimensions, 0), (9006, 2, same[:2], 0), (9007, 2, [], 0)]
    return [*rows, *odd, rows[5], rows[0]]


def brute_force(rows):
    usable = {}
    for i, label, vector, _ in rows:
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            usable[i] = label, [math.floor(256 * x) for x in vector]
    out = set()
    for a, (label, vector) in usable.items():
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, kind) for i, (kind, v) in usable.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(n, i) for n, i, kind in scored if kind != label and 30 * -p <= 100 * -n <= 90 * -p]
            out |= {(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fits[:10], 1)}
    return out


@pytest.mark.parametrize("dimensions,scale,tile", [(20, 1, 65_536), (20, 1, 64), (3, 200_000, 65_536), (9, 0.01, 100)])
def test_equals_scoring_every_pair(spark, monkeypatch, dimensions, scale, tile):
    monkeypatch.setattr(module, "LARGEST_BLOCK", tile)
    rows = vectors(250, dimensions, scale, dimensions)
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) > 100
    assert set(found) == brute_force(rows)


def test_empty_table_and_no_anchor(spark):
    rows = spark.createDataFrame(vectors(20, 4, 1, 1), SCHEMA)
    assert hard_negatives(rows.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives(rows, F.lit(False)).count() == 0
