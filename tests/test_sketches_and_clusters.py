"""Approximate queries against exact counts, clusters against a union-find, and
brand code inference against held-out items."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest

from compare import data_dir, duckdb_rows
from pyspark.sql import functions as F

from rewardlens.plans import clusters, inference, sketches
from rewardlens.sources.exports import read_export

EXACT_RECEIPTS = """
SELECT j.value ->> 'brandCode' AS code, count(DISTINCT r._id) AS receipts,
       count(DISTINCT r.userId) AS users, count(*) AS items
FROM receipt_docs r, json_each(r.rewardsReceiptItemList) j
WHERE j.value ->> 'brandCode' IS NOT NULL GROUP BY 1
"""


def exact_per_code(scale):
    _, rows = duckdb_rows(data_dir(scale), EXACT_RECEIPTS)
    return {code: (receipts, users, items) for code, receipts, users, items in rows}


def within_allowance(estimates: dict, exact: dict):
    assert set(estimates) == set(exact)
    close = sum(1 for c in exact if abs(estimates[c] - exact[c]) <= 0.10 * exact[c])
    assert close >= 0.95 * len(exact)
    for c, true in exact.items():
        assert abs(estimates[c] - true) <= max(0.25 * true, 3), (c, estimates[c], true)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_receipts_per_code(spark, scale):
    got = {r["brand_code"]: r["approx_receipts"]
           for r in sketches.approx_brand_receipt_counts(spark, data_dir(scale)).collect()}
    within_allowance(got, {c: v[0] for c, v in exact_per_code(scale).items()})


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_users_per_code(spark, scale):
    got = {r["brand_code"]: r["approx_users"]
           for r in sketches.approx_users_per_brand(spark, data_dir(scale)).collect()}
    within_allowance(got, {c: v[1] for c, v in exact_per_code(scale).items()})


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_meet_the_guarantee(spark, scale):
    phi = 0.01
    exact = {c: v[2] for c, v in exact_per_code(scale).items()}
    n = sum(exact.values())
    got = {r["brand_code"]: r["approx_items"]
           for r in sketches.heavy_hitter_brands(spark, data_dir(scale), phi).collect()}
    eps = phi / 10
    for code, f in exact.items():
        if f >= phi * n:
            assert code in got
        if f < (phi - eps) * n:
            assert code not in got
    for code, est in got.items():
        assert abs(est - exact[code]) <= eps * n


QUANTILE_INPUT = """
SELECT rewardsReceiptStatus AS status,
       TRY_CAST(nullif(regexp_extract(totalSpent, '^\\s*([+-]?[0-9]+(\\.[0-9]+)?)\\s*$', 1), '') AS DECIMAL(18,2)) AS v
FROM receipt_docs
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_spend_quantiles_rank_error(spark, scale):
    _, rows = duckdb_rows(data_dir(scale), QUANTILE_INPUT)
    values = defaultdict(list)
    for status, v in rows:
        if v is not None:
            values[status].append(v)
    result = {r["status"]: r for r in sketches.approx_spend_quantiles(spark, data_dir(scale)).collect()}
    assert set(result) == set(values)
    for status, vs in values.items():
        vs.sort()
        n = len(vs)
        assert result[status]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            est = result[status][col]
            ranks = [i + 1 for i, x in enumerate(vs) if x == est]
            assert ranks, (status, col, est)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def union_find_clusters(brands):
    parent = {b: b for b, _, _ in brands}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first = {}
    for bid, barcode, code in brands:
        for key in (("b", barcode) if barcode is not None else None,
                    ("c", code) if code is not None else None):
            if key is None:
                continue
            if key in first:
                union(bid, first[key])
            else:
                first[key] = bid
    roots = {b: find(b) for b in parent}
    members = defaultdict(list)
    for b, r in roots.items():
        members[r].append(b)
    return {b: (min(members[r]), len(members[r])) for b, r in roots.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_brand_clusters_match_union_find(spark, scale, out_dir):
    brands = [(r["_id"], r["barcode"], r["brandCode"]) for r in
              read_export(spark, data_dir(scale), "brand_docs").collect()]
    got = {r["brand_id"]: (r["cluster_id"], r["cluster_size"]) for r in
           clusters.brand_identity_clusters(spark, data_dir(scale), out_dir).collect()}
    assert got == union_find_clusters(brands)


def test_brand_clusters_follow_long_chains(spark):
    # A chain b00 - b01 - ... linked alternately by barcode and by code.
    rows = []
    for i in range(40):
        rows.append((f"b{i:02d}", f"bc{(i + 1) // 2}", f"code{i // 2}"))
    rows.append(("z99", "lonely", None))
    df = spark.createDataFrame(rows, "_id string, barcode string, brandCode string")
    got = {r["brand_id"]: (r["cluster_id"], r["cluster_size"])
           for r in clusters.brand_clusters(df).collect()}
    assert all(v == ("b00", 40) for k, v in got.items() if k != "z99")
    assert got["z99"] == ("z99", 1)


def _held_out_accuracy(items):
    labeled = items.where(F.col("brand_code").isNotNull())
    held = F.abs(F.xxhash64("receipt_id", "item_position")) % 5 == 0
    train, test = labeled.where(~held), labeled.where(held)
    model = inference.fit_brand_code_model(train)
    scored = inference.predict_brand_codes(model, test).collect()
    accuracy = sum(r["inferred_brand_code"] == r["brand_code"] for r in scored) / len(scored)
    majority = Counter(r["brand_code"] for r in train.select("brand_code").collect()).most_common(1)
    baseline = sum(r["brand_code"] == majority[0][0] for r in scored) / len(scored)
    return accuracy, baseline


def test_brand_code_inference_learns_telling_tokens(spark):
    # Made-up items: the barcode and one description word tell the code; the
    # other words are shared noise, and the codes are unbalanced.
    rows = []
    for i in range(3000):
        code = ["ALPHA", "ALPHA", "ALPHA", "BETA", "GAMMA", "DELTA"][i % 6]
        barcode = f"{code.lower()}-{i % 7}"
        rows.append((f"r{i}", 1, code, [f"word:{code.lower()}x", f"word:noise{i % 13}",
                                         f"barcode:{barcode}", f"price:{i % 5}"]))
    items = spark.createDataFrame(rows, "receipt_id string, item_position int, "
                                        "brand_code string, tokens array<string>")
    accuracy, baseline = _held_out_accuracy(items)
    assert baseline < 0.6 and accuracy > 0.95, (accuracy, baseline)


def test_brand_documents_teach_their_barcodes(spark):
    # Made-up brands and items: no coded item carries the barcodes below, so
    # only the brand documents can tie them to their codes.
    brands = spark.createDataFrame(
        [("b1", "111", "ZETA", "Zeta Snacks"), ("b2", "222", "OMEGA", "Omega Foods"),
         ("b3", "333", None, "No Code Co")],
        "_id string, barcode string, brandCode string, name string")
    coded = spark.createDataFrame(
        [(f"r{i}", 1, "ALPHA", [f"word:w{i % 3}", f"price:{i % 4}"]) for i in range(200)],
        "receipt_id string, item_position int, brand_code string, tokens array<string>")
    training = coded.unionByName(inference.brand_tokens(brands))
    model = inference.fit_brand_code_model(training, smoothing=(0.1,))
    unknown = spark.createDataFrame(
        [("u1", 1, None, ["barcode:111"]), ("u2", 1, None, ["barcode:222", "word:neverseen"]),
         ("u3", 1, None, ["barcode:333"]), ("u4", 1, None, [])],
        "receipt_id string, item_position int, brand_code string, tokens array<string>")
    got = {r["receipt_id"]: r["inferred_brand_code"]
           for r in inference.predict_brand_codes(model, unknown).collect()}
    assert got == {"u1": "ZETA", "u2": "OMEGA", "u3": "ALPHA", "u4": "ALPHA"}


def test_brand_code_inference_not_worse_than_majority_on_exports(spark):
    # The sample exports' descriptions and barcodes carry almost no code signal,
    # so the model must at least fall back to the code prior.
    items = inference.item_tokens(read_export(spark, data_dir("sf0.01"), "receipt_docs"))
    accuracy, baseline = _held_out_accuracy(items)
    assert accuracy >= baseline - 0.02, (accuracy, baseline)


def test_inference_fills_every_missing_code(spark):
    result = inference.infer_item_brand_code(spark, data_dir("sf0.001"))
    assert result.where(F.col("brand_code_filled").isNull()).count() == 0
    known = result.where(~F.col("is_inferred"))
    assert known.where(F.col("brand_code") != F.col("brand_code_filled")).count() == 0
    total = spark.read.parquet(os.path.join(data_dir("sf0.001"), "receipt_docs.parquet")) \
        .select(F.sum(F.coalesce(F.json_array_length("rewardsReceiptItemList"), F.lit(0)))).first()[0]
    assert result.count() == total


def test_fill_quality_accounts_for_every_filled_item(spark):
    result = inference.infer_item_brand_code(spark, data_dir("sf0.001"))
    missing = result.where(F.col("is_inferred")).count()
    quality = inference.brand_code_fill_quality(spark, data_dir("sf0.001")).collect()
    assert sum(r["filled_items"] for r in quality) == missing
    assert abs(sum(r["share"] for r in quality) - 1.0) < 1e-9
    assert all(0 < r["min_confidence"] <= r["mean_confidence"] <= 1 for r in quality)
