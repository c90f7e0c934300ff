"""Column expressions: money text, epoch times, ids, dense numbering."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rewardlens.functions.columns import epoch_ms_to_ntz, nested_oid, ntz_to_epoch_ms, parse_decimal_text
from rewardlens.operators.dense_ids import with_dense_ids, with_running_offsets


@pytest.mark.parametrize("text,expected", [
    ("4", Decimal("4.00")),
    ("4.005", Decimal("4.01")),
    ("-4.005", Decimal("-4.01")),
    ("+1.5", Decimal("1.50")),
    ("  2.25 ", Decimal("2.25")),
    ("131072.01", Decimal("131072.01")),
    ("1.004", Decimal("1.00")),
    ("", None),
    ("   ", None),
    ("x", None),
    ("1e5", None),
    (".5", None),
    ("4.", None),
    ("1,5", None),
    (None, None),
])
def test_parse_decimal_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_decimal_text("t").alias("v")).first()["v"] == expected


def test_parse_decimal_never_fails_on_huge_numbers(spark):
    df = spark.createDataFrame([("1" * 40,)], "t string")
    assert df.select(parse_decimal_text("t").alias("v")).first()["v"] is None


def test_epoch_ms_is_utc_wall_time_in_any_session_zone(spark):
    df = spark.createDataFrame([(1614585600123,), (None,)], "ms long")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Chicago", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = df.select(epoch_ms_to_ntz("ms").alias("t")).collect()
            assert rows[0]["t"] == dt.datetime(2021, 3, 1, 8, 0, 0, 123000)
            assert rows[1]["t"] is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_ntz_to_epoch_ms_round_trip():
    assert ntz_to_epoch_ms("2021-03-01 08:00:00.123") == 1614585600123
    assert ntz_to_epoch_ms(dt.date(1970, 1, 2)) == 86_400_000


def test_nested_oid(spark):
    df = spark.createDataFrame(
        [('{"$id":{"$oid":"abc"},"$ref":"cogs"}',), ('{"$ref":"cogs"}',), ("not json",), (None,)],
        "cpg string")
    got = [r["v"] for r in df.select(nested_oid("cpg").alias("v")).collect()]
    assert got == ["abc", None, None, None]


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_dense_ids_do_not_depend_on_partitioning(spark, partitions):
    rows = [(f"r{i % 37:03d}", i % 5, i) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, pos int, v int").repartition(partitions)
    numbered = with_dense_ids(df, ["k", "pos", "v"], "id", num_ranges=5)
    got = sorted((r["id"], r["k"], r["pos"], r["v"]) for r in numbered.collect())
    expected = [(i + 1, *t) for i, t in enumerate(sorted(rows))]
    assert got == expected


def test_running_offsets_match_prefix_sums(spark):
    rows = [(f"r{i:04d}", (i * 7) % 11) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, n long").repartition(4)
    out = with_running_offsets(df, ["k"], "n", "before", num_ranges=6)
    got = sorted((r["k"], r["before"]) for r in out.collect())
    running, expected = 0, []
    for k, n in sorted(rows):
        expected.append((k, running))
        running += n
    assert got == expected


def test_running_offsets_on_empty_input(spark):
    df = spark.createDataFrame([], "k string, n long")
    assert with_running_offsets(df, ["k"], "n", "before").count() == 0
    assert "before" in with_running_offsets(df, ["k"], F.col("n"), "before").columns
