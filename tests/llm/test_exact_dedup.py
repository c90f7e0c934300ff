"""Exact deduplication against plain Python over small, odd texts."""

from __future__ import annotations

import hashlib
import re

from rewardlens.llm import exact_dedup
from rewardlens.llm.exact_dedup import DigestIndex, deduplicate, new_index

ROWS = [(5, "a  b"), (3, "a\t\nb"), (9, "a b"), (4, " a b"), (1, None), (2, ""), (7, "x y"), (8, "x y"),
        (10, "long " * 60_000), (11, "long  " * 60_000), (12, "A b"), (13, "\x1c"), (14, " ")]


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_decisions_equal_plain_grouping(spark, tmp_path):
    docs = spark.createDataFrame([(i, t, "x", True) for i, t in ROWS], "doc_id long, text string, digest string, kept boolean")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(spark, str(tmp_path)).collect()}
    assert len(got) == len(ROWS)
    for i, text in ROWS:
        same = [j for j, t in ROWS if normal(t) == normal(text)]
        sha = hashlib.sha256(normal(text).encode()).hexdigest()
        assert tuple(got[i]) == (i, min(same), len(same), i == min(same), sha)


def test_later_batches_lose_against_the_index(spark, tmp_path):
    path = str(tmp_path / "index")
    first = spark.createDataFrame([(5, "a"), (6, "b"), (7, "a")], "doc_id long, text string")
    second = spark.createDataFrame([(1, "a"), (2, "c"), (3, "c")], "doc_id long, text string")
    assert deduplicate(first, DigestIndex.open(spark, path, 4)).where("kept").count() == 2
    again = deduplicate(first, DigestIndex.open(spark, path, 4)).where("kept").count()
    assert again == 2  # a batch repeated after a failure keeps its documents
    got = {r.doc_id: (r.keep_id, r.kept) for r in deduplicate(second, DigestIndex.open(spark, path, 4)).collect()}
    assert got == {1: (5, False), 2: (2, True), 3: (2, False)}
    assert DigestIndex.open(spark, path, 4).rows().count() == 3
    again = deduplicate(second, DigestIndex.open(spark, path, 16))  # as with 4 buckets
    assert {r.doc_id: (r.keep_id, r.kept) for r in again.collect()} == got
    assert DigestIndex.open(spark, path, 7).rows().count() == 3


def test_null_ids_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "b"), (2, "b"), (2, "b")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.kept, r.copies) for r in deduplicate(docs, new_index(spark)).collect())
    assert got == [(0, False, 3), (0, True, 1), (2, True, 3), (2, True, 3)]
    assert deduplicate(docs.limit(0), new_index(spark)).count() == 0


def test_filter_keeps_one_row_of_each_text(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    kept = exact_dedup.drop_exact_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(normal(r.text) for r in kept.collect()) == sorted({normal(t) for _, t in ROWS})


def test_filter_loses_no_text_of_a_repeated_id(spark):
    docs = spark.createDataFrame([(3, "a"), (5, "a"), (5, "b"), (6, "b"), (None, "a")], "doc_id long, text string")
    kept = exact_dedup.drop_exact_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "a"), (3, "a"), (5, "a"), (5, "b")]
