"""Benchmark decontamination against brute force over small texts."""

from __future__ import annotations

import hashlib
import re

import pytest

from rewardlens.llm import decontamination

LONG = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
ITEMS = [(1, LONG), (2, "Short question, here?"), (10, "short QUESTION here"), (3, None), (4, "..."), (5, ""),
         (None, "nameless item"), (6, "äpfel und birnen"), (10, "second text of ten")]
TEXTS = [LONG.upper(), "x " + LONG.replace(" ", ", ") + " y", " ".join(LONG.split()[:12]), " ".join(LONG.split()[1:14]),
         None, "", "?!", "a short question here " + "word " * 70, "short question here short question here",
         "nameless item", "É äpfel-und birnen. short question: here", "w " * 90_000 + LONG, "second text of ten",
         LONG + " five " + LONG]


def brute_force(text):
    def words(t):
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)

    found, hit, items = words(text), set(), set()
    for item, item_text in ITEMS:
        own = words(item_text)
        size = min(13, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for at in range(len(found) - size + 1):
                if found[at] == own[i] and found[at:at + size] == own[i:i + size]:
                    hit |= set(range(at, at + size))
                    items |= {str(item)} - {"None"}
    names = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
    return len(found), len(hit), len(items), names, bool(hit) and 20 * len(hit) >= len(found)


@pytest.fixture()
def corpus(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr(
        "*", "0 AS found", "'x' AS doc").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_documents(spark, corpus):
    got = {r.doc_id: tuple(r)[1:] for r in decontamination.contaminated_documents(spark, corpus).collect()}
    assert got == {i: brute_force(t) for i, t in enumerate(TEXTS)}


def test_blocks_give_the_same(spark, corpus):
    docs, items = (spark.read.parquet(f"{corpus}/{t}.parquet") for t in ("documents", "benchmark"))
    rows = decontamination.contamination(docs, items, block_words=40).select("doc.doc_id", "found.*")
    assert {r.doc_id: (r.n_words, r.n_hit, len(r["items"]), r.contaminated) for r in rows.collect()} == {
        i: (*brute_force(t)[:3], brute_force(t)[4]) for i, t in enumerate(TEXTS)}


def test_offsets_point_into_the_original(spark, corpus):
    docs, items = (spark.read.parquet(f"{corpus}/{t}.parquet") for t in ("documents", "benchmark"))
    for row in decontamination.contamination(docs, items).where("doc.doc_id IN (1, 10)").collect():
        texts = [row.doc.text[s.start:s.end] for s in row.found.spans]
        assert texts == ([LONG.replace(" ", ", ")] if row.doc.doc_id == 1 else ["äpfel-und birnen. short question: here"])


def test_filter_and_empty_tables(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept = decontamination.drop_contaminated(spark, docs, corpus)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, t in enumerate(TEXTS) if not brute_force(t)[4]}
    none = spark.read.parquet(f"{corpus}/benchmark.parquet").limit(0)
    assert decontamination.contamination(docs, none).where("found.n_hit > 0").count() == 0
    assert decontamination.contamination(docs.limit(0), none).count() == 0
