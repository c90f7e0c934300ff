"""Removal of repeated strings against brute force over all windows."""

from __future__ import annotations

import hashlib
import random

import pytest

from rewardlens.llm import suffix_dedup


def brute_force(rows):
    seen, out = set(), {}
    for doc, text in rows:
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(data[i:i + 100])
        spans = sum(i - 1 not in gone for i in gone)
        kept = bytes(b for i, b in enumerate(data) if i not in gone)
        out[doc] = (len(data), len(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def texts():
    pick = random.Random(6)

    def own(n):
        return "".join(pick.choices("abcdefgh é", k=n))

    passages = [own(n) for n in (100, 101, 130, 250, 900, 99, 85)]
    rows = [(0, None), (1, ""), (2, "x" * 99), (3, "a" * 100), (4, "a" * 350), (5, "ab" * 300), (6, "é" * 80)]
    for i in range(10, 90):
        parts = [own(pick.randint(0, 300)) if pick.random() < 0.5 else pick.choice(passages)[pick.randint(0, 20):] for _ in range(5)]
        rows.append((i, "".join(parts)))
    base = rows[-1][1] + own(2000)
    rows += [(90 + i, base[: 300 * i] + "edit" + base[300 * i + pick.randint(0, 6):]) for i in range(7)]
    return rows


@pytest.fixture()
def corpus(spark, tmp_path):
    rows = [(*r, 1) for r in random.Random(1).sample(texts(), len(texts()))]
    spark.createDataFrame(rows, "doc_id long, text string, doc int").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_equals_brute_force(spark, corpus):
    got = {r.doc_id: tuple(r)[1:] for r in suffix_dedup.repeated_strings(spark, corpus).collect()}
    assert got == brute_force(texts())


def test_long_texts_in_pieces(spark, corpus):
    rows = suffix_dedup.remove_repeats(spark.read.parquet(f"{corpus}/documents.parquet"), piece=700).collect()
    assert {r.doc_id: hashlib.sha256(r.kept).hexdigest() for r in rows} == {i: x[3] for i, x in brute_force(texts()).items()}


def test_null_ids_repeated_rows_and_empty_tables(spark):
    text = "".join(random.Random(3).choices("abcdef", k=300))
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (4, "other")], "doc_id long, text string")
    rows = suffix_dedup.remove_repeats(docs).collect()
    assert sorted((r.doc_id or 0, len(r.kept)) for r in rows) == [(0, 0), (4, 0), (4, 5), (4, 300)]
    assert suffix_dedup.remove_repeats(docs.limit(0)).count() == 0
