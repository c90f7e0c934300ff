"""SimHash fingerprints and groups against plain brute force."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from rewardlens.llm import simhash
from tests.test_components import union_find


def plain_fingerprint(text, width=4):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_bits):
    links = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= max_bits]
    roots = union_find(links)
    return {p: roots.get(p, p) for p in prints}


def signed(value):
    return value - (1 << 64) if value >> 63 else value


@pytest.mark.parametrize("text", ["", None, "One", "a b c d", "A b C d e", "É x y \x1c z", "w " * 70_000,
                                  "line one\r\nline two\x0bline three and so on"])
def test_fingerprint(text):
    assert simhash.fingerprint((text or "").encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("max_bits,long_list", [(4, 1024), (4, 3), (3, 3), (2, 1024)])
def test_links_connect_what_near_pairs_connect(spark, max_bits, long_list):
    pick = random.Random(max_bits)
    prints = set()
    for _ in range(12):
        base = pick.getrandbits(64)
        for _ in range(12):
            prints.add(base)
            base ^= sum({1 << pick.randrange(64) for _ in range(pick.randint(1, max_bits + 2))})
    table = spark.createDataFrame([(signed(p),) for p in prints], "fp long")
    links = simhash.fingerprint_links(table, max_bits, long_list, sample=1).collect()
    got = union_find([(r.a % (1 << 64), r.b % (1 << 64)) for r in links])
    assert {p: got.get(p, p) for p in prints} == plain_components(prints, max_bits)


def test_groups_of_documents(spark, tmp_path):
    pick = random.Random(1)
    base = [f"w{pick.randrange(500)}" for _ in range(800)]
    rows = [(50, " ".join(base)), (51, " ".join(base)), (40, " ".join(base[:400] + ["new"] + base[401:])),
            (3, None), (2, ""), (1, " \n"), (60, "short one"), (61, "Short  ONE"), (62, "other words here now then")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, fp int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(spark, str(tmp_path)).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    roots = plain_components(set(prints.values()), 4)
    for i, p in prints.items():
        assert got[i] == (f"{p:016x}", min(j for j, q in prints.items() if roots[q] == roots[p]))
    kept = simhash.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {c for _, c in got.values()}


def test_null_ids_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "a b"), (None, "other text")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.near_duplicates(docs).collect())
    assert got == [(0, 0), (0, 4), (4, 4), (4, 4)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_filter_loses_no_text_of_a_repeated_id(spark):
    docs = spark.createDataFrame([(3, "one text"), (5, "one text"), (5, "another"), (6, "another"), (None, "one text")],
                                 "doc_id long, text string")
    kept = simhash.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "one text"), (3, "one text"), (5, "another"), (5, "one text")]
