"""Packed sequences against the tokenizer itself, with checks of gaps, mixture and odd rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from rewardlens.llm.packing import END, load_tokenizer, pack, sequences

SCHEMA = "doc_id long, text string, source string, ids int"


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


def made_up(count):
    """Documents of a large source and two smaller ones."""
    pick = random.Random(7)
    letters = "ab cd éß 日 d's'll\n"
    texts = ["".join(pick.choices(letters, k=pick.choice((0, 5, 300, 4000)))) for _ in range(count)]
    odd = [None, "", " ", "x" * 50_000, "a <|endoftext|> b", "Café  ́x ΑΣ ΑΣ.", "\x1c  "]
    rows = [(i, text, pick.choice(("big", "big", "big", "s1", None)), 0) for i, text in enumerate(texts + odd)]
    return [*rows, rows[3], (None, "no id", "s1", 0)]


def check(rows, pieces, tokenizer, sequence):
    """Every id in one piece, and sequences without gaps that are full or as long as a power of two."""
    expected = Counter((i, *tokenizer.encode(text or "", add_special_tokens=False).ids, END) for i, text, *_ in rows)
    placed, found = defaultdict(int), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == placed[p.sequence_id] and p.length * 4 == len(p.ids) and p.length > 0
        placed[p.sequence_id] += p.length
        found[p.doc_id].append(p)
    full = [n for n in placed.values() if n == sequence]
    assert sorted(placed) == list(range(len(placed)))
    assert len(full) == sum(placed.values()) // sequence
    assert all(n & n - 1 == 0 for n in placed.values() if n < sequence)
    for doc_id, own in found.items():
        if sum(i == doc_id for i, *_ in rows) == 1:
            own.sort(key=lambda p: p.start)
            ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
            assert expected.pop((doc_id, *ids)) == 1
            assert {p.doc_tokens for p in own} == {len(ids)}
    assert all(n == 2 for n in expected.values())


@pytest.mark.parametrize("queues", [1, 256])
def test_every_id_lies_in_one_piece(spark, tokenizer, queues):
    rows = made_up(150)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    pieces = pack(docs, tokenizer, block=32, sequence=1024, most_queues=queues).collect()
    check(rows, pieces, tokenizer, 1024)
    assert sum(p.length for p in pieces if p.doc_id == 3) == 2 * next(p.doc_tokens for p in pieces if p.doc_id == 3)


@pytest.mark.parametrize("targets", [None, {"a": 0.25, "b": 0.25, "c": 0.5}])
def test_sequences_hold_the_target_proportions(spark, tokenizer, targets):
    pick = random.Random(3)
    sources = "a" * 200 + "b" * 100 + "c" * 60
    rows = [(i, "word " * pick.randrange(600), s, 0) for i, s in enumerate(sources)]
    rows.sort(key=lambda r: r[2])  # each task sees few sources
    pieces = pack(spark.createDataFrame(rows, SCHEMA).coalesce(3), tokenizer, targets, block=64).collect()
    total, held = Counter(), defaultdict(Counter)
    for p in pieces:
        total[p.queue] += p.length
        held[p.sequence_id][p.queue] += p.length
    shares = targets or {s: n / sum(total.values()) for s, n in total.items()}
    lasting = min(total[s] / shares[s] for s in shares) // 4096  # sequences until the first queue is empty
    assert lasting > 5
    for number in range(int(lasting) - 1):
        for source, share in shares.items():
            assert abs(held[number][source] - share * 4096) <= 4 * 64


def test_sequences_put_pieces_together(spark, tokenizer):
    docs = spark.createDataFrame(made_up(30), SCHEMA)
    pieces = pack(docs, tokenizer)
    whole = {r.sequence_id: r.ids for r in sequences(pieces).collect()}
    for p in pieces.collect():
        assert whole[p.sequence_id][4 * p.offset: 4 * (p.offset + p.length)] == p.ids


def test_empty_table_and_bad_shares(spark, tokenizer):
    docs = spark.createDataFrame(made_up(3), SCHEMA)
    assert pack(docs.limit(0), tokenizer).count() == 0
    with pytest.raises(ValueError, match="above 0"):
        pack(docs, tokenizer, {"big": 0.0})
