"""Token counts against a plain dynamic program over each pre-token."""

from __future__ import annotations

import random

import pytest

from rewardlens.llm import token_counts
from rewardlens.llm.pieces import load_pieces, pre_tokens

TEXTS = ["the cat sat", "", None, "  two  spaces ", "tab\there 日本 😀🦜", "thethethe " * 9000, "x" * 3000, "▁", "ñandú Übermut"]


@pytest.fixture(scope="module")
def pieces():
    return load_pieces()


def plain_count(word, known, byte_score):
    """(score, pieces) of the best segmentation of ``word``."""
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        ways = [(best[i][0] + known[word[i:end]], -best[i][1] - 1) for i in range(max(0, end - 20), end) if word[i:end] in known]
        if word[end - 1] not in known:
            size = len(word[end - 1].encode())
            ways.append((best[end - 1][0] + size * byte_score, -best[end - 1][1] - size))
        score, count = max(ways)
        best.append((score, -count))
    return best[-1][1]


def test_counts_equal_a_plain_program(spark, pieces):
    score = {int(i): s for i, s in zip(pieces.piece, pieces.log_prob) if i >= 0}
    known = {t.decode(): score[i] for i, t in enumerate(pieces.texts) if i in score}
    pick = random.Random(2)
    texts = TEXTS + ["".join(pick.choices("theandiñ 日x\n", k=pick.randint(1, 60))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    for row in token_counts.token_counts(docs, pieces).collect():
        parts = pre_tokens(texts[row.doc_id] or "")
        assert row.n_pre_tokens == len(parts)
        assert row.n_tokens == sum(plain_count(w, known, pieces.byte_log_prob) for w in parts), texts[row.doc_id]
    assert token_counts.token_counts(docs.limit(0), pieces).count() == 0
