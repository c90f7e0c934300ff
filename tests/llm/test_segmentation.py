"""Sampled segmentations against all segmentations of short texts, and exact round trips."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rewardlens.llm import segmentation
from rewardlens.llm.pieces import load_pieces

TEXTS = ["the cat", "", None, " lead and trail ", "tabs\tand\nlines\r\n\n", "ü ▁ low line ▁▁x", "日本語 text 😀🦜 \x00", "a",
         "   ", "word" * 3000, "many words " * 20_000, "ñ" * 500]


@pytest.fixture(scope="module")
def pieces():
    return load_pieces()


def all_ways(text, pieces):
    """Each segmentation of a short text with its share of the probability."""
    known = {t.decode(): i for i, t in enumerate(pieces.texts) if i >= pieces.first_byte + 256 and t}
    score = {int(i): s for i, s in zip(pieces.piece, pieces.log_prob) if i >= 0}

    def ways(rest):
        if not rest:
            yield (), 0.0
        for size in range(1, len(rest) + 1):
            if rest[:size] in known:
                for after, value in ways(rest[size:]):
                    yield (known[rest[:size]], *after), value + score[known[rest[:size]]]

    found = dict(ways(" " + text))
    total = np.logaddexp.reduce(list(found.values()))
    return {ids: np.exp(v - total) for ids, v in found.items()}


def draw(text, n, k, pieces):
    """n independent draws of k samples: for each, the list of ids."""
    sampler = segmentation.Sampler([text] * n, np.arange(n, dtype=np.uint64) * np.uint64(7919), segmentation.Lattice(pieces))
    out = [[] for _ in range(n)]
    for took, alive, log_prob in sampler.samples(k):
        if took.dtype == np.int64:
            ids, counts = segmentation.piece_ids(took, sampler.starts, sampler, pieces)
            for i, own in enumerate(np.split(ids, np.cumsum(counts)[:-1])):
                if alive[i]:
                    out[i].append((tuple(own.tolist()), log_prob[i]))
    return out


def test_samples_follow_the_probabilities(pieces):
    ways = all_ways("hello it", pieces)
    draws = draw("hello it", 20_000, 3, pieces)
    first, second = Counter(d[0][0] for d in draws), Counter(d[1][0] for d in draws)
    for way, share in ways.items():
        # Without replacement: the second is drawn from what the first left.
        after = sum(p * share / (1 - p) for other, p in ways.items() if other != way)
        assert abs(first[way] / len(draws) - share) < 0.015
        assert abs(second[way] / len(draws) - after) < 0.015
    for found in draws:
        assert len({ids for ids, _ in found}) == 3
        assert all(abs(np.exp(value) - ways[ids]) < 1e-4 for ids, value in found)


def test_texts_with_few_segmentations_give_each_once(pieces):
    ways = all_ways("of", pieces)
    for found in draw("of", 50, len(ways) + 3, pieces):
        assert sorted(ids for ids, _ in found) == sorted(ways)


def test_round_trip_of_odd_texts(spark, pieces):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)] + [(None, "no id", 1), (0, "the cat", 1)],
                                 "doc_id long, text string, ids int")
    encoded = segmentation.encode(docs, pieces, 3)
    rows = segmentation.decode(encoded, pieces).collect()
    wanted = dict(enumerate(TEXTS)) | {None: "no id"}
    assert {r.doc_id for r in rows} == set(wanted)
    assert all(r.text == (wanted[r.doc_id] or "") for r in rows)
    assert all(r.log_prob <= 0 and r.log_inclusion <= 0 for r in rows)
    again = encoded.repartition(5).collect()
    assert sorted(map(str, encoded.collect())) == sorted(map(str, again))
    kinds = Counter((r.doc_id, tuple(r.ids)) for r in again)
    assert all(n == (2 if i == 0 else 1) for (i, _), n in kinds.items())
    assert segmentation.encode(docs.limit(0), pieces).count() == 0


def test_every_encoded_document_decodes_to_its_text(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = segmentation.encoded_documents(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows} == set(range(len(TEXTS)))
    assert all(r.text_sha1 == hashlib.sha1((TEXTS[r.doc_id] or "").encode()).hexdigest() for r in rows)


def test_texts_of_any_ids(pieces):
    byte = pieces.first_byte
    # Made up for the test: the second list ends within a character.
    ids = pa.array([[byte + 32, byte + 65], [byte + 32, byte + 0xC3], None, []], pa.list_(pa.int32()))
    assert segmentation.texts_of(ids, pieces).to_pylist() == ["A", "\ufffd", None, ""]
    assert segmentation.texts_of(ids[2:], pieces).to_pylist() == [None, ""]
    assert segmentation.texts_of(ids[:1], pieces).to_pylist() == ["A"]
