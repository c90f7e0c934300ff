"""Token counts by dynamic programming over a trie of pre-tokens.

The different pre-tokens of many texts go into one trie.  The best way to cut
a prefix into pieces doesn't depend on what follows, so its forward score is
computed once for all pre-tokens that share it.  The number of pieces at the
node where a pre-token ends is its token count, and a document's count is the
sum over its pre-tokens.  A trie is worked through one level at a time, all
nodes of a level side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.llm.corpus import read_table, slices, text_or_empty
from rewardlens.llm.pieces import Numbers, Pieces, code_points, load_pieces, pre_tokens, utf8_length

# Pre-tokens are forgotten once there are more than this.
MOST_WORDS = 1_000_000


def terminal_counts(words: list[str], pieces: Pieces) -> np.ndarray:
    """The number of pieces in the best segmentation of each word.

    Of equally good segmentations, the one with the fewest pieces counts.
    """
    chars = code_points("".join(words))
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    begins, counts = np.cumsum(sizes) - sizes, np.zeros(len(words), np.int64)
    alive, node = np.arange(len(words)), np.zeros(len(words), np.int64)  # words, and their nodes on this level
    score, pieces_so_far = [np.zeros(1)], [np.zeros(1, np.int64)]  # of each level's nodes
    # Pieces that may still be going on at each node: where they began, and their place in the vocabulary.
    level_of = at_node = place = np.zeros(0, np.int64)
    running, level = np.zeros(1, np.int64), 0
    while len(alive):
        keys, node = np.unique(node << 21 | chars[begins[alive] + level], return_inverse=True)
        parent, char = keys >> 21, keys & (1 << 21) - 1
        # Each child goes on with what runs at its parent, and begins a piece there.
        first = np.cumsum(running) - running
        many = running[parent]
        child = np.repeat(np.arange(len(keys)), many)
        old = np.arange(len(child)) + np.repeat(first[parent] - (np.cumsum(many) - many), many)
        child = np.concatenate((child, np.arange(len(keys))))
        level_of = np.concatenate((level_of[old], np.full(len(keys), level)))
        at_node = np.concatenate((at_node[old], parent))
        place = pieces.step(np.concatenate((place[old], np.zeros(len(keys), np.int64))), char[child])
        begun = place[-len(keys):]
        lacks = (begun < 0) | (pieces.piece[begun] < 0)  # characters without a piece are cut into bytes
        in_bytes = np.where(lacks, score[level][parent] + utf8_length(char) * pieces.byte_log_prob, -np.inf)
        fewest = np.where(lacks, pieces_so_far[level][parent] + utf8_length(char), np.iinfo(np.int64).max)
        on = np.flatnonzero(place >= 0)
        on = on[np.argsort(child[on], kind="stable")]
        child, level_of, at_node, place = child[on], level_of[on], at_node[on], place[on]
        whole = np.flatnonzero(pieces.piece[place] >= 0)
        value, number = np.empty(len(whole)), np.empty(len(whole), np.int64)
        for began in np.unique(level_of[whole]).tolist():
            own = np.flatnonzero(level_of[whole] == began)
            value[own] = score[began][at_node[whole[own]]] + pieces.log_prob[place[whole[own]]]
            number[own] = pieces_so_far[began][at_node[whole[own]]] + 1
        best = in_bytes.copy()
        np.maximum.at(best, child[whole], value)
        equal = value == best[child[whole]]
        fewest[best > in_bytes] = np.iinfo(np.int64).max
        np.minimum.at(fewest, child[whole[equal]], number[equal])
        score.append(best)
        pieces_so_far.append(fewest)
        running = np.bincount(child, minlength=len(keys))
        level += 1
        ends = sizes[alive] == level
        counts[alive[ends]] = fewest[node[ends]]
        alive, node = alive[~ends], node[~ends]
        if level >= pieces.longest:  # no piece reaches back so far
            score[level - pieces.longest] = pieces_so_far[level - pieces.longest] = None
    return counts


def token_counts(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """(doc_id, n_pre_tokens, n_tokens) for every row of ``docs`` (``doc_id``, ``text``).

    NULL and empty texts have no tokens.  Repeated rows stay repeated.
    """
    sent = docs.sparkSession.sparkContext.broadcast(pieces)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = Numbers(), np.zeros(0, np.int64)
        for part in slices(batches, "text"):
            if len(words) > MOST_WORDS:
                words, counts = Numbers(), counts[:0]
            parts = list(map(pre_tokens, part.column("text").to_pylist()))
            numbers = np.fromiter(map(words.__getitem__, chain.from_iterable(parts)), np.int64)
            counts = np.concatenate((counts, terminal_counts(list(islice(words, len(counts), None)), sent.value)))
            sizes = np.fromiter(map(len, parts), np.int64, len(parts))
            sums = np.concatenate(([0], np.cumsum(counts[numbers])))
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes), pa.array(sums[ends] - sums[ends - sizes])],
                ["doc_id", "n_pre_tokens", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")).mapInArrow(
        work, "doc_id long, n_pre_tokens long, n_tokens long")


def document_token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every document with its number of tokens, for planning training mixtures."""
    return token_counts(read_table(spark, corpus_dir, "documents"), load_pieces())
