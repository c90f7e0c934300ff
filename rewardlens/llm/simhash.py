"""Near-duplicate detection by SimHash and a byte-position inverted index.

A text's fingerprint has 64 bits: bit b is set when more than half of its
shingle hashes have bit b.  Fingerprints that differ in at most d bits differ
in at most d of their 8 bytes, so at least 8 - d bytes agree in place.

The inverted index therefore lists each distinct fingerprint under every
choice of 8 - d byte positions and the bytes there: a pair that reaches the
guaranteed number of matches meets in at least one list, and lists stay short
because their keys are long.  In a list, the bytes that a pair shares are
tallied, pairs below the guaranteed number are dropped, and the rest are
verified by their differing bits.  Copies of a text share one fingerprint and
cost nothing here.

A list may still grow large when a great many near copies agree in the same
bytes.  Such a list is divided: each fingerprint is listed again under every
value within half the distance of its other bytes.  Two fingerprints within
the distance have such a value in common, and no list of this kind can hold
more fingerprints than there are such values.  A sample only chooses which
lists are divided; the links found are the same either way.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.llm.corpus import read_table, slices, utf8
from rewardlens.operators.components import link_components
from rewardlens.session import checkpoint_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
# Lists longer than this are divided.
LONG_LIST = 1024
# One in so many fingerprints is sampled to find long lists.
SAMPLE = 64


def fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """SimHash of UTF-8 ``text`` over shingles of ``width`` words; 0 without words."""
    words = text.lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(width, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[last:].tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) for every row; fp is the fingerprint as a signed long."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = [fingerprint(x, width) for x in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8().alias("text")).mapInArrow(
        work, "doc_id long, fp long")


def _masks(max_bits: int) -> list[int]:
    """A bit mask for every choice of the byte positions that must agree, signed."""
    masks = [sum(0xFF << 8 * i for i in chosen) for chosen in combinations(range(8), 8 - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _listed(prints: DataFrame, max_bits: int) -> DataFrame:
    """(mask, bytes, fp): each fingerprint under every key of the inverted index."""
    masks = F.explode(F.array(*[F.lit(m).cast("long") for m in _masks(max_bits)]))
    return prints.select(masks.alias("mask"), "fp").select(
        "mask", F.col("fp").bitwiseAND(F.col("mask")).alias("bytes"), "fp")


def _divided(listed: DataFrame, max_bits: int) -> DataFrame:
    """Lists again, under all values within half the distance in the free bits."""
    reach = (max_bits + 1) // 2

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flips: dict[int, np.ndarray] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                masks, prints = (part.column(x).to_numpy() for x in ("mask", "fp"))
                near = []
                for m, p in zip(masks.tolist(), prints):
                    if m not in flips:
                        free = [b for b in range(64) if not m >> b & 1]
                        flips[m] = np.array([sum(1 << b for b in c) for n in range(reach + 1)
                                             for c in combinations(free, n)], np.uint64).view(np.int64)
                    near.append(flips[m] ^ p)
                sizes = list(map(len, near))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(masks, sizes)), pa.array(np.concatenate(near)), pa.array(np.repeat(prints, sizes))],
                    ["mask", "bytes", "fp"])

    return listed.mapInArrow(work, "mask long, bytes long, fp long")


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by one from each value to the least one it is connected to."""
    values, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a):]
    low = np.arange(len(values))
    while (low[a] != low[b]).any():
        least = np.minimum(low[a], low[b])
        np.minimum.at(low, low[a], least)
        np.minimum.at(low, low[b], least)
        while (low[low] != low).any():
            low = low[low]
    moved = low != np.arange(len(values))
    return values[moved], values[low[moved]]


def near_pairs(prints: np.ndarray, sizes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of one list, within ``max_bits``; the lists lie one after another in ``prints``."""
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(prints))  # entries from here to the list's end
    at, found = np.arange(len(prints)), []
    for step in range(1, int(sizes.max(initial=1))):
        at = at[left[at] > step]
        differ = prints[at] ^ prints[at + step]
        shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(1)
        pair = at[shared >= 8 - max_bits]
        pair = pair[np.bitwise_count(prints[pair] ^ prints[pair + step]) <= max_bits]
        found.append((prints[pair], prints[pair + step]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (prints[:0], prints[:0])


def _verified(lists: DataFrame, max_bits: int) -> DataFrame:
    """(a, b): links that connect whatever the pairs of the lists connect."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a = b = np.zeros(0, np.uint64)
        for batch in batches:
            column = batch.column("prints")
            found = near_pairs(column.flatten().to_numpy().view(np.uint64),
                               column.value_lengths().to_numpy(), max_bits)
            a, b = spanning_links(np.concatenate((a, found[0])), np.concatenate((b, found[1])))
            if len(a) > 1 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
                a = b = a[:0]
        yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return lists.mapInArrow(work, "a long, b long")


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, long_list: int = LONG_LIST,
                      sample: int = SAMPLE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` within ``max_bits`` bits.

    ``max_bits`` is 1 to 6.  Not every near pair gets a link of its own, but
    every near pair is connected by links.
    """
    key = ["mask", "bytes"]
    # Each row becomes many, so the few partitions that hold the fingerprints are spread first.
    prints = prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fp")
    some = prints.where(F.pmod(F.xxhash64("fp"), F.lit(sample)) == 0)
    long_keys = (_listed(some, max_bits).groupBy(*key).count()
                 .where(F.col("count") * sample > long_list).select(*key).checkpoint())
    listed = _listed(prints, max_bits)
    if not long_keys.isEmpty():
        listed, long_lists = (listed.join(long_keys, key, how) for how in ("left_anti", "left_semi"))
        listed = listed.union(_divided(long_lists, max_bits))
    lists = listed.groupBy(*key).agg(F.collect_list("fp").alias("prints")).where(F.size("prints") > 1)
    return _verified(lists.select("prints"), max_bits)


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fp, component_id) for every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``max_bits`` differing bits.  NULL and empty texts have fingerprint 0 and
    are linked like any other.  Repeated rows stay repeated; rows with a NULL
    doc_id get a component but never name one.  An empty table gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    found = fingerprints(docs, width).checkpoint()
    classes = found.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    linked = link_components(fingerprint_links(classes.select("fp"), max_bits))
    rooted = (classes.join(linked, classes["fp"] == linked["node"], "left")
              .select("fp", "first_id", F.coalesce("component", "fp").alias("root")).checkpoint())
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = rooted.join(named, "root").select("fp", "component_id").checkpoint()
    # Both sides are plain exchanges, so adaptive execution can split a fingerprint with very many copies.
    return found.join(members, "fp").select("doc_id", "fp", "component_id")


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest doc_id of its near-duplicate group."""
    return near_duplicates(read_table(spark, corpus_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """One document of each near-duplicate group of ``docs``: that with the smallest doc_id.

    Rows with a NULL doc_id all stay.  Rows that share a doc_id stay together
    if one of them does, so that no text is lost.
    """
    dropped = near_duplicates(docs).groupBy("doc_id").agg(
        F.bool_and(F.col("doc_id") != F.col("component_id")).alias("dropped")).where("dropped")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
