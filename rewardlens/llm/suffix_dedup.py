"""Removing byte strings that repeat, by a radix sort of suffixes to a fixed depth.

A byte goes if it lies in a string of WINDOW bytes that also starts earlier.
Suffixes are sorted by their first WINDOW bytes only, most significant digit
first; suffixes that are equal to that depth form a group, and all but the
first of a group start a repeated string.

Digits are hashes, and a pass handles neighbouring suffixes together.  The
first digit of a suffix is the least hash of the GRAM bytes at any of its
places before the depth.  Neighbours mostly share it, since it comes from the
same place in the text, so there is one row for each such run.  The second
digit is the hash of all bytes that the run's windows cover:

* Runs equal in both digits are equal throughout, and only the first stays.
* Runs alone in their first digit have no repeated window at all.
* Only runs that share the first digit and not the second, at the edges of
  repeated passages, are divided and take the next pass.  There, the first
  digit is the hash of the bytes that all windows of a part have in common.
  The last pass has parts of a single window.

Texts are stored once by document for the later passes, which read them in
place and move digits only.

Repeats within a slice of texts are settled before anything moves, so a
passage that very many documents share sends a row for each slice, not for
each document.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.llm.corpus import read_table, slices, utf8
from rewardlens.llm.words import merged
from rewardlens.session import checkpoint_dir, scratch_path

WINDOW = 100
GRAM = 16
SLICE = 2 << 20
# Longer texts are cut; their pieces overlap so that no window is lost.
PIECE = 4 << 20

ODD = 0x9E3779B97F4A7C15
WRAP = (1 << 64) - 1
# Windows in a part of a run, in the passes after the first.
PARTS = (16, 4, 1)
# A digit row: ``n`` suffixes of document ``doc`` from byte ``begin`` on, and how far behind that the gram with the
# least hash is.  Rows with ``lead`` -1 are settled: they are ``n`` bytes to remove.
DIGITS = "first long, second long, doc long, begin long, n long, lead long"
FOUND = "doc long, begin long, n long, lead long"


class Hashes:
    """Hashes of any substring of ``data``: sums of random numbers for bytes, weighted by powers of an odd number."""

    values = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)
    powers = inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(self.powers) <= len(data):
            for name, base in (("powers", ODD), ("inverses", pow(ODD, -1, 1 << 64))):
                steps = np.full(max(len(data), SLICE) + 1, base & WRAP, np.uint64)
                steps[0] = 1
                setattr(Hashes, name, np.cumprod(steps, dtype=np.uint64))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[: len(data)], out=self.sums[1:])

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[begin]) * self.inverses[begin])


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def runs(hashes: Hashes, ends: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First digit, first suffix, number of suffixes and lead of each run; ``ends`` are the texts' ends."""
    none = (np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3)
    if total < WINDOW:
        return none
    places = np.arange(total - GRAM + 1)
    grams = hashes.of(places, places + GRAM)
    # The place is part of what is compared: the leftmost of equal grams wins, and is known afterwards.
    bits = np.uint64((1 << int(total).bit_length()) - 1)
    low = (grams & ~bits) | places.astype(np.uint64)
    width, reach = 1, WINDOW - GRAM + 1
    while width < reach:
        step = min(width, reach - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    at = (low & bits).astype(np.int64)
    starts = np.arange(len(at))
    text = np.searchsorted(ends, starts, "right")
    starts = starts[starts + WINDOW <= ends[np.minimum(text, len(ends) - 1)]]
    if not len(starts):
        return none
    at = at[starts]
    cut = np.flatnonzero(np.concatenate(([True], (np.diff(at) != 0) | (np.diff(starts) != 1))))
    return grams[at[cut]], starts[cut], np.diff(np.append(cut, len(at))), at[cut] - starts[cut]


def settle(first: np.ndarray, second: np.ndarray, doc: np.ndarray, begin: np.ndarray, n: np.ndarray,
           lead: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Digit rows of a slice: the first of equal runs, and for each document what the others cover."""
    order = np.lexsort((begin, doc, second, first))
    first, second, doc, begin, n, lead = (x[order] for x in (first, second, doc, begin, n, lead))
    again = np.concatenate(([False], (np.diff(first) == 0) & (np.diff(second) == 0))) if len(first) else np.zeros(0, bool)
    gone = np.flatnonzero(again)
    gone = gone[np.lexsort((begin[gone], doc[gone]))]
    own, low, high = doc[gone], begin[gone], begin[gone] + n[gone] + WINDOW - 1
    if len(gone):  # unite what touches; in a document, ends rise with the beginnings
        cut = np.flatnonzero(np.concatenate(([True], (np.diff(own) != 0) | (low[1:] > high[:-1]))))
        own, low, high = own[cut], low[cut], np.maximum.reduceat(high, cut)
    yield rows_of(DIGITS, *(x[~again] for x in (first, second, doc, begin, n, lead)))
    yield rows_of(DIGITS, mixed(own.astype(np.uint64)), np.zeros(len(own), np.uint64), own, low, high - low, np.full(len(own), -1))


def rows_of(schema: str, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], [x.split()[0] for x in schema.split(", ")])


def pieces(part: pa.RecordBatch, size: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """(doc, offset, bytes) of the texts, cut to ``size`` windows, in groups of about as many bytes."""
    group, held = [], 0
    for doc, text in zip(part.column("doc").to_pylist(), part.column("text").to_pylist()):
        for at in range(0, len(text), size):
            group.append((doc, at, text[at:at + size + WINDOW - 1]))
            held += len(group[-1][2])
            if held >= size:
                yield group
                group, held = [], 0
    if group:
        yield group


def first_pass(batches: Iterator[pa.RecordBatch], piece: int) -> Iterator[pa.RecordBatch]:
    """Both digits of all runs of whole texts."""
    for part in slices(batches, "text", SLICE):
        for group in pieces(part, piece):
            docs, offsets, texts = zip(*group)
            sizes = np.array(list(map(len, texts)))
            ends = np.cumsum(sizes)
            data = np.frombuffer(b"".join(texts), np.uint8)
            hashes = Hashes(data)
            first, begin, n, lead = runs(hashes, ends, len(data))
            text = np.searchsorted(ends, begin, "right")
            second = hashes.of(begin, begin + n + WINDOW - 1)
            yield from settle(first, second, np.array(docs)[text], begin + (offsets - (ends - sizes))[text], n, lead)


def next_pass(batches: Iterator[pa.RecordBatch], piece: int, width: int) -> Iterator[pa.RecordBatch]:
    """Both digits of the parts of each text's open runs; a part has ``width`` windows at most.

    Parts are counted from the gram with the least hash, so that equal windows
    are in equal parts.
    """
    for part in slices(batches, "text", SLICE):
        found = []
        for doc, text, opened in zip(part.column("doc").to_pylist(), part.column("text").to_pylist(), part.column("runs")):
            begin, n, lead = (opened.values.field(x).to_numpy() for x in ("begin", "n", "lead"))
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            starts, back = np.repeat(begin, n) + step, np.repeat(lead, n) - step  # from a window back to its gram
            cut = np.flatnonzero((step == 0) | (np.diff(back // width, prepend=-1) != 0))
            sizes, starts, back = np.diff(np.append(cut, len(back))), starts[cut], back[cut]
            for at in range(0, len(text), piece):
                own = np.flatnonzero((starts >= at) & (starts < at + piece))
                if len(own):
                    hashes = Hashes(np.frombuffer(text, np.uint8)[at:at + piece + WINDOW - 1])
                    low = starts[own] - at
                    common = low + back[own] % width  # where a full part's last window begins
                    found.append((hashes.of(common, common + WINDOW - width + 1), hashes.of(low, low + sizes[own] + WINDOW - 1),
                                  np.full(len(own), doc), starts[own], sizes[own], back[own]))
        if found:
            yield from settle(*map(np.concatenate, zip(*found)))


def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read sorted digit rows: what all but the first of equal runs cover, and which first runs stay open."""
    digits, run, passed = (None, None), None, True  # of the last first run, and whether it was passed on
    for batch in batches:
        first, second, doc, begin, n, lead = (batch.column(i).to_numpy() for i in range(6))
        if not len(first):
            continue
        settled = lead < 0
        new = np.concatenate(([(first[0], second[0]) != digits], (np.diff(first) != 0) | (np.diff(second) != 0)))
        heads, gone = np.flatnonzero(new & ~settled), np.flatnonzero(~new | settled)
        yield rows_of(FOUND, doc[gone], begin[gone], n[gone] + np.where(settled[gone], 0, WINDOW - 1), np.full(len(gone), -1))
        if not len(heads):
            continue
        same = np.diff(first[heads]) == 0  # neighbours that share the first digit only
        joins = digits[0] == first[heads[0]]
        if joins and not passed:
            yield rows_of(FOUND, *np.array(run).reshape(4, 1))
        opened = np.concatenate(([joins], same)) | np.concatenate((same, [False]))
        yield rows_of(FOUND, *(x[heads[opened]] for x in (doc, begin, n, lead)))
        last = heads[-1]
        digits, run, passed = (first[last], second[last]), [x[last] for x in (doc, begin, n, lead)], bool(opened[-1])


def _grouped(digits: DataFrame) -> DataFrame:
    """One pass: sort the digit rows, and write down what they show."""
    path = scratch_path(digits.sparkSession, "suffix-groups")
    (digits.repartition("first").sortWithinPartitions("first", "second", "doc", "begin")
     .mapInArrow(groups, FOUND).write.parquet(path))
    return digits.sparkSession.read.parquet(path)


def _stored(docs: DataFrame) -> DataFrame:
    """The texts as a table bucketed by ``doc``, which joins on ``doc`` read in place."""
    spark, name = docs.sparkSession, f"texts_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.repartition(buckets, "doc").write.format("parquet").bucketBy(buckets, "doc").sortBy("doc")
     .option("compression", "zstd").option("path", scratch_path(spark, "texts")).saveAsTable(name))
    return spark.table(name)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        rows = []
        for text, begins, ends in zip(part.column("text").to_pylist(), part.column("begins").to_pylist(), part.column("ends").to_pylist()):
            spans = merged(list(zip(begins or [], ends or [])))
            at, kept = 0, []
            for begin, end in spans:
                kept.append(text[at:begin])
                at = end
            rows.append((len(text), spans, b"".join([*kept, text[at:]])))
        spans = pa.array([[{"begin": a, "end": b} for a, b in r[1]] for r in rows],
                         pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([r[0] for r in rows], pa.int64()), spans,
                                          pa.array([r[2] for r in rows], pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])


def remove_repeats(docs: DataFrame, piece: int = PIECE) -> DataFrame:
    """(doc_id, n_bytes, spans, kept) for every row: the maximal runs of removed bytes, and the bytes left.

    Rows are in the order of doc_id; a window starts earlier in a row before,
    or further left in the same row.  NULL text is empty.  Rows that repeat a
    doc_id are ordered by their text, and rows with a NULL doc_id come last.
    Texts above ``piece`` bytes are hashed piece by piece, with the same result.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8().alias("text")).withColumn("doc", F.col("doc_id"))
    if not docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        docs = (docs.orderBy(F.col("doc_id").asc_nulls_last(), "text")
                .withColumn("doc", F.monotonically_increasing_id()).checkpoint())
    found = _grouped(docs.select("doc", "text").mapInArrow(lambda b: first_pass(b, piece), DIGITS))
    texts, removed = _stored(docs), found.where("lead < 0")
    for width in PARTS:
        opened = found.where("lead >= 0").groupBy("doc").agg(F.collect_list(F.struct("begin", "n", "lead")).alias("runs"))
        found = _grouped(texts.select("doc", "text").hint("merge").join(opened, "doc").select("doc", "text", "runs")
                         .mapInArrow(lambda b, width=width: next_pass(b, piece, width), DIGITS))
        removed = removed.union(found.where("lead < 0"))
    gone = removed.groupBy("doc").agg(F.collect_list(F.struct("begin", (F.col("begin") + F.col("n")).alias("end"))).alias("runs")).select(
        "doc", F.col("runs.begin").alias("begins"), F.col("runs.end").alias("ends"))
    return texts.hint("merge").join(gone, "doc", "left").select("doc_id", "text", "begins", "ends").mapInArrow(
        _cut, "doc_id long, n_bytes long, spans array<struct<begin: long, end: long>>, kept binary")


def repeated_strings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every document with the number of bytes that repeat earlier ones, and the digest of the rest."""
    rows = remove_repeats(read_table(spark, corpus_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda a, s: a + s["end"] - s["begin"])
    return rows.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
