"""Packing documents into training sequences with a steady mixture of sources.

Every source has a queue of its documents' token ids.  The queues are served
by deficit round-robin: in each round a queue earns its share of one sequence,
and gives tokens in blocks once it has earned a whole block.  What it earned
beyond that is carried to later rounds.  The stream of blocks is cut into
sequences without gaps, so every sequence holds the target proportions to
within a block or so for each source, until queues run empty.

What a queue has given after any number of rounds follows from its totals
alone.  Tasks therefore place their documents independently: each needs only
how many tokens of a queue lie in the tasks before it.
"""

from __future__ import annotations

import os
import posixpath
import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rewardlens.llm.corpus import read_table, slices, text_or_empty
from rewardlens.session import scratch_path

SEQUENCE = 4096
# This id follows each document.
END = 2
# A queue gives tokens in blocks of so many.
BLOCK = 128
# What a queue earns in a round is counted in this part of a token.
UNIT = 1 << 16
# If there are more sources than this, they share so many queues.
MOST_QUEUES = 256
# So many words are remembered: those that came first, which are mostly the common ones.
MOST_PARTS = 500_000
# Words of these characters are made of runs that don't depend on each other.  The apostrophe isn't
# among them, nor the sign that special tokens begin with.
COMMON = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ0-9\n!-&(-/:;=-@\[-`{-~]*")
LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
RUN = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+|[0-9]+|[^A-Za-zÀ-ÖØ-öø-ÿ0-9\n]+")


def runs(word: str) -> list[str]:
    """Split a word of common characters between letters, digits and signs, as tokenizers do."""
    return RUN.findall(word) if COMMON.fullmatch(word) else [word]


def chosen(ids: np.ndarray, sizes: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the numbered parts one after another, and where each part begins and ends."""
    begins, sizes = (np.cumsum(sizes) - sizes)[numbers], sizes[numbers]
    ends = np.concatenate(([0], np.cumsum(sizes)))
    return ids[np.repeat(begins - ends[:-1], sizes) + np.arange(ends[-1])], ends


class Encoder:
    """Token ids of texts.  Texts are split where no token goes on, and common words are encoded once."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer, self.merges = tokenizer, tokenizer.model
        in_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.alphabet = {ord(c): in_bytes(c)[0][0] for c in map(chr, range(0xC0, 0x100))}
        self.parts: dict[str, list[int]] = {}  # of runs in words
        self.words, self.ids, self.sizes = pa.array([], pa.string()), np.zeros(0, "<u4"), np.zeros(0, np.int64)

    def part_ids(self, part: str) -> list[int]:
        """The ids of a run.  Letters need nothing of the tokenizer but its merges."""
        found = self.parts.get(part)
        if found is None:
            found = ([x.id for x in self.merges.tokenize(part.lower().translate(self.alphabet))] if LETTERS.fullmatch(part)
                     else self.tokenizer.encode(part, add_special_tokens=False).ids)
            if len(self.parts) < MOST_PARTS:
                self.parts[part] = found
        return found

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and the number of ids of each."""
        split = pc.split_pattern(texts, " ")
        words = split.flatten().dictionary_encode()
        known = pc.index_in(words.dictionary, value_set=self.words)
        fresh = words.dictionary.filter(known.is_null())
        found = [list(chain.from_iterable(map(self.part_ids, runs(word)))) for word in fresh.to_pylist()]
        ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(found), "<u4")))
        sizes = np.concatenate((self.sizes, np.fromiter(map(len, found), np.int64, len(found))))
        numbers = known.fill_null(-1).to_numpy().astype(np.int64)
        numbers[numbers < 0] = len(self.words) + np.arange(len(fresh))
        if len(self.words) < MOST_PARTS:
            self.words, self.ids, self.sizes = pa.concat_arrays([self.words, fresh]), ids, sizes
        ids, ends = chosen(ids, sizes, numbers[words.indices.to_numpy()])
        return ids, np.diff(ends[np.cumsum(split.value_lengths().to_numpy())], prepend=0)


@dataclass(frozen=True)
class Schedule:
    """Where the tokens of each queue go.  ``earned`` is in units for each round."""

    totals: np.ndarray
    earned: np.ndarray
    block: int = BLOCK
    sequence: int = SEQUENCE

    @classmethod
    def of(cls, totals: list[int], shares: list[float], block: int = BLOCK, sequence: int = SEQUENCE) -> Schedule:
        rates = np.array(shares) / sum(shares) * sequence * UNIT
        return cls(np.array(totals, np.int64), np.maximum(rates.astype(np.int64), 1), block, sequence)

    def given(self, rounds: np.ndarray) -> np.ndarray:
        """Tokens that each queue has given after so many rounds: a row for each number, a column for each queue."""
        size = UNIT * self.block
        return np.minimum(self.totals, rounds[:, None] * self.earned // size * self.block)

    def runs(self, queue: int, first: int, count: int) -> Iterator[tuple[int, int, int]]:
        """(begin, end, place): where ``count`` tokens of a queue from its ``first`` on lie in the stream."""
        blocks = np.arange(first // self.block, (first + count - 1) // self.block + 1)
        rounds = ((blocks + 1) * self.block * UNIT - 1) // self.earned[queue]
        before, after = self.given(rounds), self.given(rounds + 1)
        # Within a round, the queues give one after another.
        shift = after[:, :queue].sum(1) + before[:, queue:].sum(1) - before[:, queue]
        new = np.flatnonzero(np.diff(shift, prepend=-1))
        begins = np.maximum(blocks[new] * self.block, first).tolist()
        yield from zip(begins, [*begins[1:], first + count], (shift[new] + begins).tolist())

    def tail(self) -> list[int]:
        """Where sequences begin behind the last full one: their lengths are powers of two, so none is padded."""
        total = int(self.totals.sum())
        at, starts = total // self.sequence * self.sequence, []
        while at < total:
            starts.append(at)
            at += 1 << (total - at).bit_length() - 1
        return [*starts, total]

    def pieces(self, queue: int, first: int, count: int, tail: list[int]) -> Iterator[tuple[int, int, int, int]]:
        """(start, length, sequence, offset) of each piece of a document with tokens ``first`` to ``first + count``."""
        for begin, end, place in self.runs(queue, first, count):
            while begin < end:
                if place < tail[0]:
                    number, offset = divmod(place, self.sequence)
                    room = self.sequence - offset
                else:
                    later = bisect(tail, place)
                    number, offset = tail[0] // self.sequence + later - 1, place - tail[later - 1]
                    room = tail[later] - place
                length = min(end - begin, room)
                yield begin - first, length, number, offset
                begin, place = begin + length, place + length


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Read a tokenizer file on the Spark driver."""
    return Tokenizer.from_file(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def queued_ids(docs: DataFrame, tokenizer: Tokenizer, most_queues: int = MOST_QUEUES) -> DataFrame:
    """(doc_id, queue, part, before, n_tokens, ids): each document's ids, and its place among its queue's in its task."""
    source = F.coalesce(F.col("source").cast("string"), F.lit(""))
    if docs.select(source).distinct().limit(most_queues + 1).count() > most_queues:
        source = F.pmod(F.xxhash64(source), F.lit(most_queues)).cast("string")
    sent = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taken, part = Counter(), TaskContext.get().partitionId()
        for batch in slices(batches, "text"):
            ids, sizes = sent.value(batch.column("text"))
            ids, sizes, before = np.insert(ids, np.cumsum(sizes), END), sizes + 1, []
            for queue, n in zip(batch.column("queue").to_pylist(), sizes.tolist()):
                before.append(taken[queue])
                taken[queue] += n
            ends = np.concatenate(([0], np.cumsum(4 * sizes))).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("queue"), pa.array([part] * len(sizes), pa.int32()),
                 pa.array(before, pa.int64()), pa.array(sizes), packed],
                ["doc_id", "queue", "part", "before", "n_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), source.alias("queue"), text_or_empty().alias("text")) \
        .mapInArrow(work, "doc_id long, queue string, part int, before long, n_tokens long, ids binary")


def pack(docs: DataFrame, tokenizer: Tokenizer, targets: dict[str, float] | None = None, block: int = BLOCK,
         sequence: int = SEQUENCE, most_queues: int = MOST_QUEUES) -> DataFrame:
    """Cut all documents (``doc_id``, ``source``, ``text``) into pieces and place them in sequences.

    Returns doc_id, queue, start (the document's ids before the piece), length,
    doc_tokens, sequence_id, offset and ids (unsigned 32-bit, little-endian).
    Every id, with the end id of each document, lies in exactly one piece, and
    sequences have no gaps: all are full but the last few, whose lengths are
    powers of two.

    ``targets`` gives sources their shares of each sequence, above 0; those not
    named get their share of all tokens.  Sources whose queue is empty leave
    their room to the others.

    The tokenizer must be one that lower-cases text and drops its white space.
    NULL text counts as empty, which leaves the end id; a NULL source is a
    source of its own.  Repeated rows are packed each time, and NULL ids stay
    NULL.  An empty table gives no pieces.  The ids wait in a folder under the
    checkpoint directory, which is needed as long as the result is.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "packing")
    path, carried_path = posixpath.join(folder, "ids"), posixpath.join(folder, "carried")
    queued_ids(docs, tokenizer, most_queues).write.parquet(path)
    queued = spark.read.parquet(path)
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (queued.groupBy("queue", "part").agg(F.sum("n_tokens").alias("n"))
     .select("queue", "part", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("carried"))
     .write.parquet(carried_path))
    # Read back, its size is known: Spark sends it to all tasks if small, and else joins by part.
    carried = spark.read.parquet(carried_path)
    totals = {r.queue: r.n for r in carried.groupBy("queue").agg(F.sum("n").alias("n")).orderBy("queue").collect()}
    numbers, everything = {queue: i for i, queue in enumerate(totals)}, sum(totals.values())
    shares = [(targets or {}).get(queue, n / everything) for queue, n in totals.items()]
    if any(share <= 0 for share in shares):
        raise ValueError("shares must be above 0: every document is packed")
    schedule = Schedule.of(list(totals.values()), shares or [1.0], block, sequence)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = schedule.tail()
        for batch in slices(batches, "ids"):
            rows, pieces, ids = [], [], []
            columns = (batch.column(c).to_pylist() for c in ("queue", "first", "n_tokens"))
            for i, (queue, first, n) in enumerate(zip(*columns)):
                held = batch.column("ids")[i].as_buffer()
                for piece in schedule.pieces(numbers[queue], first, n, tail):
                    rows.append(i)
                    pieces.append(piece)
                    ids.append(held.slice(4 * piece[0], 4 * piece[1]))
            kept = batch.select(["doc_id", "queue", "n_tokens"]).take(pa.array(rows, pa.int64()))
            start, length, number, offset = np.array(pieces, np.int64).reshape(-1, 4).T.copy()
            yield pa.RecordBatch.from_arrays(
                [kept.column(0), kept.column(1), pa.array(start), pa.array(length), kept.column(2),
                 pa.array(number), pa.array(offset), pa.array(map(bytes, ids), pa.binary())],
                ["doc_id", "queue", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return queued.join(carried, ["queue", "part"]).select(
        "doc_id", "queue", (F.col("carried") + F.col("before")).alias("first"), "n_tokens", "ids").mapInArrow(
        work, "doc_id long, queue string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def sequences(pieces: DataFrame) -> DataFrame:
    """(sequence_id, ids): the packed pieces put together."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence and a checksum of its ids."""
    return pack(read_table(spark, corpus_dir, "documents"), load_tokenizer()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
