"""SentencePiece encoding by sampling segmentations without replacement, and decoding.

All ways to cut a text into pieces form a lattice, in which each way has the
product of its pieces' unigram probabilities.  Adding Gumbel noise to the
log-probability of every way and taking the k highest draws k different ways
without replacement (Kool et al., "Stochastic Beams and Where to Find Them").
The noise is never drawn for all ways.  As in A* sampling (Maddison et al.), a
queue holds sets of ways, each with the highest noisy value in it.  The best
set gives the next sample; what is left of it divides by the place where a way
first leaves the sample, and the highest value in each part follows from the
part's probability and from the sample's value, which bounds it.

Random numbers are hashes of the row's key, the sample and the place in the
text, so that a row gets the same samples in whatever task it is.  No piece
reaches across a word's end, so a lattice is built once for each different
word, and all texts of a slice are sampled side by side.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.llm.corpus import read_table, slices, text_or_empty
from rewardlens.llm.pieces import Numbers, Pieces, code_points, load_pieces, pre_tokens, utf8_length

SAMPLES = 2
# Texts sampled side by side have about this many bytes.
SIDE_BY_SIDE = 2 << 20
# Words are forgotten once their lattices have more edges than this.
MOST_EDGES = 8_000_000

ENCODED = "doc_id long, sample int, ids array<int>, log_prob double, log_inclusion double"


class Lattice:
    """The lattices of all words seen so far: places between characters, and pieces that lead on from them.

    The edges of place p are first[p] to first[p + 1], long pieces first.
    ``to`` is the place that an edge leads to, or -1 at the word's end.
    """

    def __init__(self, pieces: Pieces):
        self.pieces, self.words = pieces, Numbers()
        self.start = self.length = np.zeros(0, np.int64)  # of each word: its first place, its characters
        self.first = np.zeros(1, np.int64)
        self.to, self.piece, self.size = np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.int8)
        self.log_prob = np.zeros(0, np.float32)  # of an edge, once its place is reached

    def look_up(self, words: Iterable[str]) -> np.ndarray:
        """The words' numbers, after adding those that are new."""
        known = len(self.words)
        numbers = np.fromiter(map(self.words.__getitem__, words), np.int64)
        if len(self.words) > known:
            self._add(list(islice(self.words, known, None)))
        return numbers

    def _add(self, words: list[str]) -> None:
        pieces, chars = self.pieces, code_points("".join(words))
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        left = np.repeat(ends, sizes) - np.arange(len(chars))  # characters from here to the word's end
        order = np.argsort(left, kind="stable")  # places are numbered from the words' ends
        place = np.empty(len(chars) + 1, np.int64)
        place[order] = np.arange(len(chars))
        found = []
        at, node, size = np.arange(len(chars)), np.zeros(len(chars), np.int64), 0
        lacks = np.ones(len(chars), bool)
        while len(at):
            node = pieces.step(node, chars[at + size])
            some = np.flatnonzero(node >= 0)
            at, node, size = at[some], node[some], size + 1
            whole = np.flatnonzero(pieces.piece[node] >= 0)
            found.append((at[whole], np.full(len(whole), size), pieces.piece[node[whole]], pieces.log_prob[node[whole]]))
            if size == 1:
                lacks[at[whole]] = False
            some = np.flatnonzero(left[at] > size)
            at, node = at[some], node[some]
        lone = np.flatnonzero(lacks)  # their pieces are the negative code points
        found.append((lone, np.ones(len(lone), np.int64), -1 - chars[lone], utf8_length(chars[lone]) * pieces.byte_log_prob))
        at, size, piece, log_prob = (np.concatenate(x) for x in zip(*found[::-1]))
        source = place[at]
        by = np.argsort(source, kind="stable")
        at, source, size, log_prob = at[by], source[by], size[by], log_prob[by]
        first = np.concatenate(([0], np.cumsum(np.bincount(source, minlength=len(chars)))))
        to = np.where(left[at] > size, place[np.minimum(at + size, len(chars))], -1)
        # Log-probability of all ways from each place to the word's end; the last entry is the end itself.
        mass = np.zeros(len(chars) + 1)
        levels = np.concatenate(([0], np.cumsum(np.bincount(left)[1:])))
        for low, high in zip(levels[:-1].tolist(), levels[1:].tolist()):
            a, b = first[low], first[high]
            value, groups = log_prob[a:b] + mass[to[a:b]], first[low:high] - a
            top = np.maximum.reduceat(value, groups)
            rest = np.exp(value - np.repeat(top, np.diff(np.append(groups, b - a))))
            mass[low:high] = top + np.log(np.add.reduceat(rest, groups))
        log_prob = (log_prob + mass[to]) - mass[source]  # in this order, an only edge gets exactly 0
        self.start = np.concatenate((self.start, place[ends - sizes] + len(self.first) - 1))
        self.length = np.concatenate((self.length, sizes))
        self.to = np.concatenate((self.to, np.where(to >= 0, to + len(self.first) - 1, -1).astype(np.int32)))
        self.first = np.concatenate((self.first[:-1], first + len(self.size)))
        self.size = np.concatenate((self.size, size.astype(np.int8)))
        self.piece = np.concatenate((self.piece, piece[by].astype(np.int32)))
        self.log_prob = np.concatenate((self.log_prob, log_prob.astype(np.float32)))

    def choose(self, place: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """An edge from each place, by its probability."""
        edge, last = self.first[place], self.first[place + 1] - 1
        prob = np.exp(self.log_prob[edge])
        more = np.flatnonzero((chance >= prob) & (edge < last))
        rest, prob = chance[more], prob[more]
        while len(more):
            edge[more] += 1
            here, rest = edge[more], rest - prob
            prob = np.exp(self.log_prob[here])
            on = np.flatnonzero((rest >= prob) & (here < last[more]))
            more, rest, prob = more[on], rest[on], prob[on]
        return edge


def chances(seeds: np.ndarray, stream: int, at: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1 from hashes of a seed, a stream and a place (SplitMix64)."""
    x = seeds + (at.astype(np.uint64) * np.uint64(64) + np.uint64(stream + 1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54


class Sampler:
    """Draws samples for texts that aren't empty, side by side.

    A sample is an array over all characters of all texts: the edge that
    starts at a character, or -1.
    """

    def __init__(self, texts: list[str], seeds: np.ndarray, lattice: Lattice):
        self.lattice = lattice
        words = lattice.look_up(chain.from_iterable(map(pre_tokens, texts)))
        sizes = lattice.length[words]
        self.begins = np.cumsum(sizes) - sizes  # of each word, in characters
        self.places = lattice.start[words]
        self.ends = np.cumsum([len(t) + 1 for t in texts])
        self.starts = self.ends - [len(t) + 1 for t in texts]
        self.seeds = seeds

    def walk(self, took: np.ndarray, place: np.ndarray, at: np.ndarray, stream: int) -> None:
        """Choose edges from each place to its word's end, and note them in ``took``."""
        text = np.searchsorted(self.ends, at, "right")
        seeds, shift = self.seeds[text], self.starts[text]
        while len(at):
            edge = self.lattice.choose(place, chances(seeds, stream, at - shift))
            took[at] = edge
            place = self.lattice.to[edge]
            on = np.flatnonzero(place >= 0)
            at, place, seeds, shift = (at + self.lattice.size[edge])[on], place[on], seeds[on], shift[on]

    def leaving(self, took: np.ndarray, branch: np.ndarray, barred: list[set[int]], value: np.ndarray,
                alive: np.ndarray, stream: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where ways can leave a sample: the characters, each part's highest value, and the sample's log-probabilities.

        ``branch`` is the character where the sample left an earlier one, for
        which its text has ``barred`` edges; ways that leave before aren't in its set.
        """
        at = np.flatnonzero(took >= 0)
        if not len(at):
            return at, np.zeros(0), np.zeros(len(value))
        edge = took[at]
        log_prob = self.lattice.log_prob[edge].astype(np.float64)
        counts = np.diff(np.searchsorted(at, np.append(self.starts, len(took))))
        sums = np.cumsum(log_prob)
        first = np.cumsum(counts) - counts
        before = sums - log_prob - np.repeat((sums - log_prob)[np.minimum(first, len(at) - 1)], counts)
        totals = np.where(counts > 0, before[np.cumsum(counts) - 1] + log_prob[np.cumsum(counts) - 1], 0)
        with np.errstate(divide="ignore"):
            mass = before + np.log(-np.expm1(np.minimum(log_prob, 0)))
            for text in np.flatnonzero(alive & (branch >= 0)).tolist():
                i = np.searchsorted(at, branch[text])
                gone = np.exp(self.lattice.log_prob[list(barred[text] | {int(edge[i])})], dtype=np.float64).sum()
                low, high = self.lattice.first[[place := self._place(edge[i]), place + 1]]
                full = high - low == len(barred[text]) + 1
                mass[i] = before[i] + (-np.inf if full else np.log(max(1 - gone, 1e-300)))
            mass[at < np.repeat(branch, counts)] = -np.inf
            seeds = np.repeat(self.seeds, counts)
            noisy = mass - np.log(-np.log(chances(seeds, stream, at - np.repeat(self.starts, counts))))
            return at, -np.logaddexp(-np.repeat(value, counts), -noisy), totals

    def _place(self, edge: int) -> int:
        return int(np.searchsorted(self.lattice.first, edge, "right") - 1)

    def best(self, parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text, the highest value of all parts, and the sample and the index it comes from."""
        top, sample, index = (np.full(len(self.ends), x) for x in (-np.inf, 0, 0))
        for number, (at, values) in enumerate(parts):
            cuts = np.searchsorted(at, self.starts)
            has = np.flatnonzero(np.diff(np.append(cuts, len(at))) > 0)
            if not len(has):
                continue
            highest = np.maximum.reduceat(values, cuts[has])
            equal = np.flatnonzero(values == np.repeat(highest, np.diff(np.append(cuts[has], len(at)))))
            place = equal[np.searchsorted(equal, cuts[has])]
            better = highest > top[has]
            top[has[better]], sample[has[better]], index[has[better]] = highest[better], number, place[better]
        return top, sample, index

    def samples(self, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per sample: the edges taken, whether each text has such a sample, and its log-probability.

        Last come the values that the next samples would have, in place of edges.
        """
        n, total = len(self.ends), int(self.ends[-1]) if len(self.ends) else 0
        took = np.full(total, -1, np.int64)
        self.walk(took, self.places, self.begins, 0)
        value = -np.log(-np.log(chances(self.seeds, 1, np.full(n, (1 << 40)))))
        alive, branch, barred = np.ones(n, bool), np.full(n, -1), [set() for _ in range(n)]
        kept, parts = [], []
        for number in range(1, k + 1):
            at, values, log_prob = self.leaving(took, branch, barred, value, alive, 2 * number + 1)
            kept.append((took, branch, barred))
            parts.append((at, values))
            yield took, alive, log_prob
            value, sample, index = self.best(parts)
            if number == k:
                yield value, alive, log_prob
                return
            alive = value > -np.inf
            took, branch, barred = np.full(total, -1, np.int64), np.full(n, -1), [set() for _ in range(n)]
            place, begin = [], []
            chance = chances(self.seeds, 2 * number, np.full(n, (1 << 40)))
            for text in np.flatnonzero(alive).tolist():
                old, old_branch, old_barred = kept[sample[text]]
                ats, values = parts[sample[text]]
                values[index[text]] = -np.inf
                here = int(ats[index[text]])
                edge = int(old[here])
                barred[text] = {edge} | (old_barred[text] if here == old_branch[text] else set())
                low, high = self.lattice.first[[p := self._place(edge), p + 1]]
                odds = np.exp(self.lattice.log_prob[low:high], dtype=np.float64)
                odds[[e - low for e in barred[text]]] = 0
                chosen = int(min(np.searchsorted(np.cumsum(odds), chance[text] * odds.sum(), "right"), np.flatnonzero(odds)[-1]))
                took[self.starts[text]:here] = old[self.starts[text]:here]
                took[here], branch[text] = low + chosen, here
                if self.lattice.to[low + chosen] >= 0:
                    place.append(int(self.lattice.to[low + chosen]))
                    begin.append(here + int(self.lattice.size[low + chosen]))
            # Words after the one with the branch are drawn anew.
            text = np.searchsorted(self.ends, self.begins, "right")
            later = alive[text] & (self.begins > branch[text])
            self.walk(took, np.concatenate((np.array(place, np.int64), self.places[later])),
                      np.concatenate((np.array(begin, np.int64), self.begins[later])), 2 * number)


def piece_ids(took: np.ndarray, starts: np.ndarray, sampler: Sampler, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """A sample's piece ids, one text after another, and their number in each text."""
    at = np.flatnonzero(took >= 0)
    found = sampler.lattice.piece[took[at]]
    lone = found < 0
    sizes = np.ones(len(at), np.int64)
    sizes[lone] = utf8_length(-1 - found[lone])
    ids = np.repeat(found, sizes)
    if lone.any():
        chars = "".join(map(chr, (-1 - found[lone]).tolist())).encode("utf-8", "replace")
        ids[np.repeat(lone, sizes)] = np.frombuffer(chars, np.uint8).astype(np.int64) + pieces.first_byte
    ends = np.concatenate(([0], np.cumsum(sizes)))
    return ids.astype(np.int32), np.diff(ends[np.searchsorted(at, np.append(starts, len(took)))])


def encode(docs: DataFrame, pieces: Pieces, samples: int = SAMPLES, decoded: bool = False) -> DataFrame:
    """Up to ``samples`` different segmentations of every ``text``, seeded by ``doc_id``.

    Returns doc_id, sample (from 0), ids, log_prob (the segmentation's
    log-probability among all of its text) and log_inclusion (the log of its
    chance to be among the samples, given the next value).  A text with fewer
    segmentations gets as many rows; ways less likely than 1e-16 of their
    rivals don't count.  NULL and empty texts have one, without
    pieces.  Repeated rows get the same samples.  A NULL doc_id has a seed too.
    With ``decoded``, a last column ``text`` has what the ids decode to.  The
    task that made the ids decodes them, so that they needn't travel twice.
    """
    sent = docs.sparkSession.sparkContext.broadcast(pieces)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = None
        for part in slices(batches, "text", SIDE_BY_SIDE):
            texts, own = part.column("text").to_pylist(), sent.value
            if lattice is None or len(lattice.piece) > MOST_EDGES:
                lattice = Lattice(own)
            full = np.array([i for i, t in enumerate(texts) if t], np.int64)
            empty = pa.array([i for i, t in enumerate(texts) if not t], pa.int64())
            if len(empty):
                yield _rows(part.column("doc_id").take(empty), 0, np.zeros(0, np.int32), np.zeros(len(empty), np.int64),
                            np.zeros(len(empty)), np.zeros(len(empty)))
            if not len(full):
                continue
            sampler = Sampler([texts[i] for i in full], part.column("seed").to_numpy()[full].view(np.uint64), lattice)
            found = []
            for took, alive, log_prob in sampler.samples(samples):
                if took.dtype == np.int64:
                    found.append((*piece_ids(took, sampler.starts, sampler, own), alive, log_prob))
            following = took
            for number, (ids, counts, alive, log_prob) in enumerate(found):
                # Chance that a value with this log-probability exceeds the next sample's.
                with np.errstate(divide="ignore", over="ignore"):
                    inclusion = np.log(-np.expm1(-np.exp(log_prob - following)))
                yield _rows(part.column("doc_id").take(pa.array(full[alive])), number, ids, counts[alive],
                            log_prob[alive], inclusion[alive])

    def work_and_decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in work(batches):
            yield pa.RecordBatch.from_arrays([*rows.columns, texts_of(rows.column("ids"), sent.value)], [*rows.schema.names, "text"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id").alias("seed"),
                       text_or_empty().alias("text"))
    return rows.mapInArrow(work_and_decode, f"{ENCODED}, text string") if decoded else rows.mapInArrow(work, ENCODED)


def _rows(doc_id: pa.Array, sample: int, ids: np.ndarray, counts: np.ndarray, log_prob: np.ndarray,
          log_inclusion: np.ndarray) -> pa.RecordBatch:
    offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [doc_id, pa.array(np.full(len(doc_id), sample, np.int32)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)),
         pa.array(log_prob), pa.array(log_inclusion)], ["doc_id", "sample", "ids", "log_prob", "log_inclusion"])


def texts_of(ids: pa.ListArray, pieces: Pieces) -> pa.Array:
    """The text of each list of ids, NULL for NULL."""
    parts = pa.array(pieces.texts, pa.binary()).take(ids.values)
    joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, parts), b"")
    try:
        texts = pc.binary_slice(joined, 1).cast(pa.string())  # without the space that encoding puts first
    except pa.ArrowInvalid:  # ids that no text gives can end within a character
        return pa.array([pieces.decode(x.values.to_numpy()) if x.is_valid else None for x in ids], pa.string())
    return pc.if_else(ids.is_valid(), texts, None)


def decode(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """The rows of ``encoded`` with the ``text`` of their ``ids`` in their place; NULL ids give a NULL text."""
    sent = encoded.sparkSession.sparkContext.broadcast(pieces)
    others = [c for c in encoded.columns if c != "ids"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), texts_of(batch.column("ids"), sent.value)], [*others, "text"])

    schema = encoded.select(*others).schema.add("text", "string")
    return encoded.mapInArrow(work, schema)


def encoded_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Different segmentations of every document, for training with subword regularisation.

    ``text_sha1`` is the digest of the text that the ids decode to, to compare with the document's.
    """
    rows = encode(read_table(spark, corpus_dir, "documents"), load_pieces(), decoded=True)
    return rows.withColumn("text_sha1", F.sha1("text")).drop("text")


def encode_kept(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Different segmentations of the rows of ``docs``."""
    return encode(docs, load_pieces())
