"""Fill-in-the-middle training texts: a text's middle moves to its end, behind markers.

Texts are cut as UTF-8 bytes, but cuts are chosen and reported in characters.
Only the multibyte characters are indexed: their places and the bytes that
they take beyond one.  Between them a character is a byte, so a cut is
converted by a binary search among them and one subtraction, and a text of
plain ASCII has an empty index.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.llm.corpus import read_table, slices, utf8

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
# Of 100 texts, about so many are rearranged, and so many of these begin with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20


class ByteIndex:
    """Converts between character and byte offsets of a UTF-8 text."""

    def __init__(self, raw: np.ndarray) -> None:
        self.bytes = np.flatnonzero(raw >= 0xC0)  # where multibyte characters begin
        lead = raw[self.bytes]
        self.excess = np.concatenate(([0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))))
        self.chars = self.bytes - self.excess[:-1]

    def to_bytes(self, chars: int) -> int:
        return chars + int(self.excess[np.searchsorted(self.chars, chars)])

    def to_chars(self, at: int) -> int:
        """The number of characters before byte ``at``, at which a character begins."""
        return at - int(self.excess[np.searchsorted(self.bytes, at)])


def token_cuts(raw: np.ndarray, index: ByteIndex) -> tuple[int, Callable[[int], int]]:
    """The number of tokens, and a function from a token's number to the byte where it begins.

    A token is a run of the letters A to Z and a to z, or any other character.
    """
    letter = np.zeros(len(raw) + 1, bool)
    lower = raw | 0x20
    letter[1:] = (lower >= 0x61) & (lower <= 0x7A)
    begins = np.flatnonzero(~(letter[1:] & letter[:-1]) & (raw & 0xC0 != 0x80))
    return len(begins), lambda n: int(begins[n]) if n < len(begins) else len(raw)


def character_cuts(raw: np.ndarray, index: ByteIndex) -> tuple[int, Callable[[int], int]]:
    """The number of characters, and a function from a character's number to the byte where it begins."""
    return len(raw) - int(index.excess[-1]), index.to_bytes


CUTS = {"tokens": token_cuts, "characters": character_cuts}


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers that depend on the seed and the document's id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i: i + 8], 16) for i in range(0, 32, 8)]


def rearranged(text: bytes, drawn: list[int], unit: str = "tokens") -> tuple[int, str, int | None, int | None, bytes]:
    """(units, form, characters of the prefix, characters of the middle, output) of one text."""
    raw = np.frombuffer(text, np.uint8)
    index = ByteIndex(raw)
    n, cut = CUTS[unit](raw, index)
    if not text or drawn[2] % 100 >= REARRANGED or any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    a, b = map(cut, sorted((drawn[0] % (n + 1), drawn[1] % (n + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    before = index.to_chars(a)
    if drawn[3] % 100 < SUFFIX_FIRST:
        form, parts = "spm", (SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)
    else:
        form, parts = "psm", (PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)
    return n, form, before, index.to_chars(b) - before, b"".join(parts)


def fill_in_middle(docs: DataFrame, seed: int = 1, unit: str = "tokens") -> DataFrame:
    """Rearrange each row of ``docs`` (``doc_id``, ``text``) for fill-in-the-middle training.

    Returns doc_id, n (the text's units), form, prefix_chars, middle_chars and
    output.  The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix
    first) or ``plain`` (as it was; without character counts).  Texts are cut
    at two places between units: ``tokens`` or ``characters``.

    Choices depend on ``seed`` and ``doc_id`` alone, so repeated rows give
    equal results.  NULL text counts as empty; empty texts and those that
    contain a marker stay plain.  Rows with a NULL doc_id share one draw.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            ids, texts = part.column("doc_id"), part.column("text").to_pylist()
            found = [rearranged(text, draws(i, seed), unit) for i, text in zip(ids.to_pylist(), texts)]
            n, form, before, middle, output = zip(*found) if found else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(before, pa.int64()),
                 pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8().alias("text")).mapInArrow(
        work, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that a row of ``fill_in_middle`` was made from."""
    parts = F.split(output, "<[PSM]>", -1)
    return (F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.col(output)))


def fill_in_middle_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every document's form and cuts, with digests of its rearranged text and of the text restored from that."""
    found = fill_in_middle(read_table(spark, corpus_dir, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored(), 256).alias("restored_sha256"))
