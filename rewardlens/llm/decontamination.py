"""Benchmark decontamination with an Aho-Corasick automaton.

Every run of 13 consecutive words of a benchmark item is a window; an item of
fewer words is one window.  One automaton over the windows of all items reads
each document's words once and reports every occurrence.  Words are numbered
by the benchmark's vocabulary first, so the automaton moves by words.

The automaton is built in each Python worker from the benchmark's texts, which
are sent there.  A benchmark above BLOCK_WORDS words is divided into blocks,
one pass over the documents for each, so that a worker never holds more.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.llm.corpus import annotated, read_table, text_or_empty
from rewardlens.llm.words import located, merged, words
from rewardlens.session import checkpoint_dir

WINDOW_WORDS = 13
BLOCK_WORDS = 200_000
# A document is contaminated when at least one in so many of its words is hit.
HIT_SHARE = 20

FOUND = """struct<n_words: long, items: array<string>,
    spans: array<struct<first_word: long, end_word: long, start: long, end: long>>>"""


def windows(text: bytes) -> Iterator[tuple[bytes, ...]]:
    """Each window of a benchmark text; none without words."""
    found = words(text)
    for i in range(max(min(len(found), 1), len(found) - WINDOW_WORDS + 1)):
        yield tuple(found[i:i + WINDOW_WORDS])


class Matcher:
    """The automaton over the windows of (item_id, text) rows."""

    def __init__(self, rows: list[tuple[str | None, bytes]]):
        items = defaultdict(set)
        for item, text in rows:
            for window in windows(text):
                items[window].add(item)
        self.numbers = {w: i for i, w in enumerate(sorted({w for x in items for w in x}), 1)}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, names in items.items():
            self.automaton.add_word(tuple(self.numbers[w] for w in window), (len(window), names))
        if items:
            self.automaton.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, hit runs of words as (first, end), and items with an occurring window."""
        found = words(text)
        runs: list[tuple[int, int]] = []
        names: set[str] = set()
        if self.numbers and found:
            get = self.numbers.get
            for last, (size, items) in self.automaton.iter(tuple([get(w, 0) for w in found])):
                runs.append((last + 1 - size, last + 1))
                names |= items
        return len(found), merged(runs), names - {None}


@lru_cache(maxsize=1)
def _matcher(rows) -> Matcher:
    """The automaton of a broadcast benchmark; a worker keeps the last one."""
    return Matcher(rows.value)


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[str | None, bytes]]]:
    """The benchmark's (item_id, text) rows in blocks of about ``block_words`` words."""
    rows = benchmark.select(F.col("item_id").cast("string").alias("item"), text_or_empty().alias("text"))
    # A word has at least one character and one space after it.
    total = rows.agg(F.sum(F.length("text") / 2 + 1)).first()[0] or 0
    count = max(1, math.ceil(total / block_words))
    for block in range(count):
        part = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == block)
        yield [(r.item, r.text.encode()) for r in part.toLocalIterator()]


def _pass(docs: DataFrame, block: list[tuple[str | None, bytes]], text: str) -> DataFrame:
    """One pass over the documents with the automaton of one block."""
    sent = docs.sparkSession.sparkContext.broadcast(block)

    def find(texts: list[bytes]) -> list[dict]:
        out = []
        for words_of in texts:
            count, runs, names = _matcher(sent).scan(words_of)
            spans = [dict(zip(("first_word", "end_word", "start", "end"), x)) for x in located(words_of, runs)]
            out.append({"n_words": count, "items": sorted(names), "spans": spans})
        return out

    return annotated(docs, find, FOUND, text)


def contamination(docs: DataFrame, benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(doc, found) for every row of ``docs``: the row, and which benchmark text it holds.

    ``found`` has n_words; items (item_ids with an occurring window); spans
    (runs of hit words with their word numbers and their character offsets in
    the original text; those of different blocks may overlap); n_hit (words
    that are hit); and contaminated.  NULL and empty texts have no words.
    Benchmark rows without words match nothing; windows of rows with a NULL
    item_id hit words but name no item; rows that share an item_id are one item.
    """
    rows = None
    for block in _blocks(benchmark, block_words):
        if rows is None:
            rows = _pass(docs, block, "text")
        else:  # written down first, so that automata of two blocks never share a worker
            checkpoint_dir(docs.sparkSession)
            rows = _pass(rows.checkpoint(), block, "doc.text").select("doc.doc", F.struct(
                "found.n_words", F.array_union("doc.found.items", "found.items").alias("items"),
                F.concat("doc.found.spans", "found.spans").alias("spans")).alias("found"))
    hit = F.array_distinct(F.flatten(F.transform(
        "found.spans", lambda s: F.sequence(s["first_word"], s["end_word"] - 1))))
    n_hit = F.size(hit).cast("long")
    return rows.select("doc", F.struct(
        "found.*", n_hit.alias("n_hit"),
        ((n_hit > 0) & (n_hit * HIT_SHARE >= F.col("found.n_words"))).alias("contaminated")).alias("found"))


def contaminated_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every document with its words that occur in benchmark windows, and whether they contaminate it."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    rows = contamination(docs, read_table(spark, corpus_dir, "benchmark"))
    return rows.select(
        "doc.doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.items"), ","), 256).alias("items_sha256"), "found.contaminated")


def drop_contaminated(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """The rows of ``docs`` that benchmark text doesn't contaminate."""
    rows = contamination(docs, read_table(spark, corpus_dir, "benchmark"))
    return rows.where("NOT found.contaminated").select("doc.*")
