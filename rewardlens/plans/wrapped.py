"""Recovering user documents from damaged exports whose documents run over several lines.

A file reads as its lines joined together, since its line breaks mean nothing.
The text is cut into blocks of equal length wherever lines end, and each task
looks for documents that begin in its block, with the next block at hand for
those that go on there.  A document is tried at every opening brace, because
damage before it may have left braces and quotes open.

Documents may be found within others.  The first one wins, and what begins
before its end isn't a document of its own.  How far earlier documents reach
is a running maximum, taken within each block and carried between blocks, so
one large file is worked on by many tasks.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rewardlens.operators.running import with_running_totals
from rewardlens.plans.users import exported_user
from rewardlens.session import checkpoint_dir
from rewardlens.sources.json_exports import USER_JSON_SCHEMA
from rewardlens.sources.sinks import read_table, save_table

# Document stores hold no longer documents.  Longer ones are rejected.
LONGEST = 16 << 20


def _not_json(constant: str) -> None:
    raise ValueError(f"{constant} isn't JSON")


DECODER = json.JSONDecoder(parse_constant=_not_json)


def documents_in(text: str, own: int) -> Iterator[tuple[int, int]]:
    """(begin, end) of every whole JSON object with a text ``_id.$oid`` that begins in the first ``own`` characters."""
    at = text.find("{")
    while 0 <= at < own:
        try:
            value, end = DECODER.raw_decode(text, at)
            identity = value.get("_id")
            if isinstance(identity, dict) and isinstance(identity.get("$oid"), str):
                yield at, end
        except (ValueError, RecursionError):
            pass
        at = text.find("{", at + 1)


def file_blocks(lines: DataFrame, size: int) -> DataFrame:
    """(file_name, block, place, text): the files' text, cut every ``size`` characters; ``place`` counts from the file's start."""
    lines = lines.select("file_name", "line_no", "line", F.length("line").alias("length")).where("length > 0")
    placed = with_running_totals(lines, ["file_name"], ["line_no"], {"upto": "length"})
    begin, upto = F.col("upto") - F.col("length"), F.col("upto")
    blocks = F.explode(F.sequence(F.floor(begin / size), F.floor((upto - 1) / size)))
    placed = placed.select("file_name", "line", begin.alias("begin"), "upto", blocks.alias("block"))
    place = F.greatest("begin", F.col("block") * size)
    length = F.least("upto", (F.col("block") + 1) * size) - place
    return placed.select("file_name", "block", place.alias("place"), F.substring(
        "line", (place - F.col("begin") + 1).cast("int"), length.cast("int")).alias("text"))


def running_max(found: DataFrame, value: Column, name: str, current: bool) -> DataFrame:
    """Add the greatest ``value`` of the file's rows so far, with or without the current row."""
    block = ["file_name", "block"]
    found = found.withColumn("_value", value)
    within = Window.partitionBy(*block).orderBy("begin").rowsBetween(Window.unboundedPreceding, 0 if current else -1)
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.groupBy(*block).agg(F.max("_value").alias("_most")).select(*block, F.max("_most").over(earlier).alias("_carried"))
    return (found.withColumn("_within", F.max("_value").over(within)).join(carried, block)
            .withColumn(name, F.greatest("_within", "_carried")).drop("_value", "_within", "_carried"))


def first_documents(found: DataFrame) -> DataFrame:
    """The documents that don't begin before the end of another one that counts."""
    found = running_max(found, F.col("end"), "reached", False)
    apart = F.coalesce(F.col("begin") >= F.col("reached"), F.lit(True))
    tangled = running_max(found, F.when(apart, F.col("begin")), "first", True)
    # Documents that overlap come together here; nearly always it's one with parts of itself.
    documents = F.sort_array(F.collect_list(F.struct("begin", "end", "document")))
    kept = F.aggregate(
        "documents", F.slice("documents", 1, 1),
        lambda kept, one: F.when(one["begin"] >= F.element_at(kept, -1)["end"], F.concat(kept, F.array(one))).otherwise(kept))
    return (tangled.groupBy("file_name", "first").agg(documents.alias("documents"))
            .select("file_name", F.explode(kept).alias("one")).select("file_name", "one.*"))


def recover_documents(lines: DataFrame, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Documents, and the text outside them, of files given as lines (``file_name``, ``line_no``, ``line``).

    The documents are (file_name, doc_no, begin, end, document): from a file's
    start, the next document is at the first ``{`` from which a whole JSON
    object runs whose ``_id.$oid`` is text, and the search goes on behind it.
    Places count characters from the file's start.  The other table is
    (file_name, begin, text).  Neither depends on where lines end.
    """
    checkpoint_dir(lines.sparkSession)
    blocks = file_blocks(lines, longest).checkpoint()

    def find(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        parts, start = parts.sort_values("place"), key[1] * longest
        text = "".join(parts["text"])
        rows = [(key[0], key[1], start + a, start + b, text[a:b])
                for a, b in documents_in(text, longest) if b - a <= longest]
        return pd.DataFrame(rows, columns=["file_name", "block", "begin", "end", "document"])

    ahead = blocks.where("block > 0").withColumn("block", F.col("block") - 1)
    found = blocks.union(ahead).groupBy("file_name", "block").applyInPandas(
        find, "file_name string, block long, begin long, end long, document string").checkpoint()
    documents = with_running_totals(first_documents(found), ["file_name"], ["begin"], {}).select(
        "file_name", F.col("seq").alias("doc_no"), "begin", "end", "document").checkpoint()

    def outside(key: tuple, parts: pd.DataFrame, inside: pd.DataFrame) -> pd.DataFrame:
        parts, start = parts.sort_values("place"), key[1] * longest
        text, rows, at = "".join(parts["text"]), [], 0
        for begin, end in [*sorted(zip(inside["begin"] - start, inside["end"] - start)), (len(text), 0)]:
            if begin > at:
                rows.append((key[0], start + at, text[at:begin]))
            at = max(at, end)
        return pd.DataFrame(rows, columns=["file_name", "begin", "text"])

    touched = documents.select("file_name", "begin", "end", F.explode(
        F.sequence(F.floor(F.col("begin") / longest), F.floor((F.col("end") - 1) / longest))).alias("block"))
    rejected = blocks.groupBy("file_name", "block").cogroup(touched.groupBy("file_name", "block")).applyInPandas(
        outside, "file_name string, begin long, text string")
    return documents, rejected


def salvage_wrapped_export(lines: DataFrame, out_dir: str) -> DataFrame:
    """Save and return the user documents of a damaged export whose documents run over several lines.

    Saves ``wrapped_users``, and the text outside documents as
    ``wrapped_export_quarantine``.  Repeated documents each give a row.
    """
    documents, rejected = recover_documents(lines)
    doc = F.from_json("document", USER_JSON_SCHEMA)
    save_table(documents.select("file_name", "doc_no", doc.alias("doc")).select(
        "file_name", "doc_no", *exported_user(F.col("doc"))), out_dir, "wrapped_users")
    save_table(rejected, out_dir, "wrapped_export_quarantine")
    return read_table(lines.sparkSession, out_dir, "wrapped_users")
