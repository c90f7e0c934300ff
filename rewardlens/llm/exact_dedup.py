"""Exact deduplication against a persistent digest index.

The index is a Parquet table of text digests, bucketed and sorted by digest,
in which each digest names the document that keeps its text.  A batch of new
documents is reduced to one row for each digest, deduplicated against the
index by a sort-merge anti-join that reads the index in place (only the new
digests move), and the digests that are new are appended.  Texts never leave
the scan: everything after it works on 32-byte digests.

A batch that is run again after a failure gets the same answer, because the
index then names the batch's own documents as keepers.
"""

from __future__ import annotations

import posixpath
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.llm.corpus import read_table, text_or_empty
from rewardlens.session import checkpoint_dir, scratch_path

# Runs of ASCII white space count as one space.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


@dataclass(frozen=True)
class DigestIndex:
    """A digest index at ``path``; ``table`` is its name in this session's catalog."""

    spark: SparkSession
    path: str
    buckets: int
    table: str

    @classmethod
    def open(cls, spark: SparkSession, path: str, buckets: int) -> DigestIndex:
        """Open the index at ``path``, or start one there with so many ``buckets``.

        An index keeps the number that it was started with, which lies beside its digests.
        """
        note = posixpath.join(path, "_buckets")
        try:
            buckets = spark.read.parquet(note).first()[0]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            spark.range(buckets, buckets + 1).write.parquet(note)
        table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(f"""
            CREATE TABLE {table} (digest BINARY, keep_id BIGINT) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS
            LOCATION '{path}'""")
        return cls(spark, path, buckets, table)

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, keepers: DataFrame) -> None:
        """Append the (digest, keep_id) rows whose digest the index lacks."""
        fresh = (keepers.select("digest", "keep_id").hint("merge")
                 .join(self.rows().select("digest").hint("merge"), "digest", "left_anti"))
        (fresh.repartition(self.buckets, "digest").write.mode("append").format("parquet")
         .bucketBy(self.buckets, "digest").sortBy("digest")
         .option("path", self.path).saveAsTable(self.table))
        self.spark.catalog.refreshTable(self.table)


def text_digest(name: str = "text") -> Column:
    """SHA-256 of the text after each run of white space became one space."""
    return F.unhex(F.sha2(F.regexp_replace(text_or_empty(name), WHITE_SPACE, " "), 256))


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Decide for every row of ``docs`` (``doc_id``, ``text``) whether it stays.

    Returns doc_id, digest, keep_id (the document that keeps the text: the one
    in the index, or else the smallest doc_id of this batch), copies (rows of
    this batch with the text) and kept.  NULL text counts as empty, and all
    empty texts are copies of each other.  Rows that repeat a doc_id with the
    same text share its decision.  A row with a NULL doc_id stays only if no
    row with an id has its text.  An empty table gives no rows.
    """
    checkpoint_dir(index.spark)
    digests = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest().alias("digest")).checkpoint()
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("copies")).checkpoint()
    index.add(groups)
    keepers = groups.select("digest", "copies").join(index.rows(), "digest").checkpoint()
    # Both sides are plain exchanges, so adaptive execution can split a text with very many copies.
    return digests.join(keepers, "digest").select(
        "doc_id", "digest", "keep_id", "copies", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index of this run, with as many buckets as shuffles have partitions."""
    return DigestIndex.open(spark, scratch_path(spark, "digest-index"),
                            int(spark.conf.get("spark.sql.shuffle.partitions")))


def exact_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every document with the document that keeps its text and the number of copies."""
    found = deduplicate(read_table(spark, corpus_dir, "documents"), new_index(spark))
    return found.select("doc_id", "keep_id", F.col("copies").alias("group_size"), "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """The rows of ``docs`` whose text no other document keeps.

    Rows with a NULL doc_id all stay.  Rows that share a doc_id stay together
    if one of them does, so that no text is lost.
    """
    dropped = deduplicate(docs, new_index(spark)).groupBy("doc_id").agg(F.bool_or("kept").alias("kept")).where("NOT kept")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
