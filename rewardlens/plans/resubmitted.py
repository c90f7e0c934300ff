"""Receipts that repeat an earlier scan of the same purchase.

Two receipts look alike if they share at least three item lines, and at least
half of the lines that either has.  A line that a receipt has twice counts
twice: its copies are numbered, so that lists become sets.

Only receipts that meet in a rare line are compared (prefix filtering).  Lines
are numbered from the rarest to the most common.  Sets that share enough also
share one of their first lines in that order, and lines of one receipt alone
can't be shared at all.  Receipts with the same lines are compared as one, so
even very many copies of a receipt cost one comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardlens.functions.columns import parse_decimal_text
from rewardlens.operators.dense_ids import with_dense_ids
from rewardlens.operators.items import items_column
from rewardlens.session import checkpoint_dir

LINE = ("barcode", "description", "finalPrice")
LEAST_SHARED = 3


def numbered_lines(receipts: DataFrame) -> Column:
    """Each item line as (line, copy); equal lines of a receipt differ in ``copy``."""
    # JSON leaves out missing fields, so missing and empty text stay apart.
    lines = F.array_sort(F.transform(items_column(receipts, LINE), lambda item: F.to_json(
        F.struct(*[item.getField(f).alias(f) for f in LINE]))))

    def numbered(all_lines: Column) -> Column:
        return F.transform(all_lines, lambda line, i: F.struct(
            line.alias("line"), (i - F.array_position(all_lines, line)).cast("int").alias("copy")))

    return F.transform(F.array(lines), numbered)[0]  # as an element, the list is parsed and sorted once


def line_sets(receipts: DataFrame) -> DataFrame:
    """(scan, n_lines, lines): the numbers of each receipt's lines that other receipts have too, rarest first.

    ``scan`` holds dateScanned, _id and userId, by which receipts are ordered.
    Receipts that can't look like any other are left out.
    """
    scan = F.struct("dateScanned", "_id", "userId").alias("scan")
    split = receipts.select(scan, numbered_lines(receipts).alias("lines")).where(F.size("lines") >= LEAST_SHARED)
    split = split.select("scan", F.size("lines").alias("n_lines"), F.explode("lines").alias("of")).select("scan", "n_lines", "of.*")
    common = split.groupBy("line", "copy").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    numbers = with_dense_ids(common, ["n", "line", "copy"], "number").drop("n").checkpoint()
    return (split.join(numbers, ["line", "copy"]).groupBy("scan", "n_lines")
            .agg(F.sort_array(F.collect_list("number")).alias("lines")).where(F.size("lines") >= least_shared()))


def least_shared() -> Column:
    """How many lines a receipt of ``n_lines`` must at least share with one that it looks like."""
    return F.greatest(F.lit(LEAST_SHARED), F.ceil(F.col("n_lines") / 2)).cast("int")


def alike_sets(sets: DataFrame) -> DataFrame:
    """(n_lines, lines, earlier): for each set, its look-alikes' earliest receipts as (less, scan), ``less`` being minus the shared lines.

    Only the earliest receipt for each number of shared lines is kept, so
    ``earlier`` is never longer than a receipt.
    """
    distinct = sets.groupBy("n_lines", "lines").agg(F.min("scan").alias("scan")).checkpoint()
    # Lines of one receipt alone would come first in the order, so they take up places.
    places = F.size("lines") - least_shared() + 1
    first = distinct.withColumn("first", F.slice("lines", F.lit(1), places)).withColumn("line", F.explode("first"))
    other = first.withColumnsRenamed({"n_lines": "other_n", "lines": "other_lines", "scan": "other_scan", "first": "other_first"})
    shared = F.size(F.array_intersect("lines", "other_lines"))
    pairs = (first.join(other, "line").where("other_n <= 2 * n_lines AND n_lines <= 2 * other_n")
             .where(F.col("line") == F.array_intersect("first", "other_first")[0])  # sets with several are met once
             .withColumn("shared", shared)
             .where((F.col("shared") >= LEAST_SHARED) & (F.col("shared") * 3 >= F.col("n_lines") + F.col("other_n"))))
    best = pairs.groupBy("n_lines", "lines", "shared").agg(F.min("other_scan").alias("other"))
    return best.groupBy("n_lines", "lines").agg(
        F.collect_list(F.struct((-F.col("shared")).alias("less"), F.col("other").alias("scan"))).alias("earlier"))


def resubmitted_receipts(receipts: DataFrame) -> DataFrame:
    """Every receipt with an earlier look-alike, and the one of these that shares most lines, then the earliest.

    Takes receipt documents.  ``same_user`` says whether both name the same
    user, and ``points_earned`` what the repeated scan earned.
    """
    checkpoint_dir(receipts.sparkSession)
    sets = line_sets(receipts).checkpoint()
    found = sets.join(alike_sets(sets).checkpoint(), ["n_lines", "lines"]).select(
        "scan", F.array_min(F.filter("earlier", lambda o: o["scan"] < F.col("scan"))).alias("original"))
    points = receipts.select(F.col("_id").alias("receipt_id"), parse_decimal_text("pointsEarned").alias("points_earned"))
    return (found.where("original IS NOT NULL").select(
        F.col("scan._id").alias("receipt_id"), F.col("original.scan._id").alias("original_id"),
        (-F.col("original.less")).cast("bigint").alias("shared_lines"),
        F.coalesce(F.col("scan.userId") == F.col("original.scan.userId"), F.lit(False)).alias("same_user"))
        .join(points, "receipt_id"))
