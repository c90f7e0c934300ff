"""What receipts with a data-quality issue have in common.

A cause is a combination of values (status, month, known user, items) that
holds a fair part of an issue's receipts, and in which the issue is clearly
more frequent than without any one of its conditions.

Receipts are counted by user and values first, so that a very active user is a
few rows when users are looked up.  All combinations are sums of those counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.functions.columns import epoch_ms_to_ntz, month_start, parse_decimal_text
from rewardlens.operators.items import items_column
from rewardlens.sources.exports import read_export

CONDITIONS = ("status", "scan_month", "known_user", "has_items")
# A cause holds at least one in so many of the issue's receipts ...
PART = 20
# ... and with each of its conditions, the issue is at least so many times as frequent.
TIMES = (6, 5)


def issues() -> dict:
    """The conditions under which a receipt has each issue."""
    return {
        "bonus_mismatch": F.col("bonusPointsEarned").isNull() != F.col("bonusPointsEarnedReason").isNull(),
        "points_without_award_date": parse_decimal_text("pointsEarned").isNotNull() & F.col("pointsAwardedDate").isNull(),
        "no_purchase_date": F.col("purchaseDate").isNull(),
        "no_item_count": F.col("purchasedItemCount").isNull(),
    }


def issue_counts(receipts: DataFrame, users: DataFrame) -> DataFrame:
    """(issue, status, scan_month, known_user, has_items, receipts, affected) for every combination of all four values."""
    names = list(issues())
    has_items = F.coalesce(F.size(items_column(receipts, ["barcode"])) > 0, F.lit(False))
    per_user = (receipts.select(
        "userId", F.col("rewardsReceiptStatus").alias("status"), month_start(epoch_ms_to_ntz("dateScanned")).alias("scan_month"),
        has_items.alias("has_items"), *[has.alias(name) for name, has in issues().items()])
        .groupBy("userId", "status", "scan_month", "has_items")
        .agg(F.count(F.lit(1)).alias("receipts"), *[F.count_if(name).alias(name) for name in names]))
    known = users.select(F.col("_id").alias("userId")).where("userId IS NOT NULL").distinct().withColumn("known", F.lit(True))
    affected = F.explode(F.array(*[F.struct(F.lit(name).alias("issue"), F.col(name).alias("affected")) for name in names]))
    return (per_user.join(known, "userId", "left").withColumn("known_user", F.coalesce("known", F.lit(False)))
            .groupBy(*CONDITIONS).agg(F.sum("receipts").alias("receipts"), *[F.sum(name).alias(name) for name in names])
            .select(*CONDITIONS, "receipts", affected.alias("of")).select("of.issue", *CONDITIONS, "receipts", "of.affected"))


def causes(counts: DataFrame, part: int = PART, times: tuple[int, int] = TIMES) -> DataFrame:
    """The combinations of one to four values that stand out; columns that a combination doesn't set are NULL."""
    values = F.to_json(F.struct(*CONDITIONS))  # leaves out NULLs
    unset = F.grouping_id()
    groups = (counts.cube("issue", *CONDITIONS).agg(unset.alias("unset"), F.sum("receipts").alias("receipts"), F.sum("affected").alias("affected"))
              .where("unset < 16"))  # without those of all issues together
    # A NULL in a column that the combination does set is no value.
    given = [F.col(c).isNotNull() | (F.col("unset").bitwiseAND(1 << (3 - i)) != 0) for i, c in enumerate(CONDITIONS)]
    for one in given:
        groups = groups.where(one)
    groups = groups.withColumn("key", values).checkpoint()

    totals = groups.where("unset = 15").select("issue", F.col("affected").alias("all_affected"))
    frequent = groups.where("unset < 15 AND affected > 0").join(totals, "issue").where(F.col("affected") * part >= F.col("all_affected"))
    wider = F.array_compact(F.array(*[
        F.when(F.col(c).isNotNull(), F.to_json(F.struct(*[d for d in CONDITIONS if d != c]))) for c in CONDITIONS]))
    steps = frequent.withColumn("wider", F.explode(wider)).join(
        groups.select("issue", F.col("key").alias("wider"), F.col("receipts").alias("more"), F.col("affected").alias("more_affected")),
        ["issue", "wider"])

    def product(number: int, *names: str) -> F.Column:
        return F.lit(number).cast("decimal(2,0)") * F.col(names[0]).cast("decimal(18,0)") * F.col(names[1]).cast("decimal(18,0)")

    stands_out = product(times[1], "affected", "more") >= product(times[0], "more_affected", "receipts")
    return (steps.groupBy("issue", *CONDITIONS, "receipts", "affected").agg(F.bool_and(stands_out).alias("stands_out"))
            .where("stands_out").select("issue", *CONDITIONS, "receipts", "affected", (F.col("affected") / F.col("receipts")).alias("rate")))


def quality_issue_causes(spark: SparkSession, export_dir: str) -> DataFrame:
    """Trace four data-quality issues of receipts to the values that their receipts have in common."""
    return causes(issue_counts(read_export(spark, export_dir, "receipt_docs"), read_export(spark, export_dir, "user_docs")))
