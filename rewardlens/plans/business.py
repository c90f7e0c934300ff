"""Business questions over receipts, items and users.

Brand questions count *receipts* per item brand code.  Each receipt's
distinct codes are found inside its own row (see
``operators.items.receipt_codes``), so the count per code is a plain
partially-aggregated count: a hot code never lands whole in one task.
Scan-time windows are compared on the raw epoch column, so the bounds
reach the Parquet scan as pushed filters.

Cohort questions pre-aggregate item spend per (user, code) before joining
users, which removes the hot user's skew from the join: that user
contributes one row per code, not one row per item.  The join hashes the
cohort, one small row per user, and streams the rest past it, so no task
holds or sorts its share of the receipts' rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rewardlens.functions.columns import (
    PRICE,
    epoch_ms_to_ntz,
    month_start,
    ntz_to_epoch_ms,
    parse_decimal_text,
)
from rewardlens.operators.items import code_usage, explode_items, receipt_codes
from rewardlens.operators.relational import greatest_rows, with_rank
from rewardlens.sources.exports import read_export

DEFAULT_STATUSES = ("Accepted", "FINISHED", "REJECTED")
COHORT_CUTOFF = "2020-09-01 00:00:00"
SPEND = T.DecimalType(38, 2)


def _receipts(spark: SparkSession, export_dir: str) -> DataFrame:
    return read_export(spark, export_dir, "receipt_docs")


def scanned_between(receipts: DataFrame, lo, hi, hi_inclusive: bool) -> DataFrame:
    """Receipts with lo <= scan <= hi (or < hi), bounds as epoch literals."""
    lo_ms, hi_ms = ntz_to_epoch_ms(lo), ntz_to_epoch_ms(hi)
    scan = F.col("dateScanned")
    upper = scan <= hi_ms if hi_inclusive else scan < hi_ms
    return receipts.where((scan >= lo_ms) & upper)


def exact_mean(c) -> F.Column:
    """Mean as exact sum / count, so the result does not depend on row order."""
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


# --------------------------------------------------------------------------
# Latest scan and reporting periods
# --------------------------------------------------------------------------

def latest_scan(spark: SparkSession, export_dir: str) -> DataFrame:
    """The greatest scan time over all receipts (UTC wall time)."""
    return _receipts(spark, export_dir).agg(
        epoch_ms_to_ntz(F.max("dateScanned")).alias("latest_scan"))


def reporting_periods_of(receipts: DataFrame, months: int = 6) -> DataFrame:
    """Anchor, recent and previous month bounds and cohort cutoff, one row."""
    latest = receipts.agg(epoch_ms_to_ntz(F.max("dateScanned")).alias("latest_scan"))
    ts = F.col("latest_scan")
    anchor = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return latest.select(
        "latest_scan",
        anchor.alias("anchor"),
        F.timestamp_add("MONTH", F.lit(-1), anchor).alias("recent_start"),
        anchor.alias("recent_end"),
        F.timestamp_add("MONTH", F.lit(-2), anchor).alias("previous_start"),
        F.timestamp_add("MONTH", F.lit(-1), anchor).alias("previous_end"),
        F.timestamp_add("MONTH", F.lit(-months), anchor).alias("cohort_cutoff"),
    )


def reporting_periods(spark: SparkSession, export_dir: str, months: int = 6) -> DataFrame:
    """Reporting anchor (first day of the latest scan's month) and derived bounds."""
    return reporting_periods_of(_receipts(spark, export_dir), months)


# --------------------------------------------------------------------------
# Brands by receipts
# --------------------------------------------------------------------------

def receipts_per_code(receipts: DataFrame, include_null: bool = True) -> DataFrame:
    """(brand_code, receipts): distinct receipts having an item of each code."""
    return (receipt_codes(receipts, keep=[], include_null=include_null)
            .groupBy("brand_code").agg(F.count(F.lit(1)).alias("receipts")))


def brands_by_receipts(receipts: DataFrame, lo, hi, limit: int | None = None) -> DataFrame:
    """Receipts per item brand code scanned in the closed range [lo, hi].

    The NULL code is a group like any other.  Sorted by receipts
    descending, ties by code ascending with NULL last; ``limit`` keeps the
    top rows (a top-k, planned as TakeOrderedAndProject).
    """
    counts = receipts_per_code(scanned_between(receipts, lo, hi, hi_inclusive=True))
    ordered = counts.orderBy(F.col("receipts").desc(), F.col("brand_code").asc_nulls_last())
    return ordered if limit is None else ordered.limit(limit)


def brands_by_receipts_month(spark: SparkSession, export_dir: str,
                             lo: str = "2021-02-01 00:00:00",
                             hi: str = "2021-02-28 00:00:00") -> DataFrame:
    """Receipts per brand code in the February window, all codes, most first.

    The window is closed at midnight starting 28 February, so later scans
    on that day fall outside it.
    """
    return brands_by_receipts(_receipts(spark, export_dir), lo, hi)


def top_brands_previous_month(spark: SparkSession, export_dir: str,
                              lo: str = "2021-01-01 00:00:00",
                              hi: str = "2021-01-31 00:00:00", k: int = 5) -> DataFrame:
    """Top ``k`` brand codes by receipts in the January window, with position."""
    top = brands_by_receipts(_receipts(spark, export_dir), lo, hi, limit=k)
    pos = F.row_number().over(
        Window.orderBy(F.col("receipts").desc(), F.col("brand_code").asc_nulls_last()))
    return top.select(pos.cast("int").alias("position"), "brand_code", "receipts")


def brand_month_ranks(spark: SparkSession, export_dir: str) -> DataFrame:
    """Rank of every non-NULL brand code by receipts within each scan month."""
    receipts = _receipts(spark, export_dir).select(
        "_id", "rewardsReceiptItemList",
        month_start(epoch_ms_to_ntz("dateScanned")).alias("month"))
    per_month = (receipt_codes(receipts, keep=["month"], include_null=False)
                 .groupBy("month", "brand_code").agg(F.count(F.lit(1)).alias("receipts")))
    return with_rank(per_month, ["month"], "receipts")


def compare_brand_ranks(spark: SparkSession, export_dir: str, k: int = 5) -> DataFrame:
    """Recent month's top ``k`` codes against their rank in the month before.

    The month bounds come from a one-row aggregate that is collected and
    passed on as literals, so they are pushed into the receipt scan.
    """
    receipts = _receipts(spark, export_dir)
    bounds = reporting_periods_of(receipts).first()
    if bounds is None or bounds["anchor"] is None:
        return _empty_rank_comparison(spark)
    window = scanned_between(receipts, bounds["previous_start"], bounds["recent_end"],
                              hi_inclusive=False)
    recent_lo = ntz_to_epoch_ms(bounds["recent_start"])
    tagged = window.select(
        "_id", "rewardsReceiptItemList",
        (F.col("dateScanned") >= recent_lo).alias("is_recent"))
    counts = (receipt_codes(tagged, keep=["is_recent"], include_null=False)
              .groupBy("is_recent", "brand_code").agg(F.count(F.lit(1)).alias("receipts")))
    ranked = with_rank(counts, ["is_recent"], "receipts")
    recent = ranked.where("is_recent").where(F.col("rank") <= k).select(
        "brand_code", F.col("receipts").alias("recent_receipts"),
        F.col("rank").alias("recent_rank"))
    previous = ranked.where(~F.col("is_recent")).select(
        "brand_code", F.col("receipts").alias("previous_receipts"),
        F.col("rank").alias("previous_rank"))
    joined = recent.join(previous, "brand_code", "left")
    return joined.select(
        "brand_code", "recent_receipts", "recent_rank",
        F.coalesce("previous_receipts", F.lit(0)).cast("bigint").alias("previous_receipts"),
        "previous_rank",
        (F.col("previous_rank") - F.col("recent_rank")).cast("int").alias("rank_change"),
    ).orderBy("recent_rank", "brand_code")


def _empty_rank_comparison(spark: SparkSession) -> DataFrame:
    schema = ("brand_code string, recent_receipts bigint, recent_rank int, "
              "previous_receipts bigint, previous_rank int, rank_change int")
    return spark.createDataFrame([], schema)


# --------------------------------------------------------------------------
# Receipt status questions
# --------------------------------------------------------------------------

def _requested(spark: SparkSession, statuses: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(s,) for s in statuses], "status string")


def avg_spend_by_status(spark: SparkSession, export_dir: str,
                        statuses: Sequence[str] = DEFAULT_STATUSES) -> DataFrame:
    """Mean receipt spend per requested status; a status with no receipt gets NULL."""
    spent = parse_decimal_text("totalSpent")
    agg = (_receipts(spark, export_dir)
           .where(F.col("rewardsReceiptStatus").isin(list(statuses)))
           .groupBy(F.col("rewardsReceiptStatus").alias("status"))
           .agg(exact_mean(spent).alias("mean_spent")))
    return _requested(spark, statuses).join(F.broadcast(agg), "status", "left")


def avg_items_by_status(spark: SparkSession, export_dir: str,
                        statuses: Sequence[str] = DEFAULT_STATUSES) -> DataFrame:
    """Mean purchased item count per requested status."""
    agg = (_receipts(spark, export_dir)
           .where(F.col("rewardsReceiptStatus").isin(list(statuses)))
           .groupBy(F.col("rewardsReceiptStatus").alias("status"))
           .agg(exact_mean(F.col("purchasedItemCount")).alias("mean_items")))
    return _requested(spark, statuses).join(F.broadcast(agg), "status", "left")


def status_summary(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per status: receipts, mean spend, total and mean purchased items."""
    items = F.col("purchasedItemCount")
    return (_receipts(spark, export_dir)
            .groupBy(F.col("rewardsReceiptStatus").alias("status"))
            .agg(F.count(F.lit(1)).alias("receipts"),
                 exact_mean(parse_decimal_text("totalSpent")).alias("mean_spent"),
                 F.sum(items).alias("total_items"),
                 exact_mean(items).alias("mean_items")))


def compare_statuses(spark: SparkSession, export_dir: str,
                     a: str = "FINISHED", b: str = "REJECTED") -> DataFrame:
    """Which of two statuses has the greater mean spend, mean items and total items."""
    status = F.col("rewardsReceiptStatus")
    spent = parse_decimal_text("totalSpent")
    items = F.col("purchasedItemCount")

    def when_is(s, c):
        return F.when(status == s, c)

    one = (_receipts(spark, export_dir).where(status.isin(a, b)).agg(
        exact_mean(when_is(a, spent)).alias("ms_a"), exact_mean(when_is(b, spent)).alias("ms_b"),
        exact_mean(when_is(a, items)).alias("mi_a"), exact_mean(when_is(b, items)).alias("mi_b"),
        F.sum(when_is(a, items)).cast("double").alias("ti_a"),
        F.sum(when_is(b, items)).cast("double").alias("ti_b")))
    rows = F.explode(F.array(
        F.struct(F.lit("mean_spend").alias("metric"), F.col("ms_a").alias("value_a"),
                 F.col("ms_b").alias("value_b")),
        F.struct(F.lit("mean_items").alias("metric"), F.col("mi_a").alias("value_a"),
                 F.col("mi_b").alias("value_b")),
        F.struct(F.lit("total_items").alias("metric"), F.col("ti_a").alias("value_a"),
                 F.col("ti_b").alias("value_b")),
    ))
    long = one.select(rows.alias("r")).select("r.*")
    winner = (F.when(F.col("value_a") > F.col("value_b"), F.lit(a))
              .when(F.col("value_b") > F.col("value_a"), F.lit(b)))
    return long.select("metric", "value_a", "value_b", winner.alias("winner"))


def monthly_status_trend(spark: SparkSession, export_dir: str) -> DataFrame:
    """Receipts, mean spend and item counts per scan month and status."""
    items = F.col("purchasedItemCount")
    return (_receipts(spark, export_dir)
            .groupBy(month_start(epoch_ms_to_ntz("dateScanned")).alias("scan_month"),
                     F.col("rewardsReceiptStatus").alias("status"))
            .agg(F.count(F.lit(1)).alias("receipts"),
                 exact_mean(parse_decimal_text("totalSpent")).alias("avg_total_spent"),
                 exact_mean(items).alias("avg_purchased_item_count"),
                 F.sum(items).alias("total_purchased_items")))


# --------------------------------------------------------------------------
# User cohorts
# --------------------------------------------------------------------------

def cohort_rows(users: DataFrame, cutoff) -> DataFrame:
    """(user_id, copies): user rows created at or after ``cutoff``, counted per id."""
    return (users.where(F.col("createdDate") >= ntz_to_epoch_ms(cutoff))
            .groupBy(F.col("_id").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("copies")))


def _join_cohort(per_user: DataFrame, cohort: DataFrame, how: str) -> DataFrame:
    """Join rows per user to ``cohort``, of which alone a task keeps its share in memory."""
    return per_user.join(cohort.hint("shuffle_hash"), per_user["userId"] == cohort["user_id"], how)


def _spend_per_user_code(receipts: DataFrame) -> DataFrame:
    """Item spend per (userId, brand code), aggregated before any join."""
    items = explode_items(receipts.where(F.col("userId").isNotNull()),
                          ["brandCode", "finalPrice"], keep=["userId"])
    return (items.select("userId", F.col("item.brandCode").alias("brand_code"),
                         parse_decimal_text(F.col("item.finalPrice"), PRICE).alias("price"))
            .groupBy("userId", "brand_code").agg(F.sum("price").alias("spend")))


def cohort_spend(receipts: DataFrame, cohort: DataFrame) -> DataFrame:
    """Item spend per brand code among the users of ``cohort``, rounded once summed.

    A user counts as often as its ``copies`` in the cohort say.
    """
    per_user = _spend_per_user_code(receipts)
    joined = _join_cohort(per_user, cohort, "inner")
    weighted = F.col("spend").cast(PRICE) * F.col("copies").cast(T.DecimalType(9, 0))
    return joined.groupBy("brand_code").agg(F.round(F.sum(weighted), 2).cast(SPEND).alias("spend"))


def _most_spend_first(spend: DataFrame) -> DataFrame:
    return spend.orderBy(F.col("spend").desc_nulls_last(), F.col("brand_code").asc_nulls_last())


def cohort_brand_spend(spark: SparkSession, export_dir: str,
                       cutoff: str = COHORT_CUTOFF) -> DataFrame:
    """Item spend per code among users created on or after ``cutoff``.

    Repeated user rows multiply spend, as joining the un-deduplicated user
    table does; ``cohort_brand_spend_dedup`` removes that inflation.
    """
    cohort = cohort_rows(read_export(spark, export_dir, "user_docs"), cutoff)
    return _most_spend_first(cohort_spend(_receipts(spark, export_dir), cohort))


def cohort_brand_spend_dedup(spark: SparkSession, export_dir: str,
                             cutoff: str = COHORT_CUTOFF) -> DataFrame:
    """Item spend per code among cohort users, each user counted once."""
    cohort = cohort_rows(read_export(spark, export_dir, "user_docs"), cutoff).withColumn("copies", F.lit(1))
    return _most_spend_first(cohort_spend(_receipts(spark, export_dir), cohort))


def cohort_transactions(receipts: DataFrame, cohort: DataFrame) -> DataFrame:
    """Distinct receipts per brand code among the users of ``cohort`` (copies do not multiply)."""
    per_user = (receipt_codes(receipts.where(F.col("userId").isNotNull()), keep=["userId"])
                .groupBy("userId", "brand_code").agg(F.count(F.lit(1)).alias("n")))
    joined = _join_cohort(per_user, cohort, "left_semi")
    return joined.groupBy("brand_code").agg(F.sum("n").cast("bigint").alias("receipts"))


def cohort_brand_transactions(spark: SparkSession, export_dir: str,
                              cutoff: str = COHORT_CUTOFF) -> DataFrame:
    """Distinct receipts (transactions) per brand code among cohort users."""
    cohort = cohort_rows(read_export(spark, export_dir, "user_docs"), cutoff)
    return (cohort_transactions(_receipts(spark, export_dir), cohort)
            .orderBy(F.col("receipts").desc(), F.col("brand_code").asc_nulls_last()))


def cohort_brand_leaders(spark: SparkSession, export_dir: str,
                         cutoff: str = COHORT_CUTOFF) -> DataFrame:
    """The brand code(s) with the greatest cohort spend and the greatest transactions."""
    receipts = _receipts(spark, export_dir)
    cohort = cohort_rows(read_export(spark, export_dir, "user_docs"), cutoff)
    spend = cohort_spend(receipts, cohort).select(
        F.lit("spend").alias("measure"), "brand_code", F.col("spend").alias("value"))
    trans = cohort_transactions(receipts, cohort).select(
        F.lit("transactions").alias("measure"), "brand_code",
        F.col("receipts").cast(SPEND).alias("value"))
    named = spend.unionByName(trans).where(F.col("brand_code").isNotNull())
    return greatest_rows(named, "measure", "value")


def signup_cohort_activity(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per sign-up month: users, users with receipts, their receipts and spend."""
    users = (read_export(spark, export_dir, "user_docs")
             .groupBy(F.col("_id").alias("user_id"))
             .agg(F.min("createdDate").alias("createdDate")))
    per_user = (_receipts(spark, export_dir).where(F.col("userId").isNotNull())
                .groupBy(F.col("userId").alias("user_id"))
                .agg(F.count(F.lit(1)).alias("receipts"),
                     F.sum(parse_decimal_text("totalSpent")).alias("spend")))
    joined = users.join(per_user, "user_id", "left")
    return (joined.groupBy(month_start(epoch_ms_to_ntz("createdDate")).alias("signup_month"))
            .agg(F.count(F.lit(1)).alias("users"),
                 F.count("receipts").alias("active_users"),
                 F.coalesce(F.sum("receipts"), F.lit(0)).cast("bigint").alias("receipts"),
                 F.sum("spend").cast(T.DecimalType(28, 2)).alias("spend")))


def user_receipt_summary(spark: SparkSession, export_dir: str) -> DataFrame:
    """Every user id named on receipts: counts, spend, scan range, existence."""
    per_user = (_receipts(spark, export_dir).where(F.col("userId").isNotNull())
                .groupBy(F.col("userId").alias("user_id"))
                .agg(F.count(F.lit(1)).alias("receipts"),
                     F.count_if(F.col("rewardsReceiptStatus") == "FINISHED").alias("finished"),
                     F.sum(parse_decimal_text("totalSpent")).cast(T.DecimalType(28, 2))
                     .alias("total_spent"),
                     epoch_ms_to_ntz(F.min("dateScanned")).alias("first_scanned_datetime"),
                     epoch_ms_to_ntz(F.max("dateScanned")).alias("last_scanned_datetime")))
    known = read_export(spark, export_dir, "user_docs").select(
        F.col("_id").alias("user_id")).distinct().withColumn("_known", F.lit(True))
    joined = per_user.join(known, "user_id", "left")
    return joined.select("user_id", "receipts", "finished", "total_spent",
                         "first_scanned_datetime", "last_scanned_datetime",
                         F.coalesce("_known", F.lit(False)).alias("known_user"))


# --------------------------------------------------------------------------
# Brand spend by month and activity by state
# --------------------------------------------------------------------------

def brand_month_spend(spark: SparkSession, export_dir: str) -> DataFrame:
    """Receipts, item lines and item spend per scan month and item brand code.

    The spend counterpart of ``brand_month_ranks``.  Codes are exact text;
    items without a code are left out; unparseable prices are skipped in the
    sum, which is rounded at the end.
    """
    dated = _receipts(spark, export_dir).select(
        "rewardsReceiptItemList", month_start(epoch_ms_to_ntz("dateScanned")).alias("scan_month"))
    return code_usage(dated, ["scan_month"]).groupBy("scan_month", "brand_code").agg(
        F.sum("receipts").alias("receipts"), F.sum("items").alias("items"),
        F.round(F.sum(parse_decimal_text("price_text", PRICE)), 2).cast(SPEND).alias("spend"))


def state_receipt_activity(spark: SparkSession, export_dir: str) -> DataFrame:
    """Users with receipts, receipts, finished receipts and spend per user state.

    Receipts are first reduced to one row per user id (the hot user becomes
    one row), then joined to one row per user id of the user export, and
    summed per state; a NULL state is its own group.  Receipts whose user is
    missing from the export are left out (``orphan_users`` lists them).
    """
    per_user = (_receipts(spark, export_dir).where(F.col("userId").isNotNull())
                .groupBy(F.col("userId").alias("user_id"))
                .agg(F.count(F.lit(1)).alias("receipts"),
                     F.count_if(F.col("rewardsReceiptStatus") == "FINISHED")
                     .alias("finished_receipts"),
                     F.sum(parse_decimal_text("totalSpent")).alias("spend")))
    users = (read_export(spark, export_dir, "user_docs")
             .groupBy(F.col("_id").alias("user_id")).agg(F.max("state").alias("state")))
    joined = per_user.join(users, "user_id")
    return joined.groupBy("state").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("receipts").cast("bigint").alias("receipts"),
        F.sum("finished_receipts").cast("bigint").alias("finished_receipts"),
        F.sum("spend").cast(SPEND).alias("spend"))
