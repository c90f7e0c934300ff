"""The monthly report on brands, receipt statuses and new users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.functions.columns import parse_decimal_text
from rewardlens.operators.relational import greatest_rows, with_rank
from rewardlens.plans import business, changes, users
from rewardlens.sources.exports import default_output_root, read_export
from rewardlens.sources.sinks import read_table, save_table

TOP_BRANDS = 5
COMPARED_STATUSES = ("FINISHED", "REJECTED")


def _answer(question: str, df: DataFrame, subject: str, value: str) -> DataFrame:
    return df.select(F.lit(question).alias("question"), F.col(subject).alias("subject"),
                     F.col(value).cast("double").alias("value")).dropna()


def stakeholder_report(spark: SparkSession, export_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring users and receipt statuses up to date, then answer six questions and save the answers.

    Brands: the top five by receipts in the last whole month and in the one
    before.  Statuses: finished against rejected receipts by mean spend and by
    items.  New users (created in the six months before): the brand with the
    most spend and that with the most receipts.  Ties keep all their subjects.
    """
    root = out_dir or default_output_root(spark, export_dir)
    current_users = users.upsert_users(spark, export_dir, out_dir)
    statuses = changes.apply_receipt_changes(spark, export_dir, out_dir).select(
        F.col("receipt_id").alias("_id"), F.col("rewards_receipt_status").alias("status"))
    receipts = read_export(spark, export_dir, "receipt_docs")
    periods = business.reporting_periods_of(receipts).first()

    answers = []
    if periods["anchor"] is not None:
        for month in ("recent", "previous"):
            scanned = business.scanned_between(receipts, periods[f"{month}_start"], periods[f"{month}_end"],
                                               hi_inclusive=False)
            answers.append(_answer(f"top_brands_{month}", business.receipts_per_code(scanned, include_null=False),
                                   "brand_code", "receipts"))
        cohort = (current_users.where(F.col("created_datetime") >= F.lit(periods["cohort_cutoff"]).cast("timestamp_ntz"))
                  .select("user_id", F.lit(1).alias("copies")))
        leaders = (_answer("cohort_spend", business.cohort_spend(receipts, cohort), "brand_code", "spend")
                   .unionByName(_answer("cohort_transactions", business.cohort_transactions(receipts, cohort),
                                        "brand_code", "receipts")))
        answers.append(greatest_rows(leaders, "question", "value"))
    per_status = (receipts.select("_id", "totalSpent", "purchasedItemCount").join(statuses, "_id")
                  .where(F.col("status").isin(*COMPARED_STATUSES)).groupBy("status")
                  .agg(business.exact_mean(parse_decimal_text("totalSpent")).alias("mean_spend"),
                       F.sum("purchasedItemCount").alias("total_items")))
    answers += [_answer(question, per_status, "status", question) for question in ("mean_spend", "total_items")]

    report = answers[0]
    for answer in answers[1:]:
        report = report.unionByName(answer)
    ranked = with_rank(report, ["question"], "value").where(F.col("rank") <= TOP_BRANDS)
    # The few rows left are shuffled into one file; coalesce(1) would rank all brand codes in that one task.
    save_table(ranked.select("question", "subject", "rank", "value").repartition(1), root, "stakeholder_report")
    return read_table(spark, root, "stakeholder_report")
