"""How many different users bought a brand in any run of days, from saved daily summaries.

A day's summary of a brand code is a sketch of its users.  Sketches of several
days merge into one in which a user counts once, so a period is answered
without going back to the receipts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.functions.columns import epoch_ms_to_ntz
from rewardlens.operators.items import items_column
from rewardlens.sources.exports import default_output_root, read_export
from rewardlens.sources.sinks import read_table, save_table

PERIODS = (7, 28, 90)
SUMMARIES = "brand_day_users"
# Sketches have 2^12 registers: about 1.6 % standard error.
REGISTERS = 12


def daily_users(receipts: DataFrame) -> DataFrame:
    """(day, brand_code, users): sketches of the users per UTC scan date and brand code; a NULL code is the whole day."""
    codes = F.array_compact(F.transform(items_column(receipts, ["brandCode"]), lambda item: item["brandCode"]))
    codes = F.array_append(F.array_distinct(F.coalesce(codes, F.array().cast("array<string>"))), F.lit(None).cast("string"))
    day = F.to_date(epoch_ms_to_ntz("dateScanned"))
    return (receipts.select(day.alias("day"), "userId", F.explode(codes).alias("brand_code")).where("day IS NOT NULL")
            .groupBy("day", "brand_code").agg(F.hll_sketch_agg("userId", F.lit(REGISTERS)).alias("users")))


def reach(summaries: DataFrame, periods: Sequence[int] = PERIODS) -> DataFrame:
    """(days, brand_code, approx_users) for periods of so many days that end with the latest summarised day."""
    latest = summaries.agg(F.max("day")).first()[0]
    age = F.date_diff(F.lit(latest).cast("date"), "day")
    inside = F.filter(F.array(*[F.lit(d) for d in periods]), lambda days: days > age)
    return (summaries.where("brand_code IS NOT NULL").select("brand_code", "users", F.explode(inside).alias("days"))
            .groupBy("days", "brand_code").agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users")))


def brand_reach(spark: SparkSession, export_dir: str, out_dir: str | None = None, periods: Sequence[int] = PERIODS) -> DataFrame:
    """Save each day's users per brand code, and estimate every brand's different users over the latest periods.

    Further periods need only the saved ``brand_day_users``: see ``reach``.
    """
    root = out_dir or default_output_root(spark, export_dir)
    save_table(daily_users(read_export(spark, export_dir, "receipt_docs")), root, SUMMARIES)
    return reach(read_table(spark, root, SUMMARIES), periods)
