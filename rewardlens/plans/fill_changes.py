"""When receipt item fields stopped, started or changed being filled.

One scan counts items and filled values for each day and field.  The days of a
field are then split into periods of steady share, by dynamic programming over
the daily counts: a change must explain the counts better by more than its price.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.functions.columns import epoch_ms_to_ntz
from rewardlens.functions.items import ITEM_FIELDS
from rewardlens.operators.items import explode_items
from rewardlens.sources.exports import read_export

# What another period costs, in twice the logarithm of the likelihood.
PRICE = 20.0
# Splits whose costs differ by less are ties.
TIE = 1e-6


def daily_fill(receipts: DataFrame) -> DataFrame:
    """(field, day, items, filled): per UTC scan date, the items on its receipts and those with the field."""
    fields = [raw for raw, _, _ in ITEM_FIELDS]
    items = explode_items(receipts, fields, keep=[F.to_date(epoch_ms_to_ntz("dateScanned")).alias("day")])
    wide = items.where("day IS NOT NULL").groupBy("day").agg(
        F.count(F.lit(1)).alias("items"), *[F.count(F.col("item")[raw]).alias(raw) for raw in fields])
    counts = F.explode(F.array(*[F.struct(F.lit(raw).alias("field"), F.col(raw).alias("filled")) for raw in fields]))
    return wide.select("day", "items", counts.alias("count")).select("count.field", "day", "items", "count.filled")


def period_costs(items: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """The cost of periods with these totals: minus twice the log-likelihood of their share."""
    def term(part: np.ndarray) -> np.ndarray:
        return part * np.log(np.where(part > 0, part, 1) / items)

    return -2 * (term(filled) + term(items - filled))


def change_days(items: np.ndarray, filled: np.ndarray, price: float = PRICE) -> list[int]:
    """The first day of each period but the first, in the cheapest split; ties go to fewer, then earlier changes."""
    all_items, all_filled = (np.concatenate(([0], np.cumsum(x))) for x in (items, filled))
    costs, splits = np.array([-price]), [()]  # of the days before each day
    for end in range(1, len(items) + 1):
        ways = costs + price + period_costs(all_items[end] - all_items[:end], all_filled[end] - all_filled[:end])
        near = np.flatnonzero(ways <= ways.min() + TIE)
        best = min(((*splits[i], i) for i in near.tolist()), key=lambda split: (len(split), split))
        costs = np.append(costs, ways[best[-1]])
        splits.append(best)
    return list(splits[-1][1:])


def find_changes(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day").reset_index(drop=True)
    starts = change_days(days["items"].to_numpy(), days["filled"].to_numpy())
    bounds = [0, *starts, len(days)]
    totals = [days.iloc[a:b][["filled", "items"]].sum() for a, b in zip(bounds, bounds[1:])]
    shares = [t["filled"] / t["items"] for t in totals]
    return pd.DataFrame({"field": days["field"].iloc[:1].repeat(len(starts)).to_numpy(), "change_date": days["day"].iloc[starts].to_numpy(),
                         "share_before": shares[:-1], "share_after": shares[1:]})


def field_fill_changes(spark: SparkSession, export_dir: str) -> DataFrame:
    """Each day on which an item field's share of filled values changed for good, with the shares before and after.

    A field whose share never changed gives no row.  An empty string is filled.
    """
    return daily_fill(read_export(spark, export_dir, "receipt_docs")).groupBy("field").applyInPandas(
        find_changes, "field string, change_date date, share_before double, share_after double")
