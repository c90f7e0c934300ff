"""Dense, gap-free numbering over a total order, without a single-task sort.

A global ``row_number()`` window moves every row into one partition.  Here
the rows are range-partitioned on the order, sorted inside each range, and
tagged with (range id, position in range).  The tagged rows are written to
the reliable checkpoint directory first: range bounds are sampled, so the
pass that sums the ranges and the pass that numbers the rows must read the
very same materialised ranges.  Per-range totals (one row per range, a
bounded broadcast) give running offsets between ranges; a window within
each range gives the offset inside it.  Results therefore depend only on
the order, not on how the input happened to be partitioned, and a rerun
gives the same numbers.

``with_running_offsets`` generalises numbering to weighted rows: each row
gets the sum of the weights of all rows before it.  Numbering item lines
uses it at receipt level (weight = items on the receipt), so only small
key rows are range-partitioned and checkpointed, never the item rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ranges(df: DataFrame, num_ranges: int | None) -> int:
    if num_ranges is None:
        num_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, num_ranges)


def with_running_offsets(df: DataFrame, order: list[Column | str], weight: Column | str,
                         out_col: str, num_ranges: int | None = None) -> DataFrame:
    """Add ``out_col``: the sum of ``weight`` over all rows before this one in ``order``.

    ``order`` must be a total order.  The session needs a reliable
    checkpoint directory (see ``rewardlens.session.checkpoint_dir``).
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    w = F.col(weight) if isinstance(weight, str) else weight
    ranged = (df.withColumn("_w", w.cast("long"))
              .repartitionByRange(_ranges(df, num_ranges), *order_cols)
              .sortWithinPartitions(*order_cols))
    # monotonically_increasing_id puts the partition id in the upper 31 bits
    # and the row's position within the partition in the lower 33 bits.
    tagged = (ranged
              .withColumn("_range", F.spark_partition_id())
              .withColumn("_row_in_range",
                          F.monotonically_increasing_id()
                          - F.shiftleft(F.col("_range").cast("long"), 33)))
    tagged = tagged.checkpoint(eager=True)

    totals = tagged.groupBy("_range").agg(F.sum("_w").alias("_total"))
    before_range = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    range_offsets = totals.select(
        "_range", F.coalesce(F.sum("_total").over(before_range), F.lit(0)).alias("_range_offset"))
    before_row = (Window.partitionBy("_range").orderBy("_row_in_range")
                  .rowsBetween(Window.unboundedPreceding, -1))
    within = tagged.withColumn("_inner", F.coalesce(F.sum("_w").over(before_row), F.lit(0)))
    numbered = within.join(F.broadcast(range_offsets), "_range")
    return (numbered
            .withColumn(out_col, (F.col("_range_offset") + F.col("_inner")).cast("long"))
            .drop("_range", "_row_in_range", "_range_offset", "_inner", "_w"))


def with_dense_ids(df: DataFrame, order: list[Column | str], id_col: str,
                   num_ranges: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering the rows 1..N in ``order`` (which must be total)."""
    out = with_running_offsets(df, order, F.lit(1), "_before", num_ranges)
    return out.withColumn(id_col, F.col("_before") + 1).drop("_before")
