"""Running totals per key, however large one key is.

A window over a key puts all of its rows into one task, which fails for a key
that holds a third of the table.  Here the rows are range-partitioned by key
and order, so a large key spans several ranges; totals are taken within each
range, and what a key collected in earlier ranges is added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                        totals: dict[str, str], num_ranges: int | None = None) -> DataFrame:
    """Add ``seq`` (1, 2, ... per key) and, per output name in ``totals``, a column's running sum.

    ``keys`` and ``order`` together must be a total order, and keys must not
    be NULL.  Range bounds are sampled, so the ranges are checkpointed before
    they are read twice; the session needs a checkpoint directory.
    """
    ranges = num_ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(ranges, *keys, *order)
              .withColumn("_range", F.spark_partition_id()).checkpoint(eager=True))
    sums = {"seq": F.lit(1).cast("bigint"), **{name: F.col(c) for name, c in totals.items()}}

    so_far = Window.partitionBy("_range", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = ranged.select("*", *[F.sum(c).over(so_far).alias(f"_in_{name}") for name, c in sums.items()])

    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    per_range = ranged.groupBy("_range", *keys).agg(*[F.sum(c).alias(f"_all_{name}") for name, c in sums.items()])
    # Only the first key of a range can have begun in an earlier one, so this has one row a range at most.
    carried = per_range.select("_range", *keys, *[
        F.sum(f"_all_{name}").over(earlier).alias(f"_before_{name}") for name in sums]) \
        .where(F.col("_before_seq").isNotNull())
    joined = within.join(F.broadcast(carried), ["_range", *keys], "left")
    return joined.select(*df.columns, *[
        (F.col(f"_in_{name}") + F.coalesce(f"_before_{name}", F.lit(0))).alias(name) for name in sums])
