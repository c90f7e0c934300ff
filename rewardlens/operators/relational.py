"""Relational building blocks shaped for skewed, large inputs.

* ``orphans``          rows whose key has no partner (a true anti join)
* ``pair_count``       |left JOIN right| without producing the pairs
* ``join_any_key``     equi-join on any of several keys, each pair once
* ``latest_by``        newest row per key as one combinable aggregate
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Child rows whose key equals no parent key; NULL keys are orphans too."""
    keys = parent.select(F.col(parent_key).alias("_pk")).where(F.col("_pk").isNotNull())
    return child.join(keys, child[child_key] == keys["_pk"], "left_anti")


def key_counts(df: DataFrame, key: Column | str, name: str = "_n") -> DataFrame:
    """Rows per non-NULL key as (``_k``, name); partially aggregated before the shuffle."""
    k = F.col(key) if isinstance(key, str) else key
    return (df.select(k.alias("_k")).where(F.col("_k").isNotNull())
            .groupBy("_k").agg(F.count(F.lit(1)).alias(name)))


def pair_count(left: DataFrame, left_key: Column | str,
               right: DataFrame, right_key: Column | str) -> DataFrame:
    """One row ``n``: the number of (left, right) pairs with equal non-NULL keys.

    Both sides are first reduced to one row per key, so a hot key costs one
    multiplication instead of a fan-out of pairs.
    """
    lc = key_counts(left, left_key, "_nl")
    rc = key_counts(right, right_key, "_nr")
    joined = lc.join(rc, "_k")
    return joined.agg(F.coalesce(F.sum(F.col("_nl") * F.col("_nr")), F.lit(0))
                      .cast("bigint").alias("n"))


def join_any_key(left: DataFrame, left_keys: Sequence[str], right: DataFrame,
                 right_key: str) -> DataFrame:
    """Pairs where ``right_key`` equals any of ``left_keys``, each pair once.

    A disjunctive ON clause plans as a nested-loop join.  Instead each left
    row is expanded to its distinct non-NULL key values and hash-joined, so
    a pair that matches on two keys still appears once.
    """
    keys = F.array_compact(F.array_distinct(F.array(*[F.col(k) for k in left_keys])))
    expanded = left.withColumn("_any_key", F.explode(keys))
    return expanded.join(right, expanded["_any_key"] == right[right_key], "inner").drop("_any_key")


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              values: Sequence[str]) -> DataFrame:
    """Per key, the ``values`` of the row that is greatest by ``order``.

    Written as ``max(struct(order..., values...))``: a combinable aggregate
    with map-side partial results, so even a key holding a third of all
    rows is reduced before the shuffle.  Ties on ``order`` go to the
    greatest values, which is deterministic.
    """
    packed = F.max(F.struct(*[F.col(c).alias(c) for c in [*order, *values]])).alias("_latest")
    return (df.groupBy(*keys).agg(packed)
            .select(*keys, *[F.col("_latest").getField(c).alias(c) for c in [*order, *values]]))


def with_rank(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Add ``rank``: 1 plus the group's rows whose ``value`` is strictly greater.

    Only the distinct values of a group are sorted, and joined back.  Counts
    have few of them: the number of different counts grows with the square
    root of what was counted.  Rows with a NULL group or value are left out.
    """
    per_value = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_rows"))
    greater = (Window.partitionBy(*groups).orderBy(F.col(value).desc())
               .rowsBetween(Window.unboundedPreceding, -1))
    ranks = per_value.select(
        *groups, value,
        (F.coalesce(F.sum("_rows").over(greater), F.lit(0)) + 1).cast("int").alias("rank"))
    return df.join(ranks, [*groups, value]).select(*df.columns, "rank")


def greatest_rows(df: DataFrame, group: str, value: str) -> DataFrame:
    """The rows that hold their group's greatest ``value``, ties included."""
    best = df.groupBy(group).agg(F.max(value).alias(value))
    return df.join(best, [group, value]).select(*df.columns)
