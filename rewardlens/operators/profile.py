"""How well a table's columns are filled: one scan, one aggregate, one row per column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_fill(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, rows, filled): rows of the table, and those where the column isn't NULL.

    All columns are counted in a single aggregate whose partial counts are
    merged on executors, then unpivoted to long form.
    """
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count(F.col(f"`{c}`")).alias(f"_n{i}") for i, c in enumerate(cols)])
    return wide.select(F.lit(table_name).alias("table_name"), F.col("_rows").alias("rows"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("filled"))
        for i, c in enumerate(cols)])).alias("p")).select("table_name", "p.column_name", "rows", "p.filled")


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, null_percent) for every column of ``df``.

    null_percent is 100 * NULL rows / rows, unrounded; NULL for an empty table.
    """
    return column_fill(df, table_name).select(
        "table_name", "column_name",
        F.try_divide((F.col("rows") - F.col("filled")) * F.lit(100.0), F.col("rows")).alias("null_percent"))
