"""Comparison of a Spark result with that of a SQL statement: columns, types, rows, and order where the SQL sets one."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import re

import duckdb

from rewardlens.sources.exports import EXPORT_TABLES, export_path

# What the SQL engine calls Spark's types, where the names differ in more than case.
TYPES = {"string": "VARCHAR", "bigint": "BIGINT", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP",
         "timestamp": "TIMESTAMP WITH TIME ZONE"}
# An ORDER BY that ends the statement, and so sets the order of its rows.
LAST_ORDER = re.compile(r"\bORDER BY ([^()]+?)(\s+LIMIT \d+)?$")


def duckdb_rows(export_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in EXPORT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{export_path(export_dir, name)}')")
    rel = con.sql(sql)
    columns = [(name, str(kind)) for name, kind in zip(rel.columns, rel.types)]
    return columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def sort_values(rows, columns: list[str], sql: str):
    """The values of the columns that the statement sorts by, in the order of ``rows``; rows with equal ones may swap."""
    order = LAST_ORDER.search(sql.strip())
    places = [columns.index(term.split()[0]) for term in order[1].split(",")] if order else []
    return [tuple(_norm(row[i]) for i in places) for row in rows]


def assert_same_rows(spark_df, export_dir: str, sql: str):
    columns, expected = duckdb_rows(export_dir, sql)
    assert [(name, TYPES.get(kind, kind.upper())) for name, kind in spark_df.dtypes] == columns
    rows = [tuple(r) for r in spark_df.collect()]
    assert len(rows) == len(expected)
    for got, want in zip(normalized(rows), normalized(expected)):
        assert got == want
    assert sort_values(rows, spark_df.columns, sql) == sort_values(expected, spark_df.columns, sql)


def data_dir(*parts: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], *parts)
