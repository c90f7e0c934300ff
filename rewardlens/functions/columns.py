"""Scalar column expressions: epoch times, money text and wrapped ids.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never ship rows to Python.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Money and points are held as exact two-place decimals.
MONEY = T.DecimalType(18, 2)

# Prices to be summed keep all their decimals; only the sum is rounded.
PRICE = T.DecimalType(28, 10)

# A number as the exports write it: optional sign, digits, and optionally a
# point followed by digits; surrounding white space is ignored.
DECIMAL_TEXT_PATTERN = r"^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$"

# The Unix epoch as a zone-less timestamp literal.  Adding milliseconds to
# it gives UTC wall time that no session time zone can shift.
NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

_EPOCH = _dt.datetime(1970, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_ntz(c: Column | str) -> Column:
    """Epoch milliseconds (UTC) to TIMESTAMP_NTZ wall time; NULL stays NULL."""
    return F.timestamp_add("MILLISECOND", _col(c), F.expr(NTZ_EPOCH))


def ntz_to_epoch_ms(value: _dt.datetime | _dt.date | str) -> int:
    """A UTC wall time literal as epoch milliseconds (for pushed-down bounds)."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is not None:
        value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    delta = value - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1000 + delta.microseconds // 1000


def month_start(ts: Column | str) -> Column:
    """First day of the timestamp's month as a DATE."""
    return F.trunc(F.to_date(_col(ts)), "month")


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a number in the export's format, NULL for NULL."""
    return _col(c).rlike(DECIMAL_TEXT_PATTERN)


def parse_decimal_text(c: Column | str, dtype: T.DecimalType = MONEY) -> Column:
    """Parse decimal text into ``dtype`` rounding half away from zero.

    Text that is not a number (including the empty string) and NULL give
    NULL; the job never fails on bad text.  The text is cast straight to the
    target type so that it is rounded exactly once.
    """
    text = F.regexp_extract(_col(c), DECIMAL_TEXT_PATTERN, 1)
    return F.when(text != "", text.try_cast(dtype))


def nested_oid(json_text: Column | str) -> Column:
    """The ``$id.$oid`` value of a document reference held as JSON text."""
    schema = T.StructType([
        T.StructField("$id", T.StructType([T.StructField("$oid", T.StringType())])),
    ])
    parsed = F.from_json(_col(json_text), schema)
    return parsed.getField("$id").getField("$oid")
