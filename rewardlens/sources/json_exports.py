"""Document-store JSON exports (one document per line, plain or gzipped).

The raw exports wrap ids as ``{"$oid": ...}`` and dates as
``{"$date": <epoch ms>}``.  These readers apply an explicit schema (no
inference pass over the data) and unwrap the values, returning the same
columns as the Parquet exports so that every model job accepts either.
Compression follows the file extension; ``multi_line`` reads files holding
one JSON array or pretty-printed documents.  By default a malformed line
fails the read; damaged files go through ``salvage_user_export``-style
recovery instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rewardlens.functions.items import item_schema

_OID = T.StructType([T.StructField("$oid", T.StringType())])
_DATE = T.StructType([T.StructField("$date", T.LongType())])
_REF = T.StructType([T.StructField("$id", _OID), T.StructField("$ref", T.StringType())])

BRAND_JSON_SCHEMA = T.StructType([
    T.StructField("_id", _OID),
    T.StructField("barcode", T.StringType()),
    T.StructField("brandCode", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("categoryCode", T.StringType()),
    T.StructField("cpg", _REF),
    T.StructField("topBrand", T.BooleanType()),
    T.StructField("name", T.StringType()),
])

USER_JSON_SCHEMA = T.StructType([
    T.StructField("_id", _OID),
    T.StructField("active", T.BooleanType()),
    T.StructField("createdDate", _DATE),
    T.StructField("lastLogin", _DATE),
    T.StructField("role", T.StringType()),
    T.StructField("signUpSource", T.StringType()),
    T.StructField("state", T.StringType()),
])

RECEIPT_JSON_SCHEMA = T.StructType([
    T.StructField("_id", _OID),
    T.StructField("bonusPointsEarned", T.LongType()),
    T.StructField("bonusPointsEarnedReason", T.StringType()),
    T.StructField("createDate", _DATE),
    T.StructField("dateScanned", _DATE),
    T.StructField("finishedDate", _DATE),
    T.StructField("modifyDate", _DATE),
    T.StructField("pointsAwardedDate", _DATE),
    T.StructField("pointsEarned", T.StringType()),
    T.StructField("purchaseDate", _DATE),
    T.StructField("purchasedItemCount", T.LongType()),
    T.StructField("rewardsReceiptItemList", T.StringType()),
    T.StructField("rewardsReceiptStatus", T.StringType()),
    T.StructField("totalSpent", T.StringType()),
    T.StructField("userId", T.StringType()),
])


def _read(spark: SparkSession, path: str, schema: T.StructType, mode: str,
          multi_line: bool) -> DataFrame:
    if multi_line:
        return spark.read.schema(schema).option("mode", mode).option("multiLine", "true").json(path)
    lines = spark.read.text(path)
    if any(name.endswith(".gz") for name in lines.inputFiles()):
        lines = lines.hint("rebalance")  # one task unpacks a gzipped file; many parse its lines
    parsed = F.from_json("value", schema, {"mode": mode})
    return lines.where("trim(value) <> ''").select(parsed.alias("doc")).select("doc.*")


def _unwrap(df: DataFrame, schema: T.StructType) -> DataFrame:
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if field.dataType == _OID:
            c = c.getField("$oid")
        elif field.dataType == _DATE:
            c = c.getField("$date")
        elif field.dataType == _REF:
            c = F.to_json(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_brand_json(spark: SparkSession, path: str, mode: str = "FAILFAST",
                    multi_line: bool = False) -> DataFrame:
    """Brand documents in the shape of the ``brand_docs`` export."""
    return _unwrap(_read(spark, path, BRAND_JSON_SCHEMA, mode, multi_line), BRAND_JSON_SCHEMA)


def read_user_json(spark: SparkSession, path: str, mode: str = "FAILFAST",
                   multi_line: bool = False) -> DataFrame:
    """User documents in the shape of the ``user_docs`` export."""
    return _unwrap(_read(spark, path, USER_JSON_SCHEMA, mode, multi_line), USER_JSON_SCHEMA)


def _items_by_any_case(docs: DataFrame) -> DataFrame:
    """Turn the item list's JSON text into typed items, whatever the case of its field names.

    If an item has a field filled in several spellings, the first in code point
    order counts.  Each item is resolved by itself, so the documents are read once.
    """
    listed = F.from_json("rewardsReceiptItemList", "array<map<string,string>>")

    def filled(item):
        entries = F.transform(F.map_entries(item), lambda e, i: F.struct(e["key"], i.alias("i"), e["value"]))
        return F.array_sort(F.filter(entries, lambda e: e["value"].isNotNull()))

    def named(entries):
        return F.struct(F.transform(entries, lambda e: F.lower(e["key"])).alias("names"),
                        entries.getField("value").alias("values"))

    def typed(item):
        return F.struct(*[
            F.get(item["values"], (F.array_position(item["names"], f.name.lower()) - 1).cast("int"))
            .try_cast(f.dataType).alias(f.name) for f in item_schema().fields])

    items = F.transform(F.transform(F.transform(listed, filled), named), typed)
    return docs.withColumn("rewardsReceiptItemList", items)


def read_receipt_json(spark: SparkSession, path: str, mode: str = "FAILFAST",
                      multi_line: bool = False) -> DataFrame:
    """Receipt documents in the shape of ``receipt_docs``, with the item list as a nested array."""
    return _items_by_any_case(_unwrap(_read(spark, path, RECEIPT_JSON_SCHEMA, mode, multi_line),
                                      RECEIPT_JSON_SCHEMA))
