"""Streaming jobs over landing receipt documents.

* ``stream_receipt_ingest`` appends each micro-batch's receipts, item lines
  and unparseable money text to the model.  Item ids are the batch id in the
  upper bits and the item's dense position within the batch (ordered by
  receipt id and list position) in the lower bits: unique, and identical if
  a batch is re-run, so an id never changes once written.
* ``stream_daily_brand_receipts`` counts, per batch, distinct receipts per
  scan day and brand code (each receipt's codes de-duplicated in its own
  row), and adds them to the saved daily counts.  Late receipts simply add to an
  old day; nothing is dropped, so any arrival order gives the same counts.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rewardlens.functions.columns import epoch_ms_to_ntz
from rewardlens.operators.items import receipt_codes
from rewardlens.plans import model
from rewardlens.session import checkpoint_dir
from rewardlens.sources.exports import default_output_root
from rewardlens.streaming.tables import (
    read_batches,
    read_export_stream,
    read_latest_snapshot,
    run_stream,
    stream_checkpoint,
    write_batch,
)

# Bits of an item id that hold the item's position within its batch.
BATCH_ID_SHIFT = 40

DAILY_SCHEMA = T.StructType([
    T.StructField("scan_date", T.DateType()),
    T.StructField("brand_code", T.StringType()),
    T.StructField("receipts", T.LongType()),
])


def _root(spark: SparkSession, export_dir: str, out_dir: str | None) -> str:
    return out_dir or default_output_root(spark, export_dir)


def _receipt_schema(spark: SparkSession) -> T.StructType:
    return model.receipt_table(spark.createDataFrame([], _raw_receipt_schema())).schema


def _raw_receipt_schema() -> T.StructType:
    return T.StructType([
        T.StructField("_id", T.StringType()), T.StructField("bonusPointsEarned", T.LongType()),
        T.StructField("bonusPointsEarnedReason", T.StringType()),
        T.StructField("createDate", T.LongType()), T.StructField("dateScanned", T.LongType()),
        T.StructField("finishedDate", T.LongType()), T.StructField("modifyDate", T.LongType()),
        T.StructField("pointsAwardedDate", T.LongType()), T.StructField("pointsEarned", T.StringType()),
        T.StructField("purchaseDate", T.LongType()), T.StructField("purchasedItemCount", T.LongType()),
        T.StructField("rewardsReceiptItemList", T.StringType()),
        T.StructField("rewardsReceiptStatus", T.StringType()),
        T.StructField("totalSpent", T.StringType()), T.StructField("userId", T.StringType()),
    ])


def ingested_receipts(spark: SparkSession, root: str) -> DataFrame:
    """The receipt table written by the ingest stream (build_receipt columns)."""
    return read_batches(spark, posixpath.join(root, "stream_receipt"), _receipt_schema(spark)) \
        .select(*model.RECEIPT_COLUMNS)


def ingested_items(spark: SparkSession, root: str) -> DataFrame:
    """The item table written by the ingest stream (build_receipt_item columns)."""
    empty_items = model.receipt_items_unnumbered(
        spark.createDataFrame([], _raw_receipt_schema())).drop("item_position")
    schema = T.StructType([T.StructField("receipt_item_id", T.LongType()),
                           *empty_items.schema.fields])
    return read_batches(spark, posixpath.join(root, "stream_receiptitem"), schema) \
        .select(*model.RECEIPT_ITEM_COLUMNS)


def stream_receipt_ingest(spark: SparkSession, export_dir: str, out_dir: str | None = None,
                          trigger: dict | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Append landing receipts and their items to the model, batch by batch.

    Returns one row per saved receipt with the number of item rows saved
    for it.
    """
    root = _root(spark, export_dir, out_dir)
    checkpoint_dir(spark)
    stream = read_export_stream(spark, export_dir, "receipt_docs", max_files_per_trigger)

    def append(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(model.receipt_table(batch), posixpath.join(root, "stream_receipt"), batch_id)
            items = model.receipt_item_table(batch)
            items = items.withColumn(
                "receipt_item_id",
                F.shiftleft(F.lit(batch_id).cast("long"), BATCH_ID_SHIFT) + F.col("receipt_item_id"))
            write_batch(items, posixpath.join(root, "stream_receiptitem"), batch_id)
            write_batch(model.invalid_money_rows(batch),
                        posixpath.join(root, "stream_invalid_money_text"), batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.outputMode("append").foreachBatch(append)
    run_stream(writer, stream_checkpoint(root, "receipt_ingest"), trigger)
    per_receipt = ingested_items(spark, root).groupBy("receipt_id") \
        .agg(F.count(F.lit(1)).alias("_n"))
    return (ingested_receipts(spark, root).select("receipt_id")
            .join(per_receipt, "receipt_id", "left")
            .select("receipt_id", F.coalesce("_n", F.lit(0)).cast("bigint").alias("items")))


def stream_daily_brand_receipts(spark: SparkSession, export_dir: str,
                                out_dir: str | None = None, trigger: dict | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the ``daily_brand_receipts`` table: distinct receipts per scan day and item brand code.

    Each batch writes the table anew, with one row per day and code; read it
    with ``read_latest_snapshot``.
    """
    root = _root(spark, export_dir, out_dir)
    table = posixpath.join(root, "daily_brand_receipts")
    stream = read_export_stream(spark, export_dir, "receipt_docs", max_files_per_trigger)
    dated = stream.select("_id", "rewardsReceiptItemList",
                          F.to_date(epoch_ms_to_ntz("dateScanned")).alias("scan_date"))

    def count(batch: DataFrame, batch_id: int) -> None:
        counts = (receipt_codes(batch, keep=["scan_date"], include_null=False)
                  .withColumn("receipts", F.lit(1).cast("bigint")))
        previous = read_latest_snapshot(spark, table, before=batch_id)
        if previous is not None:
            counts = counts.unionByName(previous)
        write_batch(counts.groupBy("scan_date", "brand_code").agg(F.sum("receipts").alias("receipts")),
                    table, batch_id)

    writer = dated.writeStream.outputMode("append").foreachBatch(count)
    run_stream(writer, stream_checkpoint(root, "daily_brand_receipts"), trigger)
    saved = read_latest_snapshot(spark, table)
    return spark.createDataFrame([], DAILY_SCHEMA) if saved is None else saved
