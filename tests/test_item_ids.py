"""Item ids of the receipt item table do not depend on how receipts are partitioned."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from compare import data_dir
from rewardlens.plans import model
from rewardlens.sources.exports import read_export


def _ids(spark, partitions, ranges):
    docs = read_export(spark, data_dir("sf0.01"), "receipt_docs").repartition(partitions)
    items = model.receipt_item_table(docs, ["barcode"], num_ranges=ranges)
    return items.select("receipt_item_id", "receipt_id", "barcode")


def test_item_ids_are_dense_and_partitioning_free(spark):
    a = _ids(spark, 3, 2)
    b = _ids(spark, 11, 7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    stats = a.agg(F.count(F.lit(1)).alias("n"), F.min("receipt_item_id").alias("lo"),
                  F.max("receipt_item_id").alias("hi"),
                  F.count_distinct("receipt_item_id").alias("distinct")).first()
    assert (stats["lo"], stats["hi"], stats["distinct"]) == (1, stats["n"], stats["n"])


def test_documents_are_numbered_in_more_tasks_when_there_are_more_items(spark, monkeypatch):
    monkeypatch.setattr(model, "ITEMS_PER_TASK", 2)
    docs = spark.createDataFrame([(f"r{i:02}", '[{"barcode":"1"},{"barcode":"2"}]') for i in range(30)],
                                 "_id string, rewardsReceiptItemList string")
    table = model.receipt_item_table(docs, ["barcode"])
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"hashpartitioning\(_id#\d+, _doc_key#\d+L, 30\)", plan)) == 1
    rows = sorted(tuple(row) for row in table.collect())
    assert rows == [(2 * i + k, f"r{i:02}", str(k)) for i in range(30) for k in (1, 2)]
