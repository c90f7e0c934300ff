"""Saved tables over several runs: grown exports, later feeds, failed writes and damaged lines."""

from __future__ import annotations

import os

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from rewardlens.plans import changes, model, users
from rewardlens.sources.sinks import read_table, save_table, saved_path
from rewardlens.streaming import receipts as stream_receipts


def write_part(spark, source, target, share, tables):
    """An export folder with about ``share`` percent of the rows of some tables, chosen by id."""
    for name, key in tables.items():
        rows = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        rows.where(f"pmod(hash({key}), 100) < {share}").coalesce(1).write.mode("overwrite").parquet(
            os.path.join(target, f"{name}.parquet"))


def rows(df):
    return sorted(map(str, df.collect()))


def test_second_run_on_a_grown_export_equals_a_fresh_run(spark, sf001, out_dir):
    tables = {"receipt_docs": "_id", "receipt_changes": "change_id", "user_docs": "_id", "user_export_lines": "line_no"}
    write_part(spark, sf001, f"{out_dir}/half", 50, tables)
    for job in (changes.apply_receipt_changes, users.upsert_users):
        job(spark, f"{out_dir}/half", f"{out_dir}/model")
        assert rows(job(spark, sf001, f"{out_dir}/model")) == rows(job(spark, sf001, f"{out_dir}/fresh"))


def test_tied_change_of_a_later_feed_wins(spark, sf001, out_dir):
    feed = spark.read.parquet(os.path.join(sf001, "receipt_changes.parquet"))
    docs = spark.read.parquet(os.path.join(sf001, "receipt_docs.parquet"))
    receipt = docs.first()
    docs.write.parquet(f"{out_dir}/one/receipt_docs.parquet")
    docs.write.parquet(f"{out_dir}/two/receipt_docs.parquet")
    for folder, number, status in (("one", 1, "PENDING"), ("two", 2, "FINISHED")):
        feed.limit(1).selectExpr(
            f"{number}L AS change_id", f"'{receipt._id}' AS receiptId", f"'{status}' AS rewardsReceiptStatus", "pointsEarned",
            "finishedDate", f"{receipt.modifyDate + 1}L AS modifyDate", "ingested_at").write.parquet(
                f"{out_dir}/{folder}/receipt_changes.parquet")
        got = changes.apply_receipt_changes(spark, f"{out_dir}/{folder}", f"{out_dir}/model")
    assert got.where(f"receipt_id = '{receipt._id}'").first().rewards_receipt_status == "FINISHED"


def test_quarantine_keeps_changes_of_earlier_feeds(spark, sf001, out_dir):
    tables = {"receipt_docs": "_id", "receipt_changes": "change_id"}
    write_part(spark, sf001, f"{out_dir}/first", 100, tables)
    write_part(spark, sf001, f"{out_dir}/second", 100, tables)
    spark.read.parquet(f"{out_dir}/first/receipt_changes.parquet").limit(0).write.mode("overwrite").parquet(
        f"{out_dir}/second/receipt_changes.parquet")
    changes.apply_receipt_changes(spark, f"{out_dir}/first", f"{out_dir}/model")
    quarantined = rows(read_table(spark, f"{out_dir}/model", "orphan_changes"))
    changes.apply_receipt_changes(spark, f"{out_dir}/second", f"{out_dir}/model")
    assert rows(read_table(spark, f"{out_dir}/model", "orphan_changes")) == quarantined != []


def test_failed_write_leaves_the_table(spark, out_dir):
    save_table(spark.range(5), out_dir, "t")
    with pytest.raises(Exception, match="on purpose"):
        save_table(spark.range(9).selectExpr("if(id = 8, raise_error('on purpose'), id) AS id"), out_dir, "t")
    assert read_table(spark, out_dir, "t").count() == 5
    save_table(read_table(spark, out_dir, "t").limit(2), out_dir, "t")
    assert read_table(spark, out_dir, "t").count() == 2


def test_other_readers_get_each_row_once(spark, out_dir):
    for count in (5, 3):
        save_table(spark.range(count), out_dir, "t")
    path = saved_path(spark, out_dir, "t")
    assert duckdb.sql(f"SELECT count(*) FROM '{path}/*.parquet'").fetchall() == [(3,)]
    assert pq.read_table(path).column_names == ["id"]
    with pytest.raises(AnalysisException):  # not the rows of both versions
        spark.read.parquet(os.path.join(out_dir, "t"))


def test_stream_and_batch_model_keep_apart(spark, sf001, out_dir):
    total = spark.read.parquet(os.path.join(sf001, "receipt_docs.parquet")).count()
    for job in (stream_receipts.stream_receipt_ingest, model.load_model, stream_receipts.stream_receipt_ingest):
        got = job(spark, sf001, out_dir)
    assert got.count() == total and read_table(spark, out_dir, "receipt").count() == total


# Lines made up for the test; all but the first two are damaged.
LINES = ['{"_id":{"$oid":"a"},"role":"x"}', 'junk\x00{"_id":{"$oid":"b"}}', '{"_id":{"$oid":"c"}}}', '{"_id":{"$oid":"d"}} {"_id":{"$oid":"e"}}',
         "{'_id':{'$oid':'f'}}", '{"_id":{"$oid":5}}', '{"_id":{"$oid":"g"}}] [{"_id":{"$oid":"h"}}', '{"_id":{"$oid":"i"}},{"_id":{"$oid":"j"}}',
         '{"_id":{"$oid":"k"}},5,{"b":1}', '{"_id":}', "\x00\x00"]


def test_salvage_accepts_whole_documents_only(spark):
    blank = ["", " \t", " ", "  "]
    table = spark.createDataFrame([("f", i, x) for i, x in enumerate(LINES + blank)], "file_name string, line_no long, line string")
    got = {r.line_no: r.user_id for r in users.salvage_lines(table).collect()}
    assert got == {i: {0: "a", 1: "b"}.get(i) for i in range(len(LINES))}
