"""Streaming jobs give the whole-table answer for any batching and across restarts.

Each test lands an export in several files (row order shuffled, so late
and out-of-order rows arrive in later batches), runs the stream one file
per batch, and compares the final table with the plain SQL statement or the
batch job.  Restart tests stop after part of the files and resume.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows, data_dir, normalized
from rewardlens.plans import users
from rewardlens.plans.reference_sql import reference_sql
from rewardlens.streaming import changes as stream_changes
from rewardlens.streaming import receipts as stream_receipts
from rewardlens.streaming import users as stream_users
from rewardlens.streaming.tables import read_latest_snapshot

CHUNKS = 4


def land(source_dir: str, target_dir: str, name: str, chunks: int, first: int | None = None,
         seed: int = 7):
    """Copy an export into ``target_dir`` as ``chunks`` shuffled files (the first ``first``)."""
    table = pq.read_table(os.path.join(source_dir, f"{name}.parquet"))
    df = table.to_pandas().sample(frac=1.0, random_state=seed)
    folder = os.path.join(target_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = -(-len(df) // chunks)
    limit = chunks if first is None else first
    for i in range(limit):
        part = df.iloc[i * size:(i + 1) * size]
        pq.write_table(table.from_pandas(part, schema=table.schema, preserve_index=False),
                       os.path.join(folder, f"part-{i:03d}.parquet"))


def exports_copy(out_dir: str, scale: str, streamed: str, first: int | None = None) -> str:
    """An export folder whose ``streamed`` table lands in chunks; the rest is copied whole."""
    source = data_dir(scale)
    target = os.path.join(out_dir, "exports")
    os.makedirs(target, exist_ok=True)
    for name in ("brand_docs", "cpg_docs", "user_docs", "receipt_docs", "user_export_lines", "receipt_changes"):
        if name != streamed and not os.path.exists(os.path.join(target, f"{name}.parquet")):
            shutil.copy(os.path.join(source, f"{name}.parquet"), target)
    land(source, target, streamed, CHUNKS, first)
    return target


CASES = [
    ("stream_change_dedupe", stream_changes.stream_change_dedupe, "receipt_changes"),
    ("stream_receipt_status", stream_changes.stream_receipt_status, "receipt_changes"),
    ("hourly_status_changes_stream", stream_changes.stream_hourly_status_changes,
     "receipt_changes"),
    ("stream_receipt_ingest", stream_receipts.stream_receipt_ingest, "receipt_docs"),
    ("stream_daily_brand_receipts", stream_receipts.stream_daily_brand_receipts, "receipt_docs"),
]


@pytest.mark.parametrize("name,job,streamed", CASES, ids=[c[0] for c in CASES])
def test_stream_in_batches_matches_sql(spark, out_dir, name, job, streamed):
    exports = exports_copy(out_dir, "odd", streamed)
    result = job(spark, exports, os.path.join(out_dir, "model"), max_files_per_trigger=1)
    assert_same_rows(result, data_dir("odd"), reference_sql(name))


@pytest.mark.parametrize("name,job,streamed", CASES, ids=[c[0] for c in CASES])
def test_stream_restart_resumes(spark, out_dir, name, job, streamed):
    exports = exports_copy(out_dir, "sf0.001", streamed, first=2)
    model_dir = os.path.join(out_dir, "model")
    job(spark, exports, model_dir, max_files_per_trigger=1)
    land(data_dir("sf0.001"), exports, streamed, CHUNKS)
    result = job(spark, exports, model_dir, max_files_per_trigger=1)
    assert_same_rows(result, data_dir("sf0.001"), reference_sql(name))


def test_stream_restart_without_new_files_changes_nothing(spark, out_dir):
    exports = exports_copy(out_dir, "sf0.001", "receipt_docs")
    model_dir = os.path.join(out_dir, "model")
    first = normalized(stream_receipts.stream_receipt_ingest(spark, exports, model_dir).collect())
    again = normalized(stream_receipts.stream_receipt_ingest(spark, exports, model_dir).collect())
    assert first == again
    items = stream_receipts.ingested_items(spark, model_dir)
    assert items.count() == items.select("receipt_item_id").distinct().count()


def test_stream_receipt_ingest_tables_equal_batch_model(spark, out_dir):
    exports = exports_copy(out_dir, "odd", "receipt_docs")
    model_dir = os.path.join(out_dir, "model")
    stream_receipts.stream_receipt_ingest(spark, exports, model_dir, max_files_per_trigger=1)
    assert_same_rows(stream_receipts.ingested_receipts(spark, model_dir), data_dir("odd"),
                     reference_sql("build_receipt"))
    streamed = stream_receipts.ingested_items(spark, model_dir).drop("receipt_item_id")
    cols = [c for c in streamed.columns]
    sql = reference_sql("build_receipt_item")
    expected_sql = f"SELECT {', '.join(cols)} FROM ({sql})"
    assert_same_rows(streamed, data_dir("odd"), expected_sql)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stream_user_export_equals_upsert(spark, out_dir, scale):
    exports = exports_copy(out_dir, scale, "user_export_lines")
    streamed = stream_users.stream_user_export(spark, exports, os.path.join(out_dir, "model"),
                                               max_files_per_trigger=1)
    batch = users.upsert_users(spark, data_dir(scale), os.path.join(out_dir, "batch"))
    assert normalized(streamed.collect()) == normalized(batch.collect())


@pytest.mark.parametrize("job,streamed,table,key", [
    (stream_changes.stream_receipt_status, "receipt_changes", "receipt_status", ["receipt_id"]),
    (stream_receipts.stream_daily_brand_receipts, "receipt_docs", "daily_brand_receipts", ["scan_date", "brand_code"]),
])
def test_saved_stream_tables_have_one_row_per_key(spark, out_dir, job, streamed, table, key):
    exports = exports_copy(out_dir, "sf0.001", streamed)
    model_dir = os.path.join(out_dir, "model")
    result = job(spark, exports, model_dir, max_files_per_trigger=1)
    saved = read_latest_snapshot(spark, os.path.join(model_dir, table))
    assert normalized(saved.collect()) == normalized(result.collect())
    assert saved.count() == saved.select(*key).distinct().count()


def test_hourly_windows_are_written_once_when_they_close(spark, out_dir):
    source = pq.read_table(data_dir("sf0.001", "receipt_changes.parquet"))
    in_order = source.sort_by("ingested_at")
    exports, model_dir = os.path.join(out_dir, "exports"), os.path.join(out_dir, "model")
    folder = os.path.join(exports, "receipt_changes.parquet")
    os.makedirs(folder)
    half = len(in_order) // 2
    for number, part in enumerate((in_order.slice(0, half), in_order.slice(half))):
        pq.write_table(part, os.path.join(folder, f"part-{number}.parquet"))
        counts = stream_changes.stream_hourly_status_changes(spark, exports, model_dir)
    last = max(in_order["ingested_at"].to_pylist()).replace(tzinfo=None)
    expected = [r for r in counts.collect() if r["window_start"] + dt.timedelta(hours=49) < last]
    closed = stream_changes.closed_hourly_windows(spark, model_dir)
    assert expected and normalized(closed.collect()) == normalized(expected)
