"""The saved brand report over several runs: equal to a fresh one, and untouched where nothing changed."""

from __future__ import annotations

import json
import os

from rewardlens.plans.brand_report import REPORT, refresh_brand_report

DAY = 86_400_000


def receipt(name, day, status, codes):
    items = json.dumps([{"brandCode": c, "finalPrice": "1.005"} if c else {} for c in codes])
    return name, day * DAY, day * DAY, status, items


def files(folder):
    found = {}
    for base, _, names in os.walk(os.path.join(folder, REPORT)):
        for name in names:
            if name.endswith(".parquet"):
                found.setdefault(os.path.basename(base), set()).add((name, os.stat(os.path.join(base, name)).st_mtime_ns))
    return found


def test_runs_rewrite_changed_months_only(spark, sf001, out_dir):
    docs = spark.read.parquet(os.path.join(sf001, "receipt_docs.parquet")).schema
    feed = spark.read.parquet(os.path.join(sf001, "receipt_changes.parquet")).schema

    def receipts(rows):
        names = ("_id", "dateScanned", "modifyDate", "rewardsReceiptStatus", "rewardsReceiptItemList")
        return spark.createDataFrame([[dict(zip(names, row)).get(c) for c in docs.names] for row in rows], docs)

    def changes(*rows):
        names = ("change_id", "receiptId", "rewardsReceiptStatus", "modifyDate")
        return spark.createDataFrame([[dict(zip(names, row)).get(c) for c in feed.names] for row in rows], feed)

    def report(df):
        return sorted((str(r.scan_month), r.brand_code, r.receipts, r.items, str(r.spend)) for r in df.collect())

    rows = [receipt("a", 3, "FINISHED", ["X", "X", None]), receipt("b", 4, "PENDING", ["X", "Y"]), receipt("c", 40, "FINISHED", ["Y"]),
            receipt("d", 70, "FINISHED", ["Z"]), receipt("e", 71, "REJECTED", [])]
    assert report(refresh_brand_report(receipts(rows[4:]), changes(), out_dir)) == []
    got = refresh_brand_report(receipts(rows), changes(), out_dir)
    first = [("1970-01-01", "X", 1, 2, "2.01"), ("1970-02-01", "Y", 1, 1, "1.01"), ("1970-03-01", "Z", 1, 1, "1.01")]
    assert report(got) == first
    saved = files(out_dir)

    older, newer = (7, "c", "FINISHED", 41 * DAY), (5, "c", "REJECTED", 42 * DAY)
    assert report(refresh_brand_report(receipts(rows), changes(newer, newer), out_dir)) == [first[0], first[2]]
    after = files(out_dir)
    assert {month for month in after if after[month] != saved[month]} == {"scan_month=1970-02-01"}

    assert report(refresh_brand_report(receipts(rows), changes(older, (8, "unknown", "FINISHED", 9 * DAY)), out_dir)) == [first[0], first[2]]
    assert files(out_dir) == after  # nothing changed, so nothing was written

    for change in ((10, "a", "FINISHED", 60 * DAY), (11, "a", "REJECTED", 55 * DAY)):  # the second is outdated when it arrives
        assert report(refresh_brand_report(receipts(rows), changes(change), out_dir)) == [first[0], first[2]]

    rows[3] = receipt("d", 70, "FINISHED", ["W"])
    rows.append(receipt("f", 5, "FINISHED", ["X"]))
    more = changes((9, "b", "FINISHED", 6 * DAY))
    fresh = refresh_brand_report(receipts(rows), changes(older, newer).union(more), f"{out_dir}/fresh")
    assert report(refresh_brand_report(receipts(rows), more, out_dir)) == report(fresh) == [
        ("1970-01-01", "X", 3, 4, "4.02"), ("1970-01-01", "Y", 1, 1, "1.01"), ("1970-03-01", "W", 1, 1, "1.01")]
