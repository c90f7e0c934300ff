"""The model loads from small JSON files, whatever their compression and the case of item fields.

All documents here are made up for the test.
"""

from __future__ import annotations

import gzip
import json
import os

from rewardlens.plans.model import load_json_exports
from rewardlens.sources.json_exports import read_receipt_json

BRAND = {"_id": {"$oid": "b1"}, "barcode": "0511", "brandCode": "ACME", "name": "Acme",
         "cpg": {"$id": {"$oid": "c1"}, "$ref": "Cogs"}}
USER = {"_id": {"$oid": "u1"}, "active": True, "createdDate": {"$date": 1609687531000}, "role": "consumer"}


def test_model_from_json_files(spark, out_dir):
    def receipt(number, item):
        return {"_id": {"$oid": f"r{number}"}, "dateScanned": {"$date": 1609687531000}, "totalSpent": "7.50",
                "rewardsReceiptItemList": [item]}

    receipts = [receipt(1, {"barcode": "0511", "finalPrice": "7.50", "quantityPurchased": 2, "deleted": True}),
                receipt(2, {"BARCODE": "0511", "finalprice": "7.50", "QuantityPurchased": 2, "Deleted": True})]
    paths = {name: os.path.join(out_dir, name) for name in ("brands.json.gz", "users.json", "receipts.json.gz")}
    for path, documents in zip(paths.values(), ([BRAND], [USER], receipts)):
        with (gzip.open if path.endswith("gz") else open)(path, "wt") as file:
            file.writelines(json.dumps(d) + "\n" for d in documents)
    fill = {(r["table_name"], r["column_name"]): (r["rows"], r["filled"])
            for r in load_json_exports(spark, *paths.values(), os.path.join(out_dir, "model")).collect()}
    assert fill["brand", "cpg_id"] == (1, 1) and fill["user", "state"] == (1, 0)
    items = spark.sql("SELECT barcode, CAST(final_price AS STRING), quantity_purchased, deleted FROM receiptitem")
    assert [tuple(r) for r in items.collect()] == [("0511", "7.50", 2, True)] * 2
    assert spark.sql("SELECT receipt_item_id, receipt_id FROM receiptitem ORDER BY 1").collect() == [(1, "r1"), (2, "r2")]


def test_item_fields_in_several_spellings_take_no_pass_of_their_own(spark, out_dir):
    path = os.path.join(out_dir, "receipts.json")
    items = [{"barcode": "3", "Barcode": "2", "BARCODE": None, "deleted": "x"}, None, {"quantitypurchased": 4, "other": 1}]
    with open(path, "w") as file:
        file.write(json.dumps({"_id": {"$oid": "r1"}, "rewardsReceiptItemList": items}))
    spark.sparkContext.setJobGroup("read receipts", "read receipts")
    receipts = read_receipt_json(spark, path)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("read receipts")
    read = receipts.first()["rewardsReceiptItemList"]
    assert [(i["barcode"], i["deleted"], i["quantityPurchased"]) for i in read] == [
        ("2", None, None), (None, None, None), (None, None, 4)]
