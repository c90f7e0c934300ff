"""User export salvage and merging on small hand-built exports."""

from __future__ import annotations

import datetime as dt
import os

from compare import data_dir
from pyspark.sql import functions as F

from rewardlens.plans import users
from rewardlens.sources.sinks import saved_path

USER_DOCS = ("_id string, active boolean, createdDate long, lastLogin long, role string, "
             "signUpSource string, state string")
LINES = "file_name string, line_no long, line string"


def write_export(spark, folder, name, schema, rows):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite") \
        .parquet(os.path.join(folder, f"{name}.parquet"))


def doc(uid, state="WI", created=1598918400000, login=None, extra=""):
    login_part = f', "lastLogin":{{"$date":{login}}}' if login is not None else ""
    return (f'{{"_id":{{"$oid":"{uid}"}}, "active":true, "createdDate":{{"$date":{created}}}'
            f'{login_part}, "role":"consumer", "state":"{state}"{extra}}}')


def test_salvage_statuses_and_fields(spark, out_dir):
    # Made-up export lines for the test: junk around documents, blanks, NUL bytes,
    # a truncated document, an id-less document and a bad value.
    lines = [
        ("a.json", 1, "\x1f\x8b\x00junk" + doc("u1", login=1612915200123)),
        ("a.json", 2, ""),
        ("a.json", 3, "   \t"),
        ("a.json", 4, doc("u2", state="IL") + "trailing junk"),
        ("a.json", 5, '{"_id":}'),
        ("a.json", 6, '{"_id":{"$oid":"u3"}, "active":tr'),
        ("a.json", 7, '{"active":true}'),
        ("a.json", 8, "no braces at all"),
        ("a.json", 9, doc("u1", state="MN")),
        ("a.json", 10, "\x00" * 12),
    ]
    write_export(spark, out_dir, "user_export_lines", LINES, lines)
    result = users.salvage_user_export(spark, out_dir, os.path.join(out_dir, "model"))
    by_line = {r["line_no"]: r for r in result.collect()}
    assert sorted(by_line) == [1, 4, 5, 6, 7, 8, 9, 10]
    assert {n for n, r in by_line.items() if r["status"] == "ok"} == {1, 4, 9}
    first = by_line[1]
    assert first["user_id"] == "u1"
    assert first["created_datetime"] == dt.datetime(2020, 9, 1)
    assert first["last_login_datetime"] == dt.datetime(2021, 2, 10, 0, 0, 0, 123000)
    assert first["active"] is True and first["sign_up_source"] is None
    assert by_line[4]["state"] == "IL" and by_line[4]["last_login_datetime"] is None
    for n in (5, 6, 7, 8, 10):
        assert by_line[n]["user_id"] is None and by_line[n]["role"] is None
    quarantine = spark.read.parquet(saved_path(spark, os.path.join(out_dir, "model"), "user_export_quarantine"))
    assert sorted(r["line_no"] for r in quarantine.collect()) == [5, 6, 7, 8, 10]
    assert quarantine.where(F.col("line_no") == 10).first()["line"] == "\x00" * 12


def test_salvage_keeps_every_non_blank_line(spark, out_dir):
    export = data_dir("odd")
    lines = spark.read.parquet(os.path.join(export, "user_export_lines.parquet"))
    non_blank = lines.where(~F.col("line").rlike(r"^\s*$")).count()
    result = users.salvage_user_export(spark, export, os.path.join(out_dir, "model"))
    assert result.count() == non_blank
    assert result.select("file_name", "line_no").distinct().count() == non_blank


def test_upsert_precedence_and_idempotence(spark, out_dir):
    user_rows = [
        ("u1", True, 1, 10, "consumer", "Email", "WI"),
        ("u1", True, 1, 10, "consumer", "Email", "WI"),
        ("u2", False, 2, 20, "staff", None, "IL"),
        ("u4", True, 4, None, "consumer", "Google", None),
    ]
    write_export(spark, out_dir, "user_docs", USER_DOCS, user_rows)
    # Made-up export lines: u1 twice (the later line wins), u3 new, u2 rejected.
    lines = [
        ("b.json", 1, doc("u1", state="AL", created=1, login=11)),
        ("b.json", 2, doc("u3", state="OH", created=3)),
        ("b.json", 3, '{"_id":{"$oid":"u2"}, "state":'),
        ("b.json", 4, doc("u1", state="MN", created=1)),
        ("a.json", 9, doc("u4", state="KY", created=4, login=44)),
    ]
    write_export(spark, out_dir, "user_export_lines", LINES, lines)
    model_dir = os.path.join(out_dir, "model")
    first = {r["user_id"]: r for r in users.upsert_users(spark, out_dir, model_dir).collect()}
    again = {r["user_id"]: r for r in users.upsert_users(spark, out_dir, model_dir).collect()}
    assert first == again
    assert sorted(first) == ["u1", "u2", "u3", "u4"]
    assert first["u1"]["state"] == "MN"
    assert first["u1"]["last_login_datetime"] is None
    assert first["u1"]["sign_up_source"] is None
    assert first["u2"]["role"] == "staff"
    assert first["u3"]["state"] == "OH"
    assert first["u4"]["state"] == "KY"


def test_dedupe_users_one_row_per_id(spark):
    export = data_dir("odd")
    deduped = users.dedupe_users(spark, export)
    ids = spark.read.parquet(os.path.join(export, "user_docs.parquet")).select("_id").distinct()
    assert deduped.count() == ids.count()
    assert deduped.select("user_id").distinct().count() == ids.count()
