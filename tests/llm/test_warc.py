"""WARC archives: exact round trips, and salvage of archives that the tests damage on purpose."""

from __future__ import annotations

import base64
import gzip
import hashlib

from rewardlens.llm import warc

PAGES = [(5, "http://a/", "<p>one</p>"), (3, "http://b/", "<p>one</p>"), (9, None, "<p>one</p>"), (1, "x\r\ny", ""), (2, "u", None),
         (4, "http://c/é", "WARC/1.1\r\n fake \x00 é"), (7, "big", "".join(f"<b>{i * i}</b>" for i in range(90_000))),
         (8, "http://d/?q=" + "long" * 25_000, "<p>long</p>")]


def test_pages_equal_a_plain_grouping(spark, tmp_path):
    rows = [(*p, "clash") for p in PAGES]
    spark.createDataFrame(rows, "page_id long, url string, html string, digest string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: tuple(r)[1:] for r in warc.archived_pages(spark, str(tmp_path)).collect()}
    for page, _, html in PAGES:
        payload = (html or "").encode()
        first = min(p for p, _, h in PAGES if (h or "") == (html or ""))
        sha = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        kind = ("response", None) if page == first else ("revisit", first)
        assert got[page] == (len(payload), sha, *kind)


def test_archives_hold_the_payloads(spark, tmp_path):
    pages = spark.createDataFrame(PAGES + [(None, "n", "<p>one</p>"), (3, "http://b/", "<p>one</p>")],
                                  "page_id long, url string, html string")
    path = f"{tmp_path}/warc"
    warc.write_archives(pages, path, least_bytes=1)
    rows = warc.read_archives(spark, path).collect()
    assert len(rows) == len(PAGES) + 2 and not any(r.error for r in rows)
    html = {p: (h or "").encode() for p, _, h in PAGES}
    assert all(bytes(r.payload) == html[r.page_id] for r in rows if r.record_type == "response" and r.page_id)
    assert {r.page_id for r in rows if r.record_type == "revisit"} == {5, 9}
    assert [r.url for r in rows if r.page_id == 8] == [url for page, url, _ in PAGES if page == 8]
    warc.write_archives(pages.limit(0), f"{tmp_path}/none")
    assert warc.read_archives(spark, f"{tmp_path}/none").count() == 0


def test_salvage_after_damage():
    plain = [warc.record(i, "u", f"<p>{i}</p>".encode() * 50, None) for i in range(8)]
    parts = [gzip.compress(r, mtime=0) for r in plain]
    parts[1] = parts[1][:40] + b"????" + parts[1][44:]  # damaged inside
    parts[3] = parts[3][:30]  # cut off
    parts[4] = plain[4]  # not compressed
    parts[5] = plain[5].replace(b"<p>5</p>", b"<p>6</p>", 1)  # digest no longer right
    parts[6] = b"junk" + parts[6]
    content = b"".join(parts)
    found = list(warc.records(content))
    assert [r["page_id"] for r in found if "error" not in r] == [0, 2, 4, 6, 7]
    starts = [sum(map(len, parts[:i])) for i in range(9)]
    gaps = [(r["begin"], r["end"]) for r in found if "error" in r]
    assert gaps == [(starts[1], starts[2]), (starts[3], starts[4]), (starts[5], starts[6] + 4)]
    assert list(warc.records(b"")) == []


def test_archives_of_other_writers(spark, tmp_path):
    # Records made up for the test, as crawlers write them.
    page = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>hi</p>"
    sha = hashlib.sha1(b"<p>hi</p>")
    made = [
        ({"WARC-Type": "warcinfo", "Content-Type": "application/warc-fields"}, b"software: crawler\r\n"),
        ({"WARC-Type": "request", "WARC-Target-URI": "http://a/", "Content-Type": "application/http; msgtype=request"}, b"GET / HTTP/1.1\r\n\r\n"),
        ({"warc-type": "response", "WARC-Target-URI": "http://a/", "Content-Type": "application/http; msgtype=response",
          "WARC-Payload-Digest": "sha1:" + base64.b32encode(sha.digest()).decode()}, page),
        ({"WARC-Type": "response", "Content-Type": "application/http", "WARC-Payload-Digest": "sha1:" + sha.hexdigest()}, page),
        ({"WARC-Type": "response", "Content-Type": "application/http", "WARC-Payload-Digest": "sha1:" + sha.hexdigest()}, page + b"!"),
        ({"WARC-Type": "revisit", "WARC-Refers-To": "<urn:uuid:2>", "Content-Type": "application/http"}, b"HTTP/1.1 304 Not Modified\r\n\r\n"),
        ({"WARC-Type": "resource", "WARC-Target-URI": "file:a\r\n b", "Content-Type": "text/plain"}, b"\r\n\r\n"),
        ({"WARC-Type": "metadata", "WARC-Block-Digest": "sha256:00"}, b""),
    ]
    parts = []
    for i, (fields, block) in enumerate(made):
        lines = {"WARC-Record-ID": f"<urn:uuid:{i}>"} | fields | {"Content-Length": len(block)}
        parts.append(b"WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines.items()).encode() + b"\r\n" + block + b"\r\n\r\n")
    (tmp_path / "plain.warc").write_bytes(b"".join(parts))
    (tmp_path / "zipped.warc.gz").write_bytes(b"".join(map(gzip.compress, parts)))
    rows = warc.read_archives(spark, str(tmp_path)).orderBy("archive", "begin").collect()
    assert len(rows) == 2 * len(made)
    for found in (rows[:len(made)], rows[len(made):]):
        assert [r.error for r in found] == [None] * 4 + ["wrong payload"] + [None] * 3
        assert [r.record_id for r in found if not r.error] == [f"<urn:uuid:{i}>" for i in (0, 1, 2, 3, 5, 6, 7)]
        assert [r.payload and bytes(r.payload) for r in found if not r.error] == [
            b"software: crawler\r\n", b"", b"<p>hi</p>", b"<p>hi</p>", None, b"\r\n\r\n", b""]
        assert found[5].refers_to_id == "<urn:uuid:2>" and found[6].url == "file:a b"
        assert not any(r.page_id for r in found)
