"""Writing web pages as WARC archives, and reading archives back even if damaged.

Every record is a gzip member of its own.  A page whose payload equals that of
a page with a smaller id becomes a revisit record, which refers to that page
instead of repeating the payload.

The reader takes archives of any writer: records of all types, with any ids,
with or without digests.  It checks each member, header and length, and SHA-1
digests where they are given.  After a failed check it searches for the next gzip member or version line from which a whole
valid record can be read, goes on from there, and reports the bytes between as
a quarantined gap.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.llm.corpus import read_table, slices, utf8
from rewardlens.session import scratch_path

# Archives are read whole into a task, so they have at most this many records.
ARCHIVE_RECORDS = 5_000
DATE = "1970-01-01T00:00:00Z"
CHUNK = 1 << 15
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
BLANK_LINE = re.compile(rb"\r\n\r\n")

RECORD = """archive string, begin long, end long, error string, record_id string, page_id long, record_type string,
            refers_to_id string, refers_to long, url string, payload_bytes long, payload_digest string, payload binary"""


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit of page ``refers_to`` without it.

    The HTTP header states the length of the whole payload in either case.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": DATE,
        # A line break in a URL would end the header line.
        "WARC-Target-URI": re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def member(data: memoryview, begin: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``begin``, and its end; the member's own checks apply."""
    reader, out, at = zlib.decompressobj(31), [], begin
    while not reader.eof:
        if at >= len(data):
            raise ValueError("cut off")
        out.append(reader.decompress(data[at:at + CHUNK]))
        at += CHUNK
    return b"".join(out), min(at, len(data)) - len(reader.unused_data)


def header_fields(lines: bytes) -> dict[str, str]:
    """Header lines by name in lower case; a line that begins with white space goes on with the one before."""
    fields = {}
    for line in re.sub(r"\r\n[ \t]+", " ", lines.decode("utf-8")).split("\r\n"):
        name, colon, value = line.partition(":")
        if colon:
            fields[name.strip().lower()] = value.strip()
    return fields


def check_digest(stated: str | None, content: bytes, fault: str) -> None:
    """Raises ValueError if a SHA-1 digest is stated, in base 32 or hexadecimal digits, and isn't that of ``content``."""
    kind, _, value = (stated or "").partition(":")
    if kind.lower() == "sha1":
        own = hashlib.sha1(content).digest()
        if value.upper() not in (base64.b32encode(own).decode(), own.hex().upper()):
            raise ValueError(fault)


def page_number(record_id: str | None) -> int | None:
    """The page_id in a record id that ``record`` wrote; other ids have none."""
    number = re.fullmatch(r"<urn:page:(-?\d+)>", record_id or "")
    return int(number[1]) if number else None


def parse(data: bytes | memoryview, begin: int = 0) -> tuple[dict, int]:
    """The record at ``begin`` of uncompressed data, and its end.  Raises ValueError if a check fails.

    The payload of an HTTP message is what follows its header, as sent; that
    of other records is their whole block.  Revisits have none, but may state
    its length and digest.
    """
    # A header has no greatest length, as URLs have none.
    blank = BLANK_LINE.search(data, begin) if VERSION.match(data, begin) else None
    if not blank:
        raise ValueError("no record header")
    fields = header_fields(bytes(data[begin:blank.start()]))
    start = blank.end()
    end = start + int(fields["content-length"])
    if bytes(data[end:end + 4]) != b"\r\n\r\n":
        raise ValueError("wrong length")
    block, kind, stated = bytes(data[start:end]), fields["warc-type"], fields.get("warc-payload-digest")
    check_digest(fields.get("warc-block-digest"), block, "wrong block digest")
    http, payload = {}, block
    if fields.get("content-type", "").lower().startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        http = header_fields(head.decode("latin-1").encode())
    if kind == "revisit":
        size = http.get("content-length", "")
        payload, size, own = None, int(size) if size.isdecimal() else None, (stated or "").removeprefix("sha1:") or None
    else:
        # Writers disagree whether the digest of a payload sent in chunks is taken before or after joining them.
        if "transfer-encoding" not in http and "warc-truncated" not in fields:
            check_digest(stated, payload, "wrong payload")
        size, own = len(payload), digest(payload)
    ids = {"record_id": fields.get("warc-record-id"), "refers_to_id": fields.get("warc-refers-to")}
    return ids | {"page_id": page_number(ids["record_id"]), "refers_to": page_number(ids["refers_to_id"]), "record_type": kind,
                  "url": fields.get("warc-target-uri"), "payload_bytes": size, "payload_digest": own, "payload": payload}, end + 4


def read_at(data: memoryview, begin: int) -> tuple[dict, int]:
    """The record at ``begin`` of an archive, compressed or not, and its end."""
    try:
        if data[begin] != 0x1F:
            return parse(data, begin)
        content, end = member(data, begin)
        found, size = parse(content)
        if size != len(content):
            raise ValueError("more than a record")
        return found, end
    except (zlib.error, KeyError, TypeError, UnicodeDecodeError) as fault:
        raise ValueError(str(fault)) from fault


def records(content: bytes) -> Iterator[dict]:
    """All records that can be read, and the gaps between them, in order."""
    data, at = memoryview(content), 0
    while at < len(data):
        try:
            found, end = read_at(data, at)
            yield found | {"begin": at, "end": end}
        except ValueError as fault:
            end = len(data)
            for place in START.finditer(content, at + 1):
                try:
                    read_at(data, place.start())
                except ValueError:
                    continue
                end = place.start()
                break
            if any(content[at:end]):  # zero bytes only pad an archive
                yield {"begin": at, "end": end, "error": str(fault) or "damaged"}
        at = end


def with_originals(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(page_id, url, payload, refers_to) for every page: the smallest page_id with the same payload, or NULL for itself.

    Only digests are grouped.  Pages find their digest's answer by their own
    id, which no other page shares, so a payload with very many copies is no
    hot key where payloads move.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         utf8("html").alias("payload"))
    digests = (pages.where(F.length("payload") >= least_bytes)
               .select("page_id", F.unhex(F.sha1("payload")).alias("digest")).checkpoint())
    originals = (digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies"))
                 .where("copies > 1").drop("copies").checkpoint())
    revisits = digests.join(originals, "digest").where("page_id > refers_to").distinct()
    return (pages.withColumn("digest", F.unhex(F.sha1("payload"))).join(revisits, ["page_id", "digest"], "left")
            .select("page_id", "url", "payload", "refers_to"))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write every row of ``pages`` (``page_id``, ``url``, ``html``) as a record of the archives in ``path``.

    Equal payloads of at least ``least_bytes`` are written once.  NULL html is
    an empty payload.  Rows with a NULL page_id are responses, and so is each
    row that repeats the page_id of a response.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "payload"):
            rows = zip(*(part.column(c).to_pylist() for c in ("page_id", "url", "payload", "refers_to")))
            members = (gzip.compress(record(*row), 6, mtime=0) for row in rows)
            # The writer ends each row with a zero byte.  Members below 16 MB end with one anyway, others get padding.
            yield pa.RecordBatch.from_arrays([pa.array([m[:-1] if m[-1] == 0 else m for m in members], pa.binary())], ["value"])

    (with_originals(pages, least_bytes).select("page_id", "url", "payload", "refers_to").mapInArrow(work, "value binary")
     .select(F.col("value").cast("string")).write.option("lineSep", "\0")
     .option("maxRecordsPerFile", ARCHIVE_RECORDS).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record and every quarantined gap of the archives in ``path``.

    ``begin`` and ``end`` are byte offsets.  ``error`` says why a gap couldn't
    be read, and is NULL for records.  Revisits have no payload.  ``page_id``
    and ``refers_to`` are set where ``write_archives`` wrote the record.
    """
    names = [x.split()[0] for x in RECORD.split(",")]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows, held = [], 0
                for found in records(content.as_py()):
                    rows.append({"archive": archive} | found)
                    held += len(found.get("payload") or b"") + 500
                    if held > 8 << 20:
                        yield _table(rows, names)
                        rows, held = [], 0
                yield _table(rows, names)

    return (spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(work, RECORD))


def _table(rows: list[dict], names: list[str]) -> pa.RecordBatch:
    kinds = {"payload": pa.binary()} | dict.fromkeys(("archive", "error", "record_id", "record_type", "refers_to_id", "url", "payload_digest"), pa.string())
    return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], kinds.get(n, pa.int64())) for n in names], names)


def archived_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Archive every page, and say from the archives how each one is stored."""
    path = scratch_path(spark, "warc")
    write_archives(read_table(spark, corpus_dir, "pages"), path)
    return read_archives(spark, path).where("error IS NULL").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
