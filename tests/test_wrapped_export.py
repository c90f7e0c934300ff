"""Documents of wrapped, damaged files against a plain search of the joined text."""

from __future__ import annotations

import json
import random

import pytest

from rewardlens.plans.wrapped import recover_documents, salvage_wrapped_export
from rewardlens.sources.sinks import read_table

# Text made up for the test: whole documents between damaged and misleading ones.
GOOD = ['{"_id":{"$oid":"a"},"role":"x"}', '{"_id": {"$oid": "b"}, "friend": {"_id": {"$oid": "inner"}}, "n": [1, {"m": {}}]}',
        '{"_id":{"$oid":"c"},"note":"open { and \\" quote"}', '{"_id":{"$oid":"d \u65e5"},"state":"\U0001f99c"}']
BAD = ['{"_id":{"$oid":"cut', '{"_id":}', "\x00\x00", '{"a":', '"', '}}', "{}", '{"_id":{"$oid":5}}', '{"_id":{"$oid":"e"},"x":NaN}', "\n", "{{{",
       '{"_id":{"$oid":"f"},"n":"{"}":1,"_id":{"$oid":"g"}}']


def plain_search(text):
    at, decoder = 0, json.JSONDecoder(parse_constant=lambda _: 1 / 0)
    while (at := text.find("{", at)) >= 0:
        try:
            value, end = decoder.raw_decode(text, at)
            if isinstance(value["_id"]["$oid"], str):
                yield at, end
                at = end
                continue
        except (ValueError, KeyError, TypeError, ZeroDivisionError):
            pass
        at += 1


@pytest.mark.parametrize("width,longest", [(7, 90), (40, 120), (10_000, 100)])
def test_documents_are_found_wherever_lines_end(spark, width, longest):
    pick, lines, expected, rest = random.Random(3), [], {}, {}
    for name in ("one", "two", "three"):
        text = "".join(pick.choice(GOOD + BAD) for _ in range(250 if name == "one" else 12))
        lines += [(name, i, text[i: i + width]) for i in range(0, len(text), width)] + [(name, len(text), None), (name, -1, "")]
        found = list(plain_search(text))
        expected |= {(name, i): (a, b, text[a:b]) for i, (a, b) in enumerate(found, 1)}
        rest[name] = "".join(text[a:b] for a, b in zip([0, *[e for _, e in found]], [*[b for b, _ in found], len(text)]))
    pick.shuffle(lines)
    table = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    documents, rejected = recover_documents(table, longest)
    assert {(r.file_name, r.doc_no): (r.begin, r.end, r.document) for r in documents.collect()} == expected
    outside = sorted(map(tuple, rejected.collect()))
    assert {name: "".join(text for file, _, text in outside if file == name) for name in rest} == rest


def test_job_saves_users_and_rejected_text(spark, out_dir):
    text = "junk" + GOOD[0] + "{" + GOOD[3] + "\x00"
    table = spark.createDataFrame([("f", i, text[i: i + 9]) for i in range(0, len(text), 9)], "file_name string, line_no long, line string")
    got = salvage_wrapped_export(table, out_dir).orderBy("doc_no").collect()
    assert [(r.doc_no, r.user_id, r.role, r.state) for r in got] == [(1, "a", "x", None), (2, "d \u65e5", None, "\U0001f99c")]
    assert sorted(r.text for r in read_table(spark, out_dir, "wrapped_export_quarantine").collect()) == ["\x00", "junk", "{"]
    assert salvage_wrapped_export(table.limit(0), out_dir).count() == 0
