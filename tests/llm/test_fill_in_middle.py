"""Fill-in-the-middle texts against a plain program over characters, and the way back."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from rewardlens.llm.fill_in_middle import ByteIndex, draws, fill_in_middle, restored

ODD = [None, "", "a", "日", "🦜" * 9, "has <M> inside", "<P", "x" * 70_000, "é" * 70_000, "<S< P>M>", "tab\t\r\n\x00 end"]


def plain_program(doc_id, text, unit):
    h1, h2, h3, h4 = draws(doc_id, 1)
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text) if unit == "tokens" else list(text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", ["tokens", "characters"])
def test_equals_a_plain_program(spark, unit):
    pick = random.Random(5)
    texts = ODD + ["".join(pick.choices("abZ <é日🦜\n@[`{", k=pick.randrange(80))) for _ in range(300)]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(3, ODD[3], "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    got = fill_in_middle(docs, unit=unit).withColumn("again", restored()).collect()
    assert len(got) == len(rows) and {r.form for r in got} == {"plain", "psm", "spm"}
    expected = {i: text or "" for i, text, _ in rows}
    for r in got:
        text = expected[r.doc_id]
        assert r.again == text
        if r.doc_id is not None:
            assert tuple(r)[1:6] == plain_program(r.doc_id, text, unit)
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_index_converts_both_ways():
    text = "aé日🦜b" * 3 + "plain"
    index = ByteIndex(np.frombuffer(text.encode(), np.uint8))
    for chars in range(len(text) + 1):
        at = len(text[:chars].encode())
        assert (index.to_bytes(chars), index.to_chars(at)) == (at, chars)
