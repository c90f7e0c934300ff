"""License scans against plain search over small texts."""

from __future__ import annotations

import re

from rewardlens.llm import licenses

TEXTS = ["Released under the MIT License.", None, "", "...", "The mit-LICENSE, apache license; GNU General Public License",
         "mit mit license mit license", "general public", "public license general public license", "Émit license",
         "w " * 50_000 + "MIT License", "all rights reserved", "permission is hereby granted free of charge to any other person "
         "obtaining a copy of the software and associated documentation files", "license mit"]


def plain(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    found = [(i, name) for phrase, name in licenses.PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in found]
    return (len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({n for _, n in found})))


def test_phrases_equal_plain_search(spark, tmp_path):
    spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, pair int").write.parquet(
        f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in licenses.licensed_documents(spark, str(tmp_path)).collect()}
    assert {i: tuple(r)[1:6] for i, r in got.items()} == {i: plain(t) for i, t in enumerate(TEXTS)}
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) for r in got.values())
    assert got[0].labels == "mit,mit-notice" and got[10].labels == "all-rights-reserved"
    assert got[11].labels == "mit-text" and 0.75 <= got[11].score < 1  # a word put in, another changed
    assert got[6].score == 0 and got[0].score == 1


def test_short_creative_commons_names(spark):
    wanted = {
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc"], "Licensed under CC BY 4.0.": ["cc-by"], "Licensed under CC BY": ["cc-by"],
        "licensed under a cc by-sa license": ["cc-by-sa"], "Licensed under CC BY-ND.": ["cc-by-nd"],
        "Licensed under CC BY-NC-SA 3.0": ["cc-by-nc-sa"], "Text (CC BY-NC-ND)": ["cc-by-nc-nd"],
        "Licensed under CC0.": ["cc0"], "CC0 1.0 Universal": ["cc0"], "SPDX-License-Identifier: CC-BY-4.0": ["cc-by"],
        "Text: CC BY 4.0, pictures: CC BY-NC 4.0": ["cc-by", "cc-by-nc"], "Send it cc by mail, by NC 4": [], "under cc": [],
    }
    docs = spark.createDataFrame(list(enumerate(wanted)), "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert {text: got[i].notices for i, text in enumerate(wanted)} == wanted
    assert all(r.score == (1 if r.notices else 0) and r.n_base == 0 for r in got.values())


def test_names_and_identifiers(spark):
    wanted = {
        "// SPDX-License-Identifier: MIT": ["mit"], "SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3.0"],
        "BSD 3-Clause License": ["bsd-3-clause"], "the 2-clause BSD license": ["bsd", "bsd-2-clause"], "ISC License": ["isc"],
        "MIT licensed": ["mit"], "Released under the GPLv3.": ["gpl-3.0"], "GNU Lesser General Public License": ["lgpl"],
        "This is free and unencumbered software released into the public domain.": ["unlicense"], "GPL, perhaps, v 3": [],
        "free software released into the public": [], "BSD": [],
        "She studied under MIT professors": [], "Code is licensed under MIT": ["mit"],
    }
    docs = spark.createDataFrame(list(enumerate(wanted)), "doc_id long, text string")
    got = {r.doc_id: r.notices for r in licenses.scan_licenses(docs).collect()}
    assert {text: got[i] for i, text in enumerate(wanted)} == wanted


def test_null_ids_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "mit license"), (None, "x"), (3, "mit license"), (3, "mit license")], "doc_id long, text string")
    assert sorted(r.n_base for r in licenses.scan_licenses(docs).collect()) == [0, 1, 1, 1]
    assert licenses.scan_licenses(docs.limit(0)).count() == 0
