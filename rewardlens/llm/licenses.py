"""License scans by diagonal voting.

Documents and license templates are cut into overlapping word pairs, whose
hashes are joined.  A pair at word p of a document and word t of a template
votes for the diagonal p - t: the place where the template would begin.  A
template that stands in the text collects its votes on one diagonal, or on
neighbouring ones where words were put in or left out, so votes of
neighbouring diagonals are merged.  A span is then verified by the share of
the template's pairs that it holds: all of them for short phrases and names,
most of them for whole notices.  Short names begin like longer ones, so the
longest that stands at a place counts.

The templates are a list in this module, so their pairs are broadcast, and
only pairs that match leave the scan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rewardlens.llm.corpus import read_table, text_or_empty

# Phrases that must stand in the text word by word, and the license that each names.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Sentences of common license notices, which may differ in a few words.
NOTICES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
           "the following conditions are met",
    "cc-by": "This work is licensed under a Creative Commons Attribution License",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files",
    "mit-notice": "Released under the MIT License",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "all-rights-reserved": "All rights reserved",
}

# Full and short names of other licenses, which must stand word by word.
NAMES = {
    "GNU Lesser General Public License": "lgpl",
    "GNU Affero General Public License": "agpl",
    "Mozilla Public License": "mpl",
    "Eclipse Public License": "epl",
    "BSD License": "bsd",
    "2-Clause BSD": "bsd-2-clause",
    "BSD 2-Clause": "bsd-2-clause",
    "3-Clause BSD": "bsd-3-clause",
    "BSD 3-Clause": "bsd-3-clause",
    "ISC License": "isc",
    "Boost Software License": "bsl",
    "zlib License": "zlib",
    "MIT licensed": "mit",
    "licensed under MIT": "mit",
    "released under MIT": "mit",
    "GPL v2": "gpl-2.0",
    "GPL v3": "gpl-3.0",
    "GPL 2.0": "gpl-2.0",
    "GPL 3.0": "gpl-3.0",
    "LGPL 2.1": "lgpl-2.1",
    "LGPL 3.0": "lgpl-3.0",
    "AGPL 3.0": "agpl-3.0",
    "under GPLv2": "gpl-2.0",
    "under GPLv3": "gpl-3.0",
    "under the GPLv2": "gpl-2.0",
    "under the GPLv3": "gpl-3.0",
    "GPLv2 license": "gpl-2.0",
    "GPLv3 license": "gpl-3.0",
    "free and unencumbered software released into the public domain": "unlicense",
}
# The identifiers that source files state after "SPDX-License-Identifier:".
NAMES |= {f"SPDX-License-Identifier: {name}": name.lower() for name in (
    "MIT", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "ISC", "Zlib", "Unlicense", "MPL-2.0", "EPL-2.0", "BSL-1.0",
    "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")}

# Short names of the Creative Commons licenses, which must stand word by word.
SHORT_NAMES = {
    "CC BY-SA": "cc-by-sa",
    "CC BY-ND": "cc-by-nd",
    "CC BY-NC": "cc-by-nc",
    "CC BY-NC-SA": "cc-by-nc-sa",
    "CC BY-SA-NC": "cc-by-nc-sa",
    "CC BY-NC-ND": "cc-by-nc-nd",
    "CC BY-ND-NC": "cc-by-nc-nd",
}
# "CC BY" could be other words ("cc by mail") and "CC0" is a single one, so a word beside them must tell that a license is meant.
SHORT_NAMES |= {
    beside.format(name): label
    for name, label in (("CC BY", "cc-by"), ("CC0", "cc0"))
    for beside in ("under {}", "licensed {}", "license {}", "licence {}", "identifier {}",
                   "{} 1", "{} 2", "{} 3", "{} 4", "{} license", "{} licence", "{} licensed")
}

NEIGHBOURS = 2
LEAST_SHARE = 0.75
# Stands for a document among the pairs' hashes.
ITSELF = 1 << 40
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def template_pairs(spark: SparkSession) -> DataFrame:
    """The hash of every word pair of the templates; some hundred rows.

    Columns are pair, template (its number), family (templates that are
    compared with each other), label, place, pairs and exact.  Places in short
    names count from the word that begins with "cc".
    """
    templates = [(text, name, name, True) for text, name in PHRASES.items()]
    templates += [(text, "short name", name, True) for text, name in SHORT_NAMES.items()]
    templates += [(text, f"name: {text}", name, True) for text, name in NAMES.items()]
    templates += [(text, name, name, False) for name, text in NOTICES.items()]
    rows = []
    for number, (text, family, label, exact) in enumerate(templates):
        words = re.sub(NO_WORD, " ", text.lower()).split()
        start = next(i for i, w in enumerate(words) if w.startswith("cc")) if family == "short name" else 0
        rows += [(a, b, number, family, label, i - start, len(words) - 1, exact) for i, (a, b) in enumerate(zip(words, words[1:]))]
    table = spark.createDataFrame(
        rows, "a string, b string, template int, family string, label string, place int, pairs int, exact boolean")
    return table.select(F.xxhash64("a", "b").alias("pair"), "template", "family", "label", "place", "pairs", "exact")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Find license phrases and notices in every row of ``docs`` (``doc_id``, ``text``).

    Returns doc_id, n_words, n_base (places where a phrase of PHRASES stands),
    first_word and last_word (where the first and the last of them start),
    base_labels, notices (labels of NOTICES, NAMES and SHORT_NAMES found) and score (the best verified
    share of a template).  NULL and empty texts have no words.  Rows are told
    apart by their place in the scan, so repeated or NULL ids do no harm.
    """
    words = F.array_remove(F.split(F.lower(text_or_empty()), NO_WORD), "")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       words.alias("words"))
    # One more entry stands for the document itself, so that those without a match stay.
    pairs = F.transform("words", lambda w, i: F.xxhash64(w, F.get(F.col("words"), i + 1)))
    single = rows.select("row", "doc_id", F.size("words").cast("long").alias("n_words"),
                         F.posexplode(F.concat(pairs, F.array(F.lit(ITSELF)))).alias("word", "pair"))
    templates = template_pairs(docs.sparkSession)
    itself = docs.sparkSession.createDataFrame([(ITSELF, -1, "", "", 0, 1, False)], templates.schema)
    matches = single.join(F.broadcast(templates.union(itself)), "pair")
    votes = (matches.groupBy("row", "doc_id", "n_words", "template", "family", "label", "pairs", "exact",
                             (F.col("word") - F.col("place")).alias("diagonal"))
             .agg(F.collect_list("place").alias("places")))
    family = Window.partitionBy("row", "family").orderBy("diagonal")
    near = family.rangeBetween(-NEIGHBOURS, NEIGHBOURS)
    held = F.when(F.col("exact"), F.size("places")).otherwise(
        F.size(F.array_distinct(F.flatten(F.collect_list("places").over(near)))))
    whole = F.col("exact") & (F.size("places") == F.col("pairs"))
    longest = F.max(F.when(whole, F.length("label"))).over(family.rangeBetween(0, 0))
    spans = votes.select("row", "doc_id", "n_words", "family", "label", "exact", "diagonal", (held / F.col("pairs")).alias("share"),
                         (whole & (F.length("label") == longest)).alias("stands"))
    is_name = F.col("stands") & ((F.col("family") == "short name") | F.col("family").startswith("name: "))
    is_base = F.col("stands") & ~is_name
    is_notice = is_name | ~F.col("exact") & (F.col("label") != "") & (F.col("share") >= LEAST_SHARE)
    return spans.groupBy("row", "doc_id", "n_words").agg(
        F.count_if(is_base).alias("n_base"),
        F.min(F.when(is_base, F.col("diagonal"))).cast("long").alias("first_word"),
        F.max(F.when(is_base, F.col("diagonal"))).cast("long").alias("last_word"),
        F.array_sort(F.collect_set(F.when(is_base, F.col("label")))).alias("base_labels"),
        F.array_sort(F.collect_set(F.when(is_notice, F.col("label")))).alias("notices"),
        F.max(F.when(is_base | is_notice, F.col("share")).otherwise(0.0)).alias("score")).drop("row")


def licensed_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every document with the licenses that it names."""
    found = scan_licenses(read_table(spark, corpus_dir, "documents"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base_labels", ",").alias("base_labels"),
                        F.array_join(F.array_sort(F.array_union("base_labels", "notices")), ",").alias("labels"), "score")
