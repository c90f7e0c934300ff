"""The corpus pipeline over small made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_drop_what_they_should(spark, tmp_path):
    pick = random.Random(4)

    def text(n):
        return " ".join(f"w{pick.randrange(4000)}" for _ in range(n))

    item, base = text(40), text(900)
    toxic = [(i, f"{text(30)} idiot {text(5)}", 1) for i in range(100, 160)]
    clean = [(i, text(40), 0) for i in range(200, 330)]
    others = [(1, base), (2, base.replace(" ", "  ")), (3, base + " more"), (4, f"{text(100)} {item}"), (5, None), (6, "")]
    docs = [(i, t, "en", "s", 1) for i, t, *_ in [*toxic, *clean, *others]]
    for name, rows, schema in (
            ("documents", docs, "doc_id long, text string, lang string, source string, n_chars long"),
            ("labels", [(i, y) for i, _, y in toxic + clean], "doc_id long, toxic int"),
            ("benchmark", [(9, item)], "item_id long, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in rows.collect()} == {i for i, *_ in clean} | {1, 5}
