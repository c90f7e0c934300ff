"""The random field against brute force over all tag sequences, and on held-out documents."""

from __future__ import annotations

import random
from itertools import product

import numpy as np

from rewardlens.llm import toxicity


def test_marginals_equal_summing_over_all_tag_sequences():
    pick = np.random.default_rng(3)
    sizes = np.array([3, 1, 6, 2, 6])
    odds, change = pick.normal(size=sizes.sum()), (-0.7, 0.4, 1.1)
    got = toxicity.marginals(odds, sizes, change)[2]
    want, cost = [], {(0, 0): 0, (0, 1): change[0], (1, 0): change[1], (1, 1): change[2]}
    for own in np.split(odds, np.cumsum(sizes)[:-1]):
        mass = np.zeros((len(own), 2))
        for tags in product((0, 1), repeat=len(own)):
            weight = np.exp(own @ np.array(tags) + sum(cost[x] for x in zip(tags, tags[1:])))
            for i, tag in enumerate(tags):
                mass[i, tag] += weight
        want += np.log(mass[:, 1] / mass[:, 0]).tolist()
    assert np.allclose(got, want)


def labelled(n):
    """Made-up sentences; those with an insult of the list are toxic."""
    pick = random.Random(n)
    words = [f"w{i}" for i in range(300)]
    for i in range(n):
        toxic = pick.random() < 0.3
        text = [pick.choice(words) for _ in range(pick.randint(3, 60))]
        if toxic:
            text[pick.randrange(len(text))] = pick.choice(["Idiot!", "moron", "scum,"])
        yield i, " ".join(text), int(toxic)


def test_held_out_documents(spark, tmp_path):
    rows = list(labelled(900))
    docs = [(i, t, "x") for i, t, _ in rows] + [(9001, None, "x"), (9002, "", "x"), (9003, "w1 " * 90_000 + "idiot", "x")]
    spark.createDataFrame(docs, "doc_id long, text string, score string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, y) for i, _, y in rows] + [(9001, None)], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    got = {r.doc_id: r for r in toxicity.toxic_documents(spark, str(tmp_path)).collect()}
    tested = [(got[i].predicted, y) for i, _, y in rows if got[i].held_out]
    assert len(tested) > 100 and sum(a == b for a, b in tested) / len(tested) > 0.97
    assert [got[i].predicted for i in (9001, 9002, 9003)] == [0, 0, 1]
    table = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = toxicity.drop_toxic(spark, table, str(tmp_path))
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if not r.predicted}


def test_spans_and_lack_of_labels(spark):
    field = toxicity.learn([(t, y == 1) for _, t, y in labelled(400)], 0.3)
    docs = spark.createDataFrame([(1, "Dû w1 w2. You IDIOT, w3")], "doc_id long, text string")
    row = toxicity.toxicity(docs, field).first()
    assert [row.doc.text[s.start:s.end] for s in row.found.spans] == ["IDIOT"]
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.toxicity(docs, toxicity.sample_labelled(docs, labels)).first().found.score < 0.5
    assert toxicity.toxicity(docs.limit(0), field).count() == 0
