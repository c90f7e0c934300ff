"""Connected components against a plain union-find, on chains, stars and random graphs."""

from __future__ import annotations

import random

import pytest

from rewardlens.operators.components import connected_components, link_components


def union_find(links):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def graphs():
    pick = random.Random(5)
    yield "rising chain", [(i, i + 1) for i in range(300)]
    yield "falling chain", [(i + 1, i) for i in reversed(range(300))]
    order = pick.sample(range(1000), 300)
    yield "shuffled chain", list(zip(order, order[1:]))
    yield "star", [(500, i) for i in range(400)]
    yield "random", [(pick.randrange(400), pick.randrange(400)) for _ in range(260)] + [(None, 3), (7, 7)]
    yield "empty", []


@pytest.mark.parametrize("name,links", list(graphs()))
def test_components_equal_union_find(spark, name, links):
    got = link_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == union_find(links)


def test_long_chain_of_shared_keys_is_one_component(spark):
    nodes = spark.range(1000).withColumnRenamed("id", "node")
    keys = nodes.selectExpr("node", "explode(array(1000 - node, 999 - node)) AS key")
    got = connected_components(nodes, keys)
    assert got.count() == 1000 and got.where("component <> 0").count() == 0
