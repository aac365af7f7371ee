"""Connected components compared with a union-find over the same rows."""

from __future__ import annotations

import random

import pytest

from meridian.operators.graph import connected_components


def _expected(rows):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for node, group in rows:
        root[find(("node", node))] = find(("group", group))
    members = {}
    for node, _ in rows:
        members.setdefault(find(("node", node)), []).append(node)
    return {node: min(found) for found in members.values() for node in found}


def _random(nodes, count):
    rng = random.Random(nodes)
    return [(rng.randrange(nodes), rng.randrange(nodes)) for _ in range(count)]


@pytest.mark.parametrize("rows", [
    _random(300, 200),
    [(i + k, i) for i in range(150) for k in (0, 1)],
    [(i, 7) for i in range(50)] * 2,
    [(i, i) for i in range(5)],
    [],
], ids=["random", "chain", "one group", "alone", "empty"])
def test_components_equal_union_find(spark, rows):
    frame = spark.createDataFrame([*rows, (None, 1), (900, None)], "n long, g long")
    found = connected_components(frame, "n", "g").collect()
    assert len(found) == len({r.n for r in found})
    assert {r.n: r.component for r in found} == _expected(rows)
