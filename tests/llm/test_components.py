"""Connected components against a search through the whole graph."""

from __future__ import annotations

import random

import pytest

from sitebook.llm.components import components


def smallest_reachable(edges: list[tuple[int, int]]) -> dict[int, int]:
    near: dict[int, set[int]] = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found: dict[int, int] = {}
    for node in sorted(near):
        reach = [] if node in found else [node]
        while reach:
            if (at := reach.pop()) not in found:
                found[at] = node
                reach += near[at]
    return found


rng = random.Random(3)
GRAPHS = {
    "star": [(1, i) for i in range(2, 300)],
    "star around its largest node": [(500, i) for i in range(2, 300)],
    "chain": [(i, i + 1) for i in range(60)],
    "chain in no order": [(i * 37 % 101, (i + 1) * 37 % 101) for i in range(90)],
    "random": [(rng.randrange(400), rng.randrange(400)) for _ in range(260)],
    "repeated and turned round": [(1, 2), (2, 1), (1, 2), (4, 3), (3, 5)],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_components_equal_a_search(spark, name):
    edges = [(a, b) for a, b in GRAPHS[name] if a != b]
    rows = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == smallest_reachable(edges)


def test_no_edges(spark):
    assert components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0
