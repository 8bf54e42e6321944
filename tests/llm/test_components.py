"""Components of links against a union-find in plain Python."""

import random

import pytest

from strata.llm.components import connected_components


def smallest_reachable(links):
    up = {}

    def top(x):
        while up.setdefault(x, x) != x:
            x = up[x]
        return x

    for a, b in links:
        if a != b:
            low, high = sorted((top(a), top(b)))
            up[high] = low
    return {x: top(x) for x in up}


CHAIN = [(i, i + 1) for i in range(60)]
RANDOM = [tuple(random.Random(i).choices(range(300), k=2)) for i in range(170)]


@pytest.mark.parametrize("links", [[], [(5, 5)], [(2, 9), (9, 2), (2, 4)], CHAIN, RANDOM])
def test_every_node_gets_the_smallest_id_it_reaches(spark, links):
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r["node"]: r["root"] for r in found.collect()} == smallest_reachable(links)
