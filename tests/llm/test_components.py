"""Component labels against a plain union-find."""

from __future__ import annotations

import random

import pytest

from orderflow.llm.components import component_labels


def expected(edges):
    parent = {x: x for e in edges for x in e}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return sorted((x, root(x)) for x in {x for a, b in edges if a != b for x in (a, b)})


RANDOM = random.Random(7)


@pytest.mark.parametrize("edges", [
    [(i, i + 1) for i in range(40)],
    [(RANDOM.randrange(120), RANDOM.randrange(120)) for _ in range(90)],
    [(9, i) for i in range(9)] + [(9, 3), (3, 9), (5, 5), (20, 20)],
], ids=["chain", "random", "star with repeats and loops"])
def test_labels_are_the_smallest_node_of_each_component(spark, edges):
    labels = component_labels(spark.createDataFrame(edges, "a int, b int"), "a", "b")
    assert sorted(tuple(r) for r in labels.collect()) == expected(edges)


def test_no_edges(spark):
    assert component_labels(spark.createDataFrame([], "a int, b int"), "a", "b").isEmpty()
