"""Connected components against a plain union-find."""

import numpy as np
import pytest

from snowfold.llm.components import connected_components, from_smallest


def union_find(edges):
    parent = {}

    def root(node):
        parent.setdefault(node, node)
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        if a != b:
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    return sorted((node, root(node)) for node in parent)


def random_edges(nodes, count):
    return np.random.default_rng(count).integers(-nodes, nodes, (count, 2)).tolist()


@pytest.mark.parametrize(
    "edges",
    [
        [],
        [(5, 5)],
        [(1, 2), (2, 1), (1, 2), (1, 3)],
        [(i, i + 1) for i in range(-40, 40)],
        [(9, i) for i in range(20)],
        random_edges(60, 50),
        random_edges(60, 120),
    ],
    ids=["none", "itself", "repeated", "path", "star around its largest node", "sparse", "dense"],
)
def test_components_equal_union_find(spark, edges):
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == union_find(edges)


def test_stars_are_led_from_their_smallest_node():
    roots, others = np.array([7, 7, 4, 9]), np.array([3, 8, 6, 2])
    links = list(zip(*(side.tolist() for side in from_smallest(roots, others)), strict=True))
    assert union_find(links) == union_find(zip(roots.tolist(), others.tolist(), strict=True))
    assert {a for a, b in links if a != b} == {2, 3, 4}
