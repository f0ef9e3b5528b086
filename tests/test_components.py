"""Connected components against a union-find on one machine."""

import random

from cartonwise.operators.components import connected_components


def union_find(edges):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def test_components_of_paths_stars_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(1000, 1100)] + [(7, 2000 + i) for i in range(50)]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(160)]
    rows = edges + [(a, b) for b, a in edges[:20]] + [(None, 3), (5000, 5000)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(rows, "src long, dst long")).collect()}
    assert got == union_find([e for e in edges if e[0] != e[1]])


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0
