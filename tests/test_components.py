"""Connected components against a plain union-find, and on chains that grow slowest."""

import random

from personae.operators import components


def brute(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in list(parent)}


def linked(spark, edges):
    frame = spark.createDataFrame(edges, "a long, b long")
    return {r.node: r.component for r in components.connected_components(frame).collect()}


def test_random_graph_with_loops_and_null_ends(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(500, 500), (7, 7)]
    assert linked(spark, edges + [(None, 1), (2, None), edges[0]]) == brute(edges)


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    n, rounds = 2000, []
    order = [1, *range(n, 1, -1)]
    stage_at = components.stage_at
    monkeypatch.setattr(components, "stage_at", lambda df, path: rounds.append(path) or stage_at(df, path))
    assert set(linked(spark, list(zip(order, order[1:]))).values()) == {1}
    assert sum("/large-" in path for path in rounds) <= 30


def test_no_edges(spark):
    assert linked(spark, []) == {}
