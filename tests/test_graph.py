"""Iterative graph jobs against direct computations on small made-up graphs."""

import numpy as np
from pyspark.sql import functions as F

from tagflow.operators.graph import chain_roots, components, pagerank


def test_pagerank_matches_dense_solution(spark):
    edges = [(1, 2, 3), (2, 3, 1), (3, 1, 1), (3, 2, 2), (4, 3, 5)]
    nodes = [1, 2, 3, 4, 5]
    e = spark.createDataFrame(edges, "src long, dst long, w long")
    v = spark.createDataFrame([(n,) for n in nodes], "id long")
    got = {r.id: r.rank for r in pagerank(v, e).collect()}
    n, d = len(nodes), 0.85
    idx = {x: i for i, x in enumerate(nodes)}
    m = np.zeros((n, n))
    out = {}
    for a, b, w in edges:
        out[a] = out.get(a, 0) + w
    for a, b, w in edges:
        m[idx[b], idx[a]] += w / out[a]
    for x in nodes:
        if x not in out:
            m[:, idx[x]] = 1.0 / n
    want = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    for x in nodes:
        assert abs(got[x] - want[idx[x]]) < 1e-10
    assert abs(sum(got.values()) - 1) < 1e-10


def test_components_and_chains(spark):
    e = spark.createDataFrame([("b", "c"), ("c", "d"), ("x", "y")], "a string, b string")
    v = e.select(F.col("a").alias("id")).union(e.select(F.col("b").alias("id"))).distinct()
    comp = {r.id: r.component for r in components(v, e).collect()}
    assert comp == {"b": "b", "c": "b", "d": "b", "x": "x", "y": "x"}
    parents = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 3), (5, None), (6, 5)],
                                    "id long, parent long")
    roots = {r.id: (r.depth, r.root_id) for r in chain_roots(parents).collect()}
    assert roots == {1: (0, 1), 2: (1, 1), 3: (2, 1), 4: (3, 1), 5: (0, 5), 6: (1, 5)}
