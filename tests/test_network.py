"""Graph jobs against plain-Python versions: power iteration and union-find."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from flightdeck.operators import graph
from flightdeck.plans import network
from flightdeck.sources import tables


def _routes(spark, folder):
    rows = tables.positions(spark, folder).where(
        F.col("origin_airport_iata").isNotNull() & F.col("destination_airport_iata").isNotNull()
    )
    return rows.groupBy("origin_airport_iata", "destination_airport_iata").agg(F.countDistinct("id").alias("w")).collect()


def _pagerank(edges, d=0.85):
    nodes = sorted({a for a, b, _ in edges} | {b for a, b, _ in edges})
    n = len(nodes)
    out = {}
    for a, b, w in edges:
        out.setdefault(a, []).append((b, w))
    r = {v: 1.0 / n for v in nodes}
    for _ in range(1000):
        dangling = sum(r[v] for v in nodes if v not in out)
        new = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for a, succ in out.items():
            tot = sum(w for _, w in succ)
            for b, w in succ:
                new[b] += d * r[a] * w / tot
        if sum(abs(new[v] - r[v]) for v in nodes) < 1e-15:
            r = new
            break
        r = new
    return r


def test_pagerank_matches_power_iteration(spark, small_dir):
    edges = [(a, b, w) for a, b, w in _routes(spark, small_dir) if a != b]
    want = _pagerank(edges)
    got = dict(network.run_airport_rank(spark, small_dir).collect())
    assert set(got) == set(want)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-4 * v


def test_components_match_union_find(spark, small_dir):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in _routes(spark, small_dir):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    want = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {r[0]: (r[1], r[2]) for r in network.run_route_components(spark, small_dir).collect()}
    assert got == want


def test_hop_distance_on_a_made_up_graph(spark):
    edges = spark.createDataFrame(
        [("A", "B"), ("B", "C"), ("C", "A"), ("A", "D"), ("D", "C"), ("E", "A"), ("C", "F")], "src string, dst string"
    )
    got = dict(graph.hop_distances(edges, "A").collect())
    assert got == {"A": 0, "B": 1, "D": 1, "C": 2, "F": 3}
