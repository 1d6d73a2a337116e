"""Graph operators against brute-force versions on small built graphs."""

import pytest

from custodia.operators import graph

EDGES = [("a", "b", 3), ("b", "c", 1), ("c", "a", 2), ("c", "d", 1), ("e", "f", 1), ("f", "f", 4), ("b", "b", 2)]
NODES = ["a", "b", "c", "d", "e", "f", "g"]


def frames(spark):
    nodes = spark.createDataFrame([(n,) for n in NODES], "node string")
    edges = spark.createDataFrame(EDGES, "src string, dst string, w long")
    return nodes, edges


def brute_components():
    comp = {n: n for n in NODES}
    changed = True
    while changed:
        changed = False
        for s, d, _ in EDGES:
            m = min(comp[s], comp[d])
            if comp[s] != m or comp[d] != m:
                comp[s] = comp[d] = m
                changed = True
    return comp


def brute_pagerank(d=0.85, rounds=2000):
    n = len(NODES)
    w = {}
    for s, t, x in EDGES:
        if s != t:
            w[(s, t)] = w.get((s, t), 0) + x
    out = {}
    for (s, _), x in w.items():
        out[s] = out.get(s, 0) + x
    r = {v: 1 / n for v in NODES}
    for _ in range(rounds):
        dangling = sum(r[v] for v in NODES if v not in out)
        nr = {v: (1 - d) / n + d * dangling / n for v in NODES}
        for (s, t), x in w.items():
            nr[t] += d * r[s] * x / out[s]
        r = nr
    return r


def test_components_match_brute_force(spark):
    nodes, edges = frames(spark)
    got = {r.node: (r.component, r.size) for r in graph.component_sizes(graph.connected_components(nodes, edges)).collect()}
    comp = brute_components()
    sizes = {c: sum(1 for v in comp.values() if v == c) for c in comp.values()}
    assert got == {v: (comp[v], sizes[comp[v]]) for v in NODES}


def test_pagerank_matches_brute_force(spark):
    nodes, edges = frames(spark)
    got = {r.node: r.rank for r in graph.pagerank(nodes, edges, check_every=5).collect()}
    want = brute_pagerank()
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for v in NODES:
        assert got[v] == pytest.approx(want[v], abs=1e-8)


def test_hops_match_brute_force(spark):
    nodes, edges = frames(spark)
    got = {r.node: r.hops for r in graph.hops_from(nodes, edges, "a").collect()}
    assert got == {"a": 0, "b": 1, "c": 2, "d": 3, "e": None, "f": None, "g": None}


def test_network_queries_on_stored_tables(spark, sf0001):
    from collections import deque

    from pyspark.sql import functions as F

    from custodia.plans import network, steps

    legs = steps.legs(spark, sf0001).filter(F.col("next_detention_facility_code").isNotNull())
    edge_rows = legs.select("detention_facility_code", "next_detention_facility_code").collect()
    node_rows = steps.deduped_stints(spark, sf0001).filter(F.col("detention_facility_code").isNotNull())
    counts = {r[0]: r[1] for r in node_rows.groupBy("detention_facility_code").count().collect()}
    nodes = set(counts)
    adj = {}
    for s, d in edge_rows:
        adj.setdefault(s, []).append(d)
    hub = sorted(counts, key=lambda c: (-counts[c], c))[0]
    dist = {hub: 0}
    q = deque([hub])
    while q:
        v = q.popleft()
        for w in adj.get(v, []):
            if w not in dist:
                dist[w] = dist[v] + 1
                q.append(w)
    got = {r[0]: r[1] for r in network.transfer_hops_from_hub(spark, sf0001).collect()}
    assert got == {v: dist.get(v) for v in nodes}

    comp = {v: v for v in nodes}
    changed = True
    while changed:
        changed = False
        for s, d in edge_rows:
            m = min(comp[s], comp[d])
            if comp[s] != m or comp[d] != m:
                comp[s] = comp[d] = m
                changed = True
    got = {r[0]: r[1] for r in network.facility_transfer_components(spark, sf0001).collect()}
    assert got == comp

    n = len(nodes)
    w = {}
    for s, d in edge_rows:
        if s != d:
            w[(s, d)] = w.get((s, d), 0) + 1
    out = {}
    for (s, _), x in w.items():
        out[s] = out.get(s, 0) + x
    r = {v: 1 / n for v in nodes}
    for _ in range(400):
        dangling = sum(r[v] for v in nodes if v not in out)
        nr = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for (s, d), x in w.items():
            nr[d] += 0.85 * r[s] * x / out[s]
        r = nr
    got = {row[0]: row[1] for row in network.facility_transfer_rank(spark, sf0001).collect()}
    assert set(got) == nodes
    assert max(abs(got[v] - r[v]) for v in nodes) < 1e-9
