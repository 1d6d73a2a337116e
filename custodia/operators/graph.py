"""Iterative graph algorithms over node and edge DataFrames.

Each round is a join of the current state with the edges and an aggregate,
so the work is distributed by node. The state is checkpointed every few
rounds to keep plans short and recovery cheap. Node ids are any comparable
column type; the columns are named node / src, dst (and w for weights).
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.sources import cut_lineage


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component): component is the smallest node reachable from the
    node when edges are taken in both directions (label propagation).

    Rounds end when no label changes."""
    both = (
        edges.select("src", "dst")
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .filter(F.col("src") != F.col("dst"))
        .distinct()
    )
    both = cut_lineage(both)
    labels = cut_lineage(nodes.select("node", F.col("node").alias("component")))
    while True:
        cand = (
            both.join(labels.withColumnRenamed("node", "src"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("component").alias("_cand"))
        )
        new = labels.join(cand, "node", "left").select(
            "node",
            F.when(F.col("_cand") < F.col("component"), F.col("_cand"))
            .otherwise(F.col("component"))
            .alias("component"),
            (F.col("_cand") < F.col("component")).alias("_changed"),
        )
        new = cut_lineage(new)
        changed = new.filter(F.col("_changed")).limit(1).count() > 0
        labels = new.drop("_changed")
        if not changed:
            return labels


def component_sizes(components: DataFrame) -> DataFrame:
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component").select("node", "component", "size")


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    check_every: int = 10,
) -> DataFrame:
    """(node, rank): stationary ranks of a damped random walk.

    The ranks solve r(b) = (1-d)/N + d * (sum_a r(a) w(a,b)/out(a) + D/N),
    where D is the rank held by nodes without out-edges; self-loops are
    ignored and ranks sum to one. Because the dangling term adds the same
    amount to every node, r is proportional to the solution x of
    x(b) = (1-d)/N + d * sum_a x(a) w(a,b)/out(a), so the rounds iterate x
    with one join and one aggregate and no global sum, and x is normalized
    once at the end. Every check_every rounds the state is checkpointed and
    the L1 change of the normalized ranks is measured; rounds stop only below
    the tolerance.
    """
    e = edges.filter(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.sum("w").alias("w"))
    out = e.groupBy("src").agg(F.sum("w").alias("_out"))
    share = cut_lineage(e.join(out, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("p")))
    node_list = cut_lineage(nodes.select("node").distinct())
    n = node_list.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    base = (1.0 - damping) / n
    x = cut_lineage(node_list.select("node", F.lit(1.0 / n).alias("x")))
    checked = x
    for i in count(1):
        inflow = (
            x.select(F.col("node").alias("src"), "x")
            .join(share, "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("x") * F.col("p")).alias("_in"))
        )
        x = node_list.join(inflow, "node", "left").select(
            "node", (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("x")
        )
        if i % check_every == 0:
            x = cut_lineage(x)
            # The change over the last check_every rounds bounds the change
            # of a single round from above.
            sa = x.agg(F.sum("x")).scalar()
            sb = checked.agg(F.sum("x")).scalar()
            moved = (
                x.alias("a").join(checked.alias("b"), "node")
                .agg(F.sum(F.abs(F.col("a.x") / sa - F.col("b.x") / sb)))
                .first()[0]
            )
            checked = x
            if moved is not None and moved < tolerance:
                break
    total = x.agg(F.sum("x")).scalar()
    return x.select("node", (F.col("x") / total).alias("rank"))


def hops_from(nodes: DataFrame, edges: DataFrame, source) -> DataFrame:
    """(node, hops): length of the shortest directed path from `source`;
    null when unreachable (breadth-first search by rounds)."""
    adj = cut_lineage(edges.select("src", "dst").distinct())
    reached = cut_lineage(nodes.filter(F.col("node") == F.lit(source)).select("node", F.lit(0).alias("hops")))
    frontier = reached
    for k in count(1):
        nxt = (
            frontier.select(F.col("node").alias("src"))
            .join(adj, "src")
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(reached, "node", "left_anti")
            .withColumn("hops", F.lit(k))
        )
        nxt = cut_lineage(nxt)
        if nxt.isEmpty():
            break
        reached = cut_lineage(reached.unionByName(nxt))
        frontier = nxt
    return nodes.join(reached, "node", "left").select("node", F.col("hops").cast("int").alias("hops"))
