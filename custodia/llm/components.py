"""Connected components of a large graph by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.llm.frames import checkpointed


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b), root being the smallest node it reaches.

    Each round links every node's larger neighbours to its smallest one, then
    its smaller neighbours likewise. The edges never outgrow the input, and they
    turn into one star for each component within a few rounds, long chains
    included. The loop ends when a round changes nothing. Loops, repeated edges
    and edges with a null end are allowed and add nothing; no edges give no rows.
    """
    down = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = checkpointed(edges.filter("a <> b").select(*down).distinct())
    seen = None
    while True:
        sums = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))"), F.expr("sum(cast(xxhash64(b, a) as decimal(38, 0)))")).first()
        if sums == seen or sums[0] == 0:
            break
        seen = sums
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.filter("b > a").join(_smallest(both), "a")
        edges = larger.select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        smaller = edges.join(_smallest(edges), "a")
        ends = F.explode(F.array(F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
        edges = checkpointed(smaller.select(ends.alias("edge")).select("edge.*").filter("a <> b").distinct())
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select("b", "b").distinct())
