"""Frequent paths: sequences of places that many routes pass in order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.operators.facilities import broadcast_if_small
from custodia.sources import cut_lineage


def frequent_paths(routes: DataFrame, least: int) -> DataFrame:
    """(path, n) for every path of two or more places that `least` routes or more follow.

    `routes` has a column `route`, an array of places. A route follows a path if
    it has the path's places in that order; others may lie between. Paths grow by
    one place a round. A path is only extended if it is frequent itself, because
    no longer path is followed by more routes. For each path, a route is known by
    what remains of it after the path's first match, and equal remains are
    counted together, so popular routes cost little.
    """
    ends = routes.groupBy(F.col("route").alias("rest")).agg(F.count(F.lit(1)).alias("n"))
    ends = cut_lineage(ends.select(F.array().cast(routes.schema["route"].dataType).alias("path"), "rest", "n"))
    found = None
    while True:
        longer = ends.select("path", "rest", "n", F.explode(F.array_distinct("rest")).alias("place"))
        rest = F.expr("slice(rest, cast(array_position(rest, place) as int) + 1, size(rest))")
        longer = longer.select(F.concat("path", F.array("place")).alias("path"), rest.alias("rest"), "n")
        longer = cut_lineage(longer.groupBy("path", "rest").agg(F.sum("n").alias("n")))
        frequent = cut_lineage(longer.groupBy("path").agg(F.sum("n").alias("n")).filter(F.col("n") >= least))
        found = frequent if found is None else found.unionByName(frequent)
        if frequent.isEmpty():
            return found.filter(F.size("path") > 1)
        ends = longer.filter(F.size("rest") > 0).join(broadcast_if_small(frequent.select("path")), "path", "left_semi")
