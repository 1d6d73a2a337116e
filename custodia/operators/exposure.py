"""Earliest exposure in a network of persons and places that meet only at certain times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custodia.operators.facilities import broadcast_if_small
from custodia.sources import cut_lineage


def _reached(exposed: str) -> Column:
    """When an exposure that began at `exposed` reaches a visit, null if it never began or the visit ends before."""
    seen = F.col(exposed).isNotNull() & (F.col("end").isNull() | (F.col("end") > F.col(exposed)))
    return F.when(seen, F.greatest("start", exposed))


def trace_exposure(visits: DataFrame, source: str, since: dt.datetime) -> DataFrame:
    """The visits (id, person, place, start, end) that an exposure reaches, with exposed_at.

    `source` is a place exposed from `since` on. Exposure never ends. Whoever is
    in an exposed place is exposed, and an exposed person exposes every place
    they are in, each at the earliest moment possible. A visit covers its start
    but not its end; one without an end never ends.

    Only the exposure times of places are carried from round to round. A round
    takes them to the persons there and on to the places these visit, so the
    number of rounds is that of the longest chain of places. The loop ends when
    no place is exposed earlier than before.
    """
    covering = F.col("end").isNull() | ((F.col("end") > F.col("start")) & (F.col("end") > F.lit(since)))
    visits = cut_lineage(visits.filter(covering).select("id", "person", "place", "start", "end").repartition("person"))
    spark = visits.sparkSession
    places = spark.createDataFrame([(source, since)], "place string, place_at timestamp_ntz")
    person = Window.partitionBy("person")
    while True:
        exposed = visits.join(broadcast_if_small(places), "place", "left").withColumn("person_at", F.min(_reached("place_at")).over(person))
        onward = exposed.filter(F.col("person_at").isNotNull()).groupBy("place").agg(F.min(_reached("person_at")).alias("reached"), F.first("place_at").alias("place_at"))
        earlier = F.col("reached").isNotNull() & (F.col("place_at").isNull() | (F.col("reached") < F.col("place_at")))
        changed = cut_lineage(onward.filter(earlier).select("place", F.col("reached").alias("place_at")))
        if changed.isEmpty():
            break
        places = cut_lineage(places.join(changed.select("place"), "place", "left_anti").unionByName(changed))
    # greatest and least skip nulls: a visit counts if its person or its place is exposed.
    first = exposed.withColumn("first", F.least("person_at", "place_at"))
    hit = first.withColumn("exposed_at", _reached("first")).filter(F.col("exposed_at").isNotNull())
    return hit.select("id", "person", "place", "exposed_at")
