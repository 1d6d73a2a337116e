"""The facility transfer network, and transfer chains of stays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custodia.columns import COLUMNS as C
from custodia.operators import graph
from custodia.operators.exposure import trace_exposure
from custodia.plans import stays as S
from custodia.plans import steps
from custodia.sources import cut_lineage


def _network(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Nodes (facility codes of the stints) and directed legs between them.

    Both are materialized once, because every round of the iterative
    algorithms reads them.
    """
    d = steps.deduped_stints(spark, data_dir)
    nodes = cut_lineage(d.filter(F.col(C.facility).isNotNull()).select(F.col(C.facility).alias("node")).distinct())
    legs = (
        steps.legs(spark, data_dir)
        .filter(F.col("next_detention_facility_code").isNotNull())
        .groupBy(F.col(C.facility).alias("src"), F.col("next_detention_facility_code").alias("dst"))
        .agg(F.count(F.lit(1)).alias("w"))
    )
    return nodes, cut_lineage(legs)


def facility_transfer_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of facilities connected by any transfer, ignoring direction."""
    nodes, legs = _network(spark, data_dir)
    comp = graph.component_sizes(graph.connected_components(nodes, legs))
    return comp.select(F.col("node").alias(C.facility), "component", "size")


def facility_transfer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility importance by a damped random walk over transfer legs."""
    nodes, legs = _network(spark, data_dir)
    return graph.pagerank(nodes, legs).select(F.col("node").alias(C.facility), "rank")


def transfer_hops_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest transfers from the facility with the most stints to each facility."""
    nodes, legs = _network(spark, data_dir)
    d = steps.deduped_stints(spark, data_dir).filter(F.col(C.facility).isNotNull())
    hub = (
        d.groupBy(C.facility)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col(C.facility).asc())
        .first()
    )
    if hub is None:
        return nodes.select(F.col("node").alias(C.facility), F.lit(None).cast("int").alias("hops"))
    hops = graph.hops_from(nodes, legs, hub[C.facility])
    return hops.select(F.col("node").alias(C.facility), "hops")


def merge_transfer_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Custody periods: chains of stays linked by transfers, merged.

    A stay whose final reason is 'Transferred' links to the person's next
    stay; a chain is a run of consecutive linked stays, so the transitive
    merge is a running count of chain starts over the person's stays in
    number order, with no repeated rounds.
    """
    b = steps.backfilled_stints(spark, data_dir)
    order = F.struct(F.col(C.in_ts), F.col(C.out_ts).isNull(), F.col(C.out_ts), F.col(C.detention_id))
    st = b.groupBy(C.uid, C.stay_id, C.stay_number).agg(
        F.min(C.stay_in_ts).alias("start"),
        F.max_by(C.stay_reason, order).alias("reason"),
        F.max_by(C.stay_out_ts, order).alias("end"),
    )
    w = Window.partitionBy(C.uid).orderBy(C.stay_number, C.stay_id)
    linked_before = F.coalesce(
        (F.lag("reason").over(w) == C.transferred) & (F.lag(C.stay_number).over(w) == F.col(C.stay_number) - 1),
        F.lit(False),
    )
    st = st.withColumn("_starts", F.when(linked_before, 0).otherwise(1))
    st = st.withColumn("_chain", F.sum("_starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    last = F.struct(F.col(C.stay_number), F.col(C.stay_id))
    return st.groupBy(C.uid, "_chain").agg(
        F.max_by(C.stay_id, last).alias("period_id"),
        F.min("start").alias("period_start"),
        F.max_by("end", last).alias("period_end"),
        F.max_by("reason", last).alias("reason"),
        F.count(F.lit(1)).alias("stays"),
    ).select("period_id", C.uid, "period_start", "period_end", "reason", "stays")


#: When the busiest facility becomes exposed in trace_facility_exposure.
EXPOSED_SINCE = dt.datetime(2024, 1, 1)


def trace_facility_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stints that an infection at the busiest facility could have reached, and when."""
    stints = cut_lineage(steps.deduped_stints(spark, data_dir).select(C.detention_id, C.uid, C.facility, C.in_ts, C.out_ts))
    hub = stints.groupBy(C.facility).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), C.facility).first()
    visits = stints.toDF("id", "person", "place", "start", "end")
    reached = trace_exposure(visits, hub[C.facility] if hub else "", EXPOSED_SINCE)
    return reached.toDF(C.detention_id, C.uid, C.facility, "exposed_at")
