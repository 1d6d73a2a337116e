"""Aggregates used by the reports: exact medians, approximate distinct counts
and null-safe joins of aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on keys where null equals null (aggregates keep a null group).

    Right sides here are per-key aggregates. Adaptive execution measures them
    when their stage completes and broadcasts them when small; otherwise its
    skew handling splits a hot key of the left side across tasks. A row-count
    check would instead re-run the plan that feeds the aggregate.
    """
    r = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def _median_by_running_count(c: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Lower median from (keys, _v, _n) value counts by a running count."""
    w = Window.partitionBy(*keys)
    run = w.orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    c = c.withColumns({"_cum": F.sum("_n").over(run), "_tot": F.sum("_n").over(w)})
    target = F.floor((F.col("_tot") + 1) / 2)
    return c.filter((F.col("_cum") >= target) & (F.col("_cum") - F.col("_n") < target)).select(
        *keys, F.col("_v").alias(name)
    )


MEDIAN_SKETCH_ACCURACY = 10000


def lower_median(df: DataFrame, keys: list[str], value: str | Column, name: str = "median") -> DataFrame:
    """Exact median per group, the lower middle value for an even count.

    A group may hold a large share of all rows, so no group is sorted whole.
    A mergeable quantile sketch (partial aggregation) gives each group a
    narrow value range around the median rank; counting the rows below and
    within it locates the median. The rows inside the range (about 0.1% of the
    group, or all that tie at the median) are counted by value, and a running
    count over these values finds the median. Groups whose range misses the median rank
    fall back to counting each distinct value and walking a running count.
    """
    v = value if isinstance(value, Column) else F.col(value)
    base = df.select(*keys, v.alias("_v")).filter(F.col("_v").isNotNull())
    eps = 5.0 / MEDIAN_SKETCH_ACCURACY
    sketch = F.percentile_approx("_v", [0.5 - eps, 0.5 + eps], MEDIAN_SKETCH_ACCURACY)
    bounds = base.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), sketch.alias("_q")).select(
        *keys,
        F.floor((F.col("_n") + 1) / 2).alias("_k"),
        F.col("_q")[0].alias("_lo"),
        F.col("_q")[1].alias("_hi"),
    )
    tagged = join_null_safe(base, bounds, keys)
    counts = tagged.groupBy(*keys).agg(
        F.first("_k").alias("_k"),
        F.count_if(F.col("_v") < F.col("_lo")).alias("_below"),
        F.count_if(F.col("_v") <= F.col("_hi")).alias("_upto"),
    )
    hit = (F.col("_below") < F.col("_k")) & (F.col("_k") <= F.col("_upto"))
    inside = join_null_safe(
        tagged.filter((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))).select(*keys, "_v"),
        counts.filter(hit).select(*keys, (F.col("_k") - F.col("_below")).alias("_r")),
        keys,
    )
    values = inside.groupBy(*keys, "_r", "_v").agg(F.count(F.lit(1)).alias("_n"))
    run = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    found = values.withColumn("_cum", F.sum("_n").over(run)).filter(
        (F.col("_cum") >= F.col("_r")) & (F.col("_cum") - F.col("_n") < F.col("_r"))
    ).select(*keys, F.col("_v").alias(name))
    missed = counts.filter(~hit).select(*keys)
    rest = join_null_safe(base, missed, keys, "left_semi").groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_n"))
    return found.unionByName(_median_by_running_count(rest, keys, name))


def approx_distinct_exact_small(
    df: DataFrame,
    keys: list[str],
    value: str,
    name: str,
    rsd: float = 0.01,
    exact_below: int = 200,
) -> DataFrame:
    """Distinct count per group: a HyperLogLog++ estimate for large groups and
    an exact count for groups whose estimate is below `exact_below`.

    Sketches merge across partitions, so large groups never shuffle their
    values; only the rows of small groups take the exact two-level count.
    """
    est = df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).alias("_est"))
    small = est.filter(F.col("_est") < exact_below).select(*keys)
    exact = (
        join_null_safe(df.select(*keys, value), small, keys, "left_semi")
        .groupBy(*keys)
        .agg(F.count_distinct(value).alias("_exact"))
    )
    out = join_null_safe(est, exact, keys, "left")
    return out.select(*keys, F.coalesce("_exact", "_est").cast("bigint").alias(name))
