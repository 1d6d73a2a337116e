"""Exact ranks within groups of any size, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slices that a group's order is cut into. Each slice is sorted on its own.
SLICES = 1 << 14


def hash_slice(hashed: Column) -> Column:
    """The slice of a 64-bit hash; slices follow the order of the hashes."""
    return F.shiftright(hashed, 50).cast("int")


def with_rank(df: DataFrame, keys: list[str], slice_: str, order: list[str], rank: str, size: str) -> DataFrame:
    """Add each row's rank from 0 within its keys, and the number of rows with these keys.

    `slice_` names an integer column that rises with `order` and spreads a group
    evenly over about SLICES values. Slices are counted first, with map-side
    sums. A row's rank is the number of rows in earlier slices plus its place
    within its own. A group with a third of all rows is therefore sorted by many
    tasks. Key columns must not be null.
    """
    counts = df.groupBy(*keys, slice_).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*keys)
    before = counts.select(
        *keys,
        slice_,
        F.coalesce(
            F.sum("_n").over(group.orderBy(slice_).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
        F.sum("_n").over(group).alias(size),
    )
    placed = df.withColumn("_place", F.row_number().over(Window.partitionBy(*keys, slice_).orderBy(*order)))
    return (
        placed.join(before, [*keys, slice_])
        .withColumn(rank, F.col("_before") + F.col("_place") - 1)
        .drop("_before", "_place")
    )
