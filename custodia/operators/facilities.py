"""The facility dimension and joins against it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.columns import COLUMNS, HistoryColumns

# The seven facility columns the cleaning job joins onto stints.
FACILITY_COLUMNS = (
    "detention_facility_code",
    "latitude",
    "longitude",
    "city",
    "state",
    "type_detailed",
    "type_grouped",
)

# A dimension is broadcast only when its measured row count is at most this.
BROADCAST_MAX_ROWS = 200_000


def unique_by_key(df: DataFrame, key: str, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """One row per non-null key, all values taken from one input row.

    The kept row is the smallest of the key's rows in the order of the
    selected columns, so the result is deterministic. It is an ordinary
    aggregate, so a key repeated many times is reduced on every partition
    before the shuffle.
    """
    values = [c for c in columns if c != key]
    picked = F.min(F.struct(*[F.col(c) for c in values])).alias("_row")
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(picked)
        .select(key, *[F.col(f"_row.{c}").alias(c) for c in values])
    )


def facility_dimension(facility_list: DataFrame) -> DataFrame:
    """One row per facility code with the seven joined columns."""
    return unique_by_key(facility_list, "detention_facility_code", FACILITY_COLUMNS)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark a dimension for broadcast after checking its row count.

    Counting costs one small job over the dimension; beyond the bound the
    join falls back to a shuffle join on the key.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def enrich_with_facilities(
    stints: DataFrame,
    dimension: DataFrame,
    cols: HistoryColumns = COLUMNS,
    matched: str | None = None,
) -> DataFrame:
    """Left-join facility attributes by exact code; unknown codes keep the
    stint with null facility columns. Clashing names get '_right'."""
    dim = dimension
    clash = [c for c in dim.columns if c != cols.facility and c in stints.columns]
    dim = dim.withColumnsRenamed({c: f"{c}_right" for c in clash})
    if matched:
        dim = dim.withColumn(matched, F.lit(True))
    out = stints.join(broadcast_if_small(dim), on=cols.facility, how="left")
    if matched:
        out = out.withColumn(matched, F.coalesce(F.col(matched), F.lit(False)))
    return out
