"""Stay-level views shared by the stay reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.columns import COLUMNS as C


def stays_from_keyed(keyed: DataFrame) -> DataFrame:
    """One row per stay_id whose rows agree on the stay end time.

    start is the stay book-in time, end the stay book-out time (null when
    open). Stays whose rows disagree on the end (null counting) are left out.
    """
    end = F.struct(F.col(C.stay_out_ts).alias("e"))
    return (
        keyed.filter(F.col(C.stay_id).isNotNull())
        .groupBy(C.uid, C.stay_id)
        .agg(
            F.min(C.stay_in_ts).alias("start"),
            F.min(end).alias("_lo"),
            F.max(end).alias("_hi"),
        )
        .filter(F.col("_lo") == F.col("_hi"))
        .select(C.uid, C.stay_id, "start", F.col("_lo.e").alias("end"))
    )


def stays_with_first_facility(keyed: DataFrame, kept: str) -> DataFrame:
    """The stays of stays_from_keyed with the first_facility of their stints marked `kept`, from one pass.

    Stays left out there, and one row for a person's rows without a stay, are here
    with agreed = false: their last_book_in counts for the end of the table.
    Closed stays have no ids, which only open ones need.
    """
    end = F.struct(F.col(C.stay_out_ts).alias("e"))
    order = F.when(F.col(kept), F.struct(C.in_ts, C.detention_id))
    stays = keyed.groupBy(C.uid, C.stay_id).agg(
        F.min(C.stay_in_ts).alias("start"),
        F.min(end).alias("_lo"),
        F.max(end).alias("_hi"),
        F.min_by(C.facility, order).alias("first_facility"),
        F.max(C.in_ts).alias("last_book_in"),
    )
    open_only = [F.when(F.col("_lo.e").isNull(), F.col(c)).alias(c) for c in (C.uid, C.stay_id)]
    agreed = F.col(C.stay_id).isNotNull() & (F.col("_lo") == F.col("_hi"))
    return stays.select(*open_only, "start", F.col("_lo.e").alias("end"), "first_facility", "last_book_in", agreed.alias("agreed"))


def stay_cutoff(keyed: DataFrame):
    """The latest stay book-in time of the table, as a scalar subquery."""
    return keyed.agg(F.max(C.stay_in_ts)).scalar()


def first_facility(deduped: DataFrame) -> DataFrame:
    """The facility of each stay's earliest stint (book-in time, then id)."""
    order = F.struct(F.col(C.in_ts), F.col(C.detention_id))
    return deduped.groupBy(C.stay_id).agg(F.min_by(C.facility, order).alias("first_facility"))


def final_stint_values(deduped: DataFrame, columns: list[str]) -> DataFrame:
    """Values of each stay's final stint (latest book-in time, then id)."""
    order = F.struct(F.col(C.in_ts), F.col(C.detention_id))
    return deduped.groupBy(C.uid, C.stay_id).agg(
        *[F.max_by(c, order).alias(c) for c in columns]
    )


def stay_outcomes(keyed: DataFrame, *attributes: str) -> DataFrame:
    """The stays of stays_from_keyed with their outcome, facility `code` and attributes.

    All come from a stay's final rows, those with the latest book-in. The
    outcome is a reason other than a transfer: the stay's own, else the stint's.
    Failing both it is 'Transferred' if the stay says so. Open stays have none.
    The code and the attributes are the smallest non-null values.
    """
    final_reason = lambda c: F.min(F.when(F.col(c) != C.transferred, F.col(c)))
    by_book_in = keyed.groupBy(C.uid, C.stay_id, C.in_ts).agg(
        final_reason(C.stay_reason).alias("stay"),
        final_reason(C.reason).alias("stint"),
        F.max(F.when(F.col(C.stay_reason) == C.transferred, F.col(C.stay_reason))).alias("transfer"),
        F.min(C.facility).alias("code"),
        *[F.min(a).alias(a) for a in attributes],
    )
    row = F.struct(C.in_ts, "stay", "stint", "transfer", "code", *attributes)
    final = by_book_in.groupBy(C.uid, C.stay_id).agg(F.max(row).alias("f"))
    final = final.select(C.uid, C.stay_id, F.coalesce("f.stay", "f.stint", "f.transfer").alias("outcome"), "f.code", *[f"f.{a}" for a in attributes])
    stays = stays_from_keyed(keyed).join(final, [C.uid, C.stay_id])
    return stays.withColumn("outcome", F.when(F.col("end").isNotNull(), F.col("outcome")))


def days_between(start: str, end: str):
    """Length in days from the seconds between two timestamps."""
    return F.timestamp_diff("SECOND", F.col(start), F.col(end)) / F.lit(86400.0)
