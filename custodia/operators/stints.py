"""Preparing raw stints: keys, dates, stint versions and column clean-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodia.columns import COLUMNS, HistoryColumns
from custodia.functions import (
    blank_to_null,
    floor_to_minute,
    is_redacted,
    minute_text,
    string_columns,
    surrogate_key,
    timestamp_columns,
)

# Columns the cleaning job reads later; never dropped by the column profile.
PROTECTED_COLUMNS = (
    "unique_identifier",
    "detention_facility_code",
    "detention_release_reason",
    "stay_release_reason",
    "final_charge",
    "ethnicity",
    "gender",
    "marital_status",
    "religion",
    "final_order_yes_no",
)

# Name fragments of columns the cleaning job always drops.
DROPPED_NAME_TERMS = ("bond", "eid_")


def add_stint_keys(raw: DataFrame, cols: HistoryColumns = COLUMNS) -> DataFrame:
    """Minute-floored times, derived dates and surrogate keys.

    Every column whose name contains 'time' and holds a timestamp is floored
    to the minute. detention_id hashes person, facility and book-in minute;
    stay_id hashes person and stay start date. Rows are not removed.
    """
    df = raw
    times = [c for c in timestamp_columns(df) if "time" in c]
    df = df.withColumns({c: floor_to_minute(c) for c in times})
    df = df.withColumns(
        {
            cols.in_date: F.col(cols.in_ts).cast("date"),
            cols.out_date: F.col(cols.out_ts).cast("date"),
            cols.stay_in_date: F.col(cols.stay_in_ts).cast("date"),
        }
    )
    return df.withColumns(
        {
            cols.detention_id: surrogate_key(cols.uid, cols.facility, minute_text(cols.in_ts)),
            cols.stay_id: surrogate_key(cols.uid, F.col(cols.stay_in_date).cast("string")),
        }
    )


def require_person(df: DataFrame, cols: HistoryColumns = COLUMNS) -> DataFrame:
    return df.filter(F.col(cols.uid).isNotNull())


def key_stints(raw: DataFrame, cols: HistoryColumns = COLUMNS, by_person: bool = False, dealt: bool = False) -> DataFrame:
    """Keyed raw stints: blanks to null, add_stint_keys, then drop rows
    without a person.

    With by_person the rows are first hash-partitioned on the person, the
    shuffle that every later person window reuses. Keys are then computed
    after the shuffle, so it does not carry the two hex ids and the hashing
    runs with the parallelism of the shuffle, not of the input files.
    Rows that were `dealt` by person before, none of them blank, keep that
    column as it is, so that Spark knows where they lie.
    """
    df = blank_to_null(raw, cols.uid) if dealt else blank_to_null(raw)
    if by_person:
        df = df.repartition(cols.uid)
    return require_person(add_stint_keys(df, cols), cols)


def keep_latest_version(df: DataFrame, cols: HistoryColumns = COLUMNS) -> DataFrame:
    """One row per detention_id: an open version wins, else the latest book-out.

    Rows without an id are dropped. Ties between versions are broken on the
    remaining columns in table order, so the choice is deterministic. The
    window keeps only the top row per key (Spark plans it as a group limit
    before the full sort).
    """
    df = df.filter(F.col(cols.detention_id).isNotNull())
    w = Window.partitionBy(cols.uid, cols.detention_id).orderBy(
        *version_order(df, cols)
    )
    return (
        df.withColumn("_version", F.row_number().over(w))
        .filter(F.col("_version") == 1)
        .drop("_version")
    )


def version_order(df: DataFrame, cols: HistoryColumns = COLUMNS) -> list:
    """Order of the versions of one stint, best first: open, then latest
    book-out, then the other columns in table order (nulls last)."""
    rest = [c for c in df.columns if c != cols.out_ts]
    return [F.col(cols.out_ts).desc_nulls_first()] + [F.col(c).asc_nulls_last() for c in rest]


def drop_zero_length(df: DataFrame, cols: HistoryColumns = COLUMNS) -> DataFrame:
    """Drop stints whose (floored) book-out equals the book-in; open rows stay."""
    return df.filter(
        (F.col(cols.out_ts) != F.col(cols.in_ts)) | F.col(cols.out_ts).isNull()
    )


def dedupe_stints(keyed: DataFrame, cols: HistoryColumns = COLUMNS) -> DataFrame:
    """keep_latest_version, then drop_zero_length."""
    return drop_zero_length(keep_latest_version(keyed, cols), cols)


def flag_deduped_stints(keyed: DataFrame, name: str, cols: HistoryColumns = COLUMNS) -> DataFrame:
    """Mark the rows that dedupe_stints keeps, for counts over these and all other rows at once."""
    w = Window.partitionBy(cols.uid, cols.detention_id).orderBy(*version_order(keyed, cols))
    lasting = F.col(cols.out_ts).isNull() | (F.col(cols.out_ts) != F.col(cols.in_ts))
    return keyed.withColumn(name, (F.row_number().over(w) == 1) & F.col(cols.detention_id).isNotNull() & lasting)


def redaction_profile(df: DataFrame) -> DataFrame:
    """One row per column: is_text, invalid_count (null or redacted), total_rows,
    and whether the cleaning job drops it.

    All counts come from one aggregate over the table, which Spark computes
    with partial aggregation on every partition.
    """
    text = set(string_columns(df))
    aggs = [F.count(F.lit(1)).alias("__total")]
    for i, c in enumerate(df.columns):
        if c in text:
            bad = F.col(c).isNull() | is_redacted(c)
            aggs.append(F.count_if(bad).alias(f"__c{i}"))
    counts = df.agg(*aggs)
    rows = []
    for i, c in enumerate(df.columns):
        invalid = F.col(f"__c{i}") if c in text else F.lit(None).cast("bigint")
        named = any(t in c.lower() for t in DROPPED_NAME_TERMS)
        all_invalid = (
            (invalid == F.col("__total")) & (F.col("__total") > 0)
            if c in text
            else F.lit(False)
        )
        dropped = F.lit(False) if c in PROTECTED_COLUMNS else (F.lit(named) | all_invalid)
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(c in text).alias("is_text"),
                invalid.alias("invalid_count"),
                F.col("__total").alias("total_rows"),
                dropped.alias("dropped"),
            )
        )
    return counts.select(F.inline(F.array(*rows)))


def drop_unusable_columns(df: DataFrame) -> DataFrame:
    """Drop bond and eid_ columns and text columns holding only nulls or
    redaction marks (required columns are kept).

    Columns dropped by name and protected columns need no data, so only the
    remaining text columns are profiled: the aggregate reads just those
    columns from storage and returns one row to the driver, since the schema
    of the result depends on the data.
    """
    by_name = [c for c in df.columns if c not in PROTECTED_COLUMNS and any(t in c.lower() for t in DROPPED_NAME_TERMS)]
    candidates = [c for c in string_columns(df) if c not in PROTECTED_COLUMNS and c not in by_name]
    drop = list(by_name)
    if candidates:
        row = df.agg(
            F.count(F.lit(1)).alias("_total"),
            *[F.count_if(F.col(c).isNull() | is_redacted(c)).alias(f"_c{i}") for i, c in enumerate(candidates)],
        ).first()
        if row["_total"] > 0:
            drop += [c for i, c in enumerate(candidates) if row[f"_c{i}"] == row["_total"]]
    return df.drop(*drop)
