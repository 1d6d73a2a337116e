"""Single cleaning and panel steps as queries over the bookings table.

Each query applies one step to the keyed or deduplicated stints, without
the rules that precede it in the full job, so a step can be inspected on
its own input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.columns import COLUMNS as C
from custodia.functions import blank_to_null, date_key
from custodia.operators import panel as pops
from custodia.operators import repair, rules
from custodia.operators.facilities import enrich_with_facilities, facility_dimension
from custodia.operators.stints import dedupe_stints, key_stints
from custodia.sources import read_table


def bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bookings")


def keyed_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_stints(bookings(spark, data_dir))


def deduped_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_stints(key_stints(bookings(spark, data_dir), by_person=True))


def dedupe_stints_from(keyed: DataFrame) -> DataFrame:
    return dedupe_stints(keyed)


def facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return facility_dimension(read_table(spark, data_dir, "facility_list"))


def key_raw_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw stints with blanks nulled, floored times, dates and surrogate keys."""
    return keyed_stints(spark, data_dir).select(
        C.uid, C.facility, C.in_ts, C.out_ts, C.stay_in_ts, C.stay_out_ts,
        C.in_date, C.out_date, C.stay_in_date, C.stay_out_date, C.detention_id, C.stay_id,
    )


def dedupe_stint_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One version per stint: open wins, else latest book-out; no zero lengths."""
    return deduped_stints(spark, data_dir).select(
        C.detention_id, C.uid, C.stay_id, C.facility, C.in_ts, C.out_ts
    )


def _person_rows_removed(flagged: DataFrame, flag: str) -> DataFrame:
    return (
        flagged.groupBy(C.uid)
        .agg(F.count(F.lit(1)).alias("rows_removed"), F.max(flag).alias("_hit"))
        .filter("_hit")
        .drop("_hit")
    )


def conflicting_stay_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons whose one stay start date carries several stay end times."""
    flagged = rules.flag_conflicting_stay_ends(keyed_stints(spark, data_dir), C, "_f")
    return _person_rows_removed(flagged, "_f")


def ambiguous_stay_end_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays whose rows disagree on the stay end date."""
    df = keyed_stints(spark, data_dir).filter(F.col(C.stay_id).isNotNull())
    return (
        df.groupBy(C.stay_id, C.uid)
        .agg(
            F.count(F.lit(1)).alias("rows_removed"),
            F.count_distinct(F.struct(C.stay_out_date)).alias("_n"),
        )
        .filter("_n > 1")
        .drop("_n")
    )


def overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons with a stay ending after their next stay starts."""
    flagged = rules.flag_overlapping_stays(keyed_stints(spark, data_dir), C, "_f")
    return flagged.filter("_f").select(C.uid).distinct()


def multiple_open_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons with more than one stay without an end date."""
    df = keyed_stints(spark, data_dir)
    open_start = F.when(F.col(C.stay_out_date).isNull(), F.col(C.stay_in_date))
    return (
        df.groupBy(C.uid)
        .agg(F.count_distinct(open_start).alias("open_stays"))
        .filter("open_stays > 1")
    )


def conflicting_birth_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons whose rows give more than one birth year (null counting)."""
    df = keyed_stints(spark, data_dir)
    return (
        df.groupBy(C.uid)
        .agg(F.count_distinct(F.struct(C.birth_year)).alias("years"))
        .filter("years > 1")
    )


def numbered_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair.number_stays(deduped_stints(spark, data_dir))


def number_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stay number by start date within the person, first stay, total stays."""
    return numbered_stints(spark, data_dir).select(
        C.detention_id, C.uid, C.stay_number, C.first_stay, C.total_stays
    )


def backfilled_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair.backfill_stay_reason(numbered_stints(spark, data_dir))


def backfill_stay_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stay reasons backfilled from the final stint's real outcome."""
    return backfilled_stints(spark, data_dir).select(C.detention_id, C.stay_id, C.stay_reason)


def multiple_transfer_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons with more than one stay ending in a transfer after backfill."""
    df = backfilled_stints(spark, data_dir)
    tr = F.when(F.col(C.stay_reason) == C.transferred, F.col(C.stay_id))
    return (
        df.groupBy(C.uid)
        .agg(F.count_distinct(tr).alias("transfer_stays"))
        .filter("transfer_stays > 1")
    )


def prior_removal_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stay: ended in removal, and whether an earlier stay did."""
    df = repair.prior_outcome_flag(backfilled_stints(spark, data_dir), with_removed=True)
    return df.select(C.uid, C.stay_number, "removed", "previously_removed").dropDuplicates(
        [C.uid, C.stay_number]
    )


def merged_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair.merge_transfer_stays(backfilled_stints(spark, data_dir))


def merge_transfer_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays ending in a transfer joined with the next stay."""
    return merged_stints(spark, data_dir).select(
        C.detention_id, C.stay_id, C.stay_in_ts, C.stay_out_ts, C.stay_out_date,
        C.stay_reason, C.stay_number,
    )


def latest_stint_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stints ranked from the stay's latest, which takes the stay's reason."""
    df = repair.sync_final_reason(merged_stints(spark, data_dir))
    return df.select(C.detention_id, C.stay_id, C.rn, C.reason)


def open_inner_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays with an open stint other than their latest."""
    df = repair.sync_final_reason(merged_stints(spark, data_dir))
    hit = (F.col(C.rn) != 1) & F.col(C.out_ts).isNull()
    return df.groupBy(C.stay_id).agg(F.count_if(hit).alias("open_inner")).filter("open_inner > 0")


def open_stint_in_earlier_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons with an open stint in a stay that is not their last."""
    df = rules.flag_open_stint_in_earlier_stay(numbered_stints(spark, data_dir), C, "_f")
    return df.filter("_f").select(C.uid).distinct()


def clipped_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair.clip_overlaps(deduped_stints(spark, data_dir))


def clip_stint_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book-outs pulled back to the next stint's book-in within a stay."""
    return clipped_stints(spark, data_dir).select(
        C.detention_id, C.out_ts, C.out_date, "next_book_in_date_time", "next_book_in_date"
    )


def overlapping_stints_across_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons whose stints still overlap after clipping within stays."""
    df = rules.flag_overlapping_stints(clipped_stints(spark, data_dir), C, "_f")
    return df.filter("_f").select(C.uid).distinct()


def reconcile_person_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest known ethnicity per person and marital status per stay."""
    df = repair.reconcile_attributes(deduped_stints(spark, data_dir))
    return df.select(C.detention_id, "ethnicity", "marital_status", "gender")


def normalize_attribute_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charge, religion, marital status and final order cleaned row by row."""
    df = blank_to_null(bookings(spark, data_dir)).filter(F.col(C.uid).isNotNull())
    df = repair.normalize_attribute_text(df, final_order_name="final_order")
    return df.select(
        C.uid, C.in_ts, "final_charge", "religion", "marital_status", "final_order"
    )


def enriched_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_with_facilities(
        deduped_stints(spark, data_dir), facilities(spark, data_dir), matched="matched"
    )


def enrich_stints_with_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility location and type on each stint; unknown codes kept."""
    return enriched_stints(spark, data_dir).select(
        C.detention_id, C.facility, "matched", "city", "state", "type_grouped"
    )


def legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pops.transfer_legs(enriched_stints(spark, data_dir))


def transfer_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next facility within the stay and the distance to it."""
    return legs(spark, data_dir).select(
        C.detention_id, "next_detention_facility_code", "next_city", "next_state", "distance_km"
    )


def last_days(spark: SparkSession, data_dir: str) -> DataFrame:
    df = deduped_stints(spark, data_dir).withColumn("in_open", F.col(C.out_ts).isNull())
    df = pops.censor_open_intervals(df, C, filled="out_date_filled")
    df = pops.last_occupied_day(df, C, out_date="out_date_filled")
    return df.withColumns(
        {
            "last_day": F.col("last_detention_date"),
            "owns_days": F.col(C.in_date) <= F.col("last_detention_date"),
        }
    )


def stint_last_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stint's last occupied day and whether it owns any day."""
    return last_days(spark, data_dir).select(
        C.detention_id, "in_open", "out_date_filled", "last_day", "owns_days"
    )


def observation_window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest book-out date, and earliest book-out date of day-owning stints."""
    return last_days(spark, data_dir).agg(
        F.max(C.out_date).alias("latest_out_date"),
        F.min(F.when(F.col("owns_days"), F.col("out_date_filled"))).alias("earliest_out_date"),
    )


def location_spans(deduped: DataFrame, latest: Column | None = None) -> DataFrame:
    """First and last day of every stint that holds a day, before any consistency rule.

    Open stints last until `latest`, by default the latest book-out date of the stints.
    """
    df = pops.last_occupied_day(pops.censor_open_intervals(deduped, C, latest=latest), C)
    df = df.select(C.uid, C.detention_id, C.facility, C.in_ts, C.out_ts, C.in_date, "last_detention_date")
    return df.filter(F.col(C.in_date) <= F.col("last_detention_date"))


def location_slice(deduped: DataFrame) -> DataFrame:
    """Where each person was on each day, before any consistency rule."""
    df = pops.expand_to_days(location_spans(deduped), C)
    return df.select(
        C.uid,
        C.detention_id,
        C.facility,
        "detention_date",
        (F.col("_day_pos") + 1).cast("int").alias("days_in_current_detention"),
        date_key("detention_date").alias("date_id"),
    )


def daily_location_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person-stint-days with the day count in the stint, without rules."""
    return location_slice(deduped_stints(spark, data_dir))
