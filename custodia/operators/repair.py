"""History repair: stay numbering, reasons, transfer merges, overlap clipping
and attribute reconciliation.

All windows partition by the person first (see HistoryColumns.stay), so the
whole repair sequence runs after a single shuffle on the person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodia.columns import COLUMNS, FULL, CleaningOptions, HistoryColumns
from custodia.functions import (
    UNKNOWN_RELIGION_PATTERN,
    lowercase_text,
    normalize_whitespace_lower,
    null_if_equals,
    null_if_matches,
    yes_no_flag,
)


def number_stays(df: DataFrame, cols: HistoryColumns = COLUMNS) -> DataFrame:
    """stay_number: dense rank of the stay start date within the person (a
    null date gets no number); first_stay; total_num_stays."""
    w = cols.person().orderBy(F.col(cols.stay_in_date).asc_nulls_last())
    rank = F.when(F.col(cols.stay_in_date).isNotNull(), F.dense_rank().over(w))
    df = df.withColumn(cols.stay_number, rank.cast("int"))
    return df.withColumns(
        {
            cols.first_stay: F.col(cols.stay_number) == 1,
            cols.total_stays: F.max(cols.stay_number).over(cols.person()),
        }
    )


def backfill_stay_reason(
    df: DataFrame, cols: HistoryColumns = COLUMNS, options: CleaningOptions = CleaningOptions()
) -> DataFrame:
    """A null or 'Transferred' stay reason takes the stay's final stint reason
    when that reason is a real outcome (neither null nor 'Transferred').

    By default only the final stint (latest book-in) can supply the reason;
    with skip_null_reasons the last non-transfer reason of the stay does.
    """
    real = F.when(F.col(cols.reason) != cols.transferred, F.col(cols.reason))
    w = cols.stay().orderBy(*cols.stint_order()).rowsBetween(*FULL)
    final = F.last(real, ignorenulls=options.skip_null_reasons).over(w)
    df = df.withColumn("_final_reason", final)
    sr = F.col(cols.stay_reason)
    replace = (sr.isNull() | (sr == cols.transferred)) & F.col("_final_reason").isNotNull()
    return df.withColumn(
        cols.stay_reason, F.when(replace, F.col("_final_reason")).otherwise(sr)
    ).drop("_final_reason")


def prior_outcome_flag(
    df: DataFrame,
    cols: HistoryColumns = COLUMNS,
    options: CleaningOptions = CleaningOptions(),
    flag: str = "previously_removed",
    with_removed: bool = False,
) -> DataFrame:
    """previously_removed: whether an earlier stay of the person ended in
    removal.

    A stay's outcome is the reason on its earliest stint. The flag is false
    on the first stay; on a later stay it is null when the stay just before
    has no known outcome, else whether any earlier stay was a removal. Stay
    numbers are dense, so 'the stay before' is the range frame [-1, -1] and
    'any earlier stay' the range frame (-inf, -1] over stay_number; no
    stay-level join is needed. Before transfer stays are merged, stay_id and
    stay_number name the same stays, so the stay window (shared with the
    reason backfill) finds the earliest stint.
    """
    first_w = cols.stay().orderBy(*cols.stint_order()).rowsBetween(*FULL)
    removed = F.first(cols.stay_reason).over(first_w) == cols.removed
    if options.null_outcome_is_false:
        removed = F.coalesce(removed, F.lit(False))
    df = df.withColumn("_removed", removed)
    by_num = cols.person().orderBy(cols.stay_number)
    prev = F.max("_removed").over(by_num.rangeBetween(-1, -1))
    earlier = F.max("_removed").over(by_num.rangeBetween(Window.unboundedPreceding, -1))
    value = (
        F.when(F.col(cols.stay_number) == 1, F.lit(False))
        .when(prev.isNull(), F.lit(None).cast("boolean"))
        .otherwise(earlier)
    )
    df = df.withColumn(flag, value)
    if with_removed:
        return df.withColumnRenamed("_removed", "removed")
    return df.drop("_removed")


def merge_transfer_stays(
    df: DataFrame, cols: HistoryColumns = COLUMNS, options: CleaningOptions = CleaningOptions()
) -> DataFrame:
    """Join a stay that ended in a transfer with the person's next stay.

    On the last stay a 'Transferred' reason becomes null. On an earlier stay
    with reason 'Transferred' the stay_id becomes the next stay's id (one hop,
    from the original ids). Each resulting stay takes the earliest start and
    the end and reason of its latest original stay, nulls included; stays are
    renumbered by start time. The next stay's id comes from the range frame
    [+1, +1] over the dense stay numbers.
    """
    sr = F.col(cols.stay_reason)
    num, total = F.col(cols.stay_number), F.col(cols.total_stays)
    by_num = cols.person().orderBy(cols.stay_number)
    df = df.withColumn("next_stay_id", F.max(cols.stay_id).over(by_num.rangeBetween(1, 1)))
    df = df.withColumn(
        cols.stay_reason, F.when((sr == cols.transferred) & (num == total), None).otherwise(sr)
    )
    df = df.withColumn(
        cols.stay_id,
        F.when((sr == cols.transferred) & (num < total), F.col("next_stay_id")).otherwise(
            F.col(cols.stay_id)
        ),
    )
    grp = cols.stay()
    latest = grp.orderBy(F.col(cols.stay_number).asc(), *cols.stint_order()).rowsBetween(*FULL)
    df = df.withColumns(
        {
            cols.stay_in_date: F.min(cols.stay_in_date).over(grp),
            cols.stay_in_ts: F.min(cols.stay_in_ts).over(grp),
            cols.stay_out_date: F.last(cols.stay_out_date).over(latest),
            cols.stay_out_ts: F.last(cols.stay_out_ts).over(latest),
            cols.stay_reason: F.last(cols.stay_reason).over(latest),
        }
    )
    renum = cols.person().orderBy(F.col(cols.stay_in_ts).asc_nulls_last())
    df = df.withColumn(
        cols.stay_number,
        F.when(F.col(cols.stay_in_ts).isNotNull(), F.dense_rank().over(renum)).cast("int"),
    )
    if options.recount_after_merge:
        df = df.withColumns(
            {
                cols.first_stay: F.col(cols.stay_number) == 1,
                cols.total_stays: F.max(cols.stay_number).over(cols.person()),
            }
        )
    return df


def sync_final_reason(df: DataFrame, cols: HistoryColumns = COLUMNS) -> DataFrame:
    """rn ranks stints of a stay from the latest (1); the latest stint takes
    the stay's reason unless that is null or 'Transferred'."""
    w = cols.stay().orderBy(*cols.stint_order_desc())
    df = df.withColumn(cols.rn, F.row_number().over(w))
    sr = F.col(cols.stay_reason)
    take = (F.col(cols.rn) == 1) & sr.isNotNull() & (sr != cols.transferred)
    return df.withColumn(cols.reason, F.when(take, sr).otherwise(F.col(cols.reason)))


def clip_overlaps(df: DataFrame, cols: HistoryColumns = COLUMNS) -> DataFrame:
    """Within a stay, an end after the next stint's start moves back to it.

    Time and date are clipped separately; an open end stays open. The next
    stint is the previous row in the reverse stint order, the order the
    stint ranking already sorted by.
    """
    w = cols.stay().orderBy(*cols.stint_order_desc())
    df = df.withColumns(
        {
            "next_book_in_date_time": F.lag(cols.in_ts).over(w),
            "next_book_in_date": F.lag(cols.in_date).over(w),
        }
    )
    nts, nd = F.col("next_book_in_date_time"), F.col("next_book_in_date")
    return df.withColumns(
        {
            cols.out_date: F.when(nd < F.col(cols.out_date), nd).otherwise(F.col(cols.out_date)),
            cols.out_ts: F.when(nts < F.col(cols.out_ts), nts).otherwise(F.col(cols.out_ts)),
        }
    )


def attribute_order(cols: HistoryColumns = COLUMNS):
    """Rows by book-in date, then the stint order. The date is that of the
    book-in time, so the stint order alone gives the same sequence and
    shares the sort of the other person windows."""
    return cols.stint_order()


def reconcile_attributes(
    df: DataFrame, cols: HistoryColumns = COLUMNS, options: CleaningOptions = CleaningOptions()
) -> DataFrame:
    """Latest known value on every row: ethnicity per person, marital status
    per stay ('Unknown' first becomes null). Gender is unchanged unless
    options.gender_scope is 'entity'."""
    person = cols.person().orderBy(*attribute_order(cols)).rowsBetween(*FULL)
    stay = cols.stay().orderBy(*attribute_order(cols)).rowsBetween(*FULL)
    df = df.withColumn("marital_status", null_if_equals("marital_status", "Unknown"))
    out = {
        "ethnicity": F.last("ethnicity", ignorenulls=True).over(person),
        "marital_status": F.last("marital_status", ignorenulls=True).over(stay),
    }
    if options.gender_scope == "entity":
        out["gender"] = F.last("gender", ignorenulls=True).over(person)
    return df.withColumns(out)


def normalize_attribute_text(
    df: DataFrame, options: CleaningOptions = CleaningOptions(), final_order_name: str = "final_order_yes_no"
) -> DataFrame:
    """Row-wise clean-up: charge lowercased, religion lowercased with spaces
    collapsed and unknown markers nulled, marital 'Unknown' nulled, final
    order as a boolean."""
    return df.withColumns(
        {
            "final_charge": lowercase_text("final_charge", options.keep_parenthesized),
            "religion": null_if_matches(
                normalize_whitespace_lower("religion"), UNKNOWN_RELIGION_PATTERN
            ),
            "marital_status": null_if_equals("marital_status", "Unknown"),
            final_order_name: yes_no_flag("final_order_yes_no"),
        }
    )
