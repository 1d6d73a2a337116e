"""The cleaning job: raw stints plus facilities to consistent clean stints.

The job is an ordered list of named steps. Rule steps flag rows for removal;
transform steps add or repair columns. The order is part of the semantics:
later rules see only the rows that earlier rules kept. The same list drives
the removal audit.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custodia.columns import COLUMNS, CleaningOptions, HistoryColumns
from custodia.functions import blank_to_null, lowercase_text
from custodia.operators import repair, rules
from custodia.operators.facilities import enrich_with_facilities, facility_dimension
from custodia.operators.stints import add_stint_keys, drop_unusable_columns, version_order
from custodia.sources import read_table

REMOVED = "_removed"

#: Stints in a task of the cleaning job. Its many sorts each hold all rows of a task at once.
TASK_STINTS = 100_000

Step = tuple[str, str, Callable[[DataFrame], DataFrame]]


def cleaning_steps(
    facilities: DataFrame, options: CleaningOptions = CleaningOptions(), cols: HistoryColumns = COLUMNS
) -> list[Step]:
    """The cleaning sequence as (name, kind, function) triples.

    kind is 'rule' when the function adds the boolean column _removed, 'person
    rule' when it does so for all rows of a person alike, and 'map' when it only
    transforms columns.
    """

    def flag(fn):
        return lambda df: fn(df, cols, REMOVED)

    def missing_person(df):
        return df.withColumn(REMOVED, F.col(cols.uid).isNull())

    def missing_stay(df):
        return df.withColumn(REMOVED, F.col(cols.stay_id).isNull())

    def ambiguous(df):
        return rules.flag_ambiguous_stay_end_dates(df, cols, REMOVED)

    def older_versions(df):
        w = Window.partitionBy(*cols.person_keys(), cols.detention_id).orderBy(*version_order(df, cols))
        v = F.row_number().over(w)
        return df.withColumn(REMOVED, F.col(cols.detention_id).isNull() | (v > 1))

    def zero_length(df):
        same = F.coalesce(F.col(cols.out_ts) == F.col(cols.in_ts), F.lit(False))
        return df.withColumn(REMOVED, same)

    def enrich(df):
        return enrich_with_facilities(df, facility_dimension(facilities), cols)

    def charge(df):
        return df.withColumn(
            "final_charge", lowercase_text("final_charge", options.keep_parenthesized)
        )

    def attributes(df):
        df = repair.reconcile_attributes(df, cols, options)
        return repair.normalize_attribute_text(df, options)

    def total_stays(df):
        return df.withColumn(cols.total_stays, F.max(cols.stay_number).over(cols.person()))

    return [
        # Rows without a person can never be flagged by a person rule, so
        # dropping them first changes no result and keeps the audit exact.
        ("missing_person", "rule", missing_person),
        ("conflicting_stay_ends", "person rule", flag(rules.flag_conflicting_stay_ends)),
        ("missing_stay", "rule", missing_stay),
        ("ambiguous_stay_end_dates", "rule", ambiguous),
        ("overlapping_stays", "person rule", flag(rules.flag_overlapping_stays)),
        ("older_stint_versions", "rule", older_versions),
        ("zero_length_stints", "rule", zero_length),
        ("number_stays", "map", lambda df: repair.number_stays(df, cols)),
        ("backfill_stay_reasons", "map", lambda df: repair.backfill_stay_reason(df, cols, options)),
        ("prior_removal_flags", "map", lambda df: repair.prior_outcome_flag(df, cols, options)),
        ("multiple_open_stays", "person rule", flag(rules.flag_multiple_open_stays)),
        ("multiple_transfer_stays", "person rule", flag(rules.flag_multiple_transfer_stays)),
        ("total_stays", "map", total_stays),
        ("merge_transfer_stays", "map", lambda df: repair.merge_transfer_stays(df, cols, options)),
        ("latest_stint_reason", "map", lambda df: repair.sync_final_reason(df, cols)),
        ("open_inner_stints", "rule", flag(rules.flag_open_inner_stints)),
        ("open_stint_in_earlier_stay", "person rule", flag(rules.flag_open_stint_in_earlier_stay)),
        ("clip_stint_overlaps", "map", lambda df: repair.clip_overlaps(df, cols)),
        ("overlapping_stints_across_stays", "person rule", flag(rules.flag_overlapping_stints)),
        ("lowercase_charge", "map", charge),
        ("conflicting_birth_years", "person rule", flag(rules.flag_conflicting_birth_years)),
        ("reconcile_attributes", "map", attributes),
        # No rule reads facility columns, so the broadcast join runs last and
        # the person windows above sort narrower rows.
        ("enrich_facilities", "map", enrich),
    ]


def person_tasks(stints: DataFrame, size: int) -> int:
    """How many tasks to deal the persons to, with about `size` stints in each, so that no task grows with the table."""
    rows, cores = stints.count(), stints.sparkSession.sparkContext.defaultParallelism
    return max(1, -(-rows // size), min(cores, rows // 1000))


def prepare_raw(raw: DataFrame, cols: HistoryColumns = COLUMNS) -> DataFrame:
    """Blanks to null, unusable columns dropped, keys added, and one shuffle
    on the person that every later window of the job reuses."""
    df = drop_unusable_columns(blank_to_null(raw)).repartition(person_tasks(raw, TASK_STINTS), cols.uid)
    return add_stint_keys(df, cols)


def run_steps(df: DataFrame, steps: list[Step]) -> DataFrame:
    for _, kind, fn in steps:
        df = fn(df)
        if kind != "map":
            df = df.filter(~F.col(REMOVED)).drop(REMOVED)
    return df


def clean_stints(
    raw: DataFrame,
    facility_list: DataFrame,
    options: CleaningOptions = CleaningOptions(),
    cols: HistoryColumns = COLUMNS,
) -> DataFrame:
    """Raw stints and the raw facility list to clean stints."""
    df = run_steps(prepare_raw(raw, cols), cleaning_steps(facility_list, options, cols))
    return df.drop("total_num_stays", "next_stay_id")


def removal_audit(
    raw: DataFrame,
    facility_list: DataFrame,
    options: CleaningOptions = CleaningOptions(),
    cols: HistoryColumns = COLUMNS,
) -> DataFrame:
    """Rows, stays and persons removed by each rule, in pipeline order.

    Removed rows stay in the table with the step that removed them, in a history
    apart from the person's other rows. So later rules don't see them, and the
    sequence runs once for all rules. A person counts for a rule when any of their
    rows is removed by it.
    """
    cols = replace(cols, apart="_apart")
    steps = cleaning_steps(facility_list, options, cols)
    df = prepare_raw(raw, cols)
    # Rows without a person would form one long history; no later rule needs them.
    unnamed = df.filter(F.col(cols.uid).isNull()).select(F.lit(1).alias("step"), cols.uid, F.col(cols.stay_id).alias("stay"))
    df = df.filter(F.col(cols.uid).isNotNull())
    df = df.withColumns({"_apart": F.lit(False), "_step": F.lit(None).cast("int"), "_stay": F.lit(None).cast("string")})
    for order, (_, kind, fn) in enumerate(steps[1:], 2):
        df = fn(df)
        if kind != "map":
            hit = F.col(REMOVED) & F.col("_step").isNull()
            marks = {"_step": F.when(hit, order).otherwise(F.col("_step")), "_stay": F.when(hit, F.col(cols.stay_id)).otherwise(F.col("_stay"))}
            if kind == "rule":
                marks["_apart"] = F.col("_apart") | F.coalesce(hit, F.lit(False))
            df = df.withColumns(marks).drop(REMOVED)
    removed = df.filter(F.col("_step").isNotNull()).select(F.col("_step").alias("step"), cols.uid, F.col("_stay").alias("stay")).unionByName(unnamed)
    counts = removed.groupBy("step").agg(
        F.count(F.lit(1)).alias("rows_removed"),
        F.count_distinct("stay").alias("stays_removed"),
        F.count_distinct(cols.uid).alias("persons_removed"),
    )
    names = [(i, n) for i, (n, k, _) in enumerate(steps, 1) if k != "map"]
    spark = raw.sparkSession
    all_rules = spark.createDataFrame(names, "step int, rule string")
    return (
        all_rules.join(counts, "step", "left")
        .fillna(0, ["rows_removed", "stays_removed", "persons_removed"])
        .orderBy("step")
    )


def clean_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean stints from the bookings and facility_list tables."""
    return clean_stints(read_table(spark, data_dir, "bookings"), read_table(spark, data_dir, "facility_list"))


def rule_removal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows, stays and persons each cleaning rule removes."""
    return removal_audit(read_table(spark, data_dir, "bookings"), read_table(spark, data_dir, "facility_list"))
