"""Population, flow and stay reports over the stint tables.

All reports are aggregates with partial (map-side) aggregation; a facility
holding a large share of all stints is therefore reduced on every partition
before any shuffle. The facility dimension is broadcast after a row-count
check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custodia.columns import COLUMNS as C
from custodia.functions import month_start, week_start
from custodia.operators.facilities import broadcast_if_small
from custodia.operators.population import daily_head_counts, first_new_day
from custodia.operators.stats import (
    approx_distinct_exact_small,
    join_null_safe,
    lower_median,
)
from custodia.plans import stays as S
from custodia.plans import steps
from custodia.sources import cut_lineage, read_table

# ---------------------------------------------------------------- populations


def facility_daily_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons held and stint-days per facility and day."""
    return _head_counts(steps.location_spans(steps.deduped_stints(spark, data_dir)), [C.facility])


def _head_counts(spans: DataFrame, keys: list[str]) -> DataFrame:
    return daily_head_counts(spans, keys, C.uid, C.in_date, "last_detention_date")


def _spans_with_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    dim = broadcast_if_small(steps.facilities(spark, data_dir).select(C.facility, "state", "type_grouped"))
    return steps.location_spans(steps.deduped_stints(spark, data_dir)).join(dim, C.facility, "left")


def state_daily_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons held per state and day; unknown facilities under a null state."""
    return _head_counts(_spans_with_dimension(spark, data_dir), ["state"]).drop("stint_days")


def average_daily_population_by_facility_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily population per facility and calendar month."""
    fdp = facility_daily_population(spark, data_dir).withColumn("month", month_start("detention_date"))
    return fdp.groupBy(C.facility, "month").agg(
        (F.sum("persons") / F.dayofmonth(F.last_day(F.first("month")))).alias("adp"),
        F.count(F.lit(1)).alias("days_with_population"),
    )


def facility_capacity_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average population against the guaranteed minimum of beds, per facility
    and month.

    Every month between a facility's first and last day with population counts,
    and every day of it; days without population have no persons. A facility
    listed with several minimums has the largest.
    """
    beds = read_table(spark, data_dir, "facility_list").groupBy(C.facility).agg(
        F.max("guaranteed_minimum").alias("guaranteed_minimum")
    )
    beds = broadcast_if_small(beds.filter(F.col("guaranteed_minimum").isNotNull()))
    short = F.greatest(F.col("guaranteed_minimum") - F.col("persons"), F.lit(0))
    held = (
        facility_daily_population(spark, data_dir)
        .join(beds, C.facility)
        .groupBy(C.facility, "guaranteed_minimum", month_start("detention_date").alias("month"))
        .agg(
            F.sum("persons").alias("persons"),
            F.count(F.lit(1)).alias("days"),
            F.count_if(short > 0).alias("short_days"),
            F.sum(short).alias("short_beds"),
        )
    )
    held = cut_lineage(held)
    months = F.explode(F.expr("sequence(min(month), max(month), interval 1 month)")).alias("month")
    all_months = held.groupBy(C.facility, "guaranteed_minimum").agg(months)
    minimum, length = F.col("guaranteed_minimum"), F.dayofmonth(F.last_day("month"))
    counted = all_months.join(held, [C.facility, "guaranteed_minimum", "month"], "left").fillna(0)
    empty_days = F.when(minimum > 0, length - F.col("days")).otherwise(0)
    adp = F.col("persons") / length
    return counted.select(
        C.facility,
        "month",
        "guaranteed_minimum",
        adp.alias("adp"),
        F.when(minimum != 0, adp / minimum).alias("utilization"),
        (F.col("short_days") + empty_days).cast("bigint").alias("days_below"),
        (F.col("short_beds") + empty_days * minimum).cast("bigint").alias("unused_bed_days"),
    )


def peak_facility_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest daily population per facility and the first day it was reached."""
    fdp = facility_daily_population(spark, data_dir)
    best = F.struct(F.col("persons"), F.negative(F.unix_date("detention_date")))
    return fdp.groupBy(C.facility).agg(
        F.max("persons").alias("peak_persons"),
        F.max_by("detention_date", best).alias("peak_date"),
        F.count(F.lit(1)).alias("days_open"),
    )


def facility_type_daily_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily population by grouped facility type, with its share of the day."""
    spans = cut_lineage(_spans_with_dimension(spark, data_dir).select("type_grouped", C.uid, C.in_date, "last_detention_date"))
    by_type = _head_counts(spans, ["type_grouped"])
    by_day = _head_counts(spans, []).select("detention_date", F.col("persons").alias("_day_persons"))
    return by_type.join(by_day, "detention_date").select(
        "type_grouped", "detention_date", "persons", (F.col("persons") / F.col("_day_persons")).alias("share")
    )


def approx_distinct_persons_by_facility_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct persons per facility and month (exact when small).

    Sketches use 2^12 registers (relative standard error about 1.6%), which
    keeps the per-group state small when many partitions feed one group.
    """
    spans = steps.location_spans(steps.deduped_stints(spark, data_dir))
    months = F.sequence(month_start(C.in_date), month_start("last_detention_date"), F.expr("interval 1 month"))
    df = spans.select(C.facility, C.uid, F.explode(months).alias("month"))
    return approx_distinct_exact_small(df, [C.facility, "month"], C.uid, "persons", rsd=0.02)


def custody_at_extract_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open stints per facility with persons and the median days held."""
    d = steps.deduped_stints(spark, data_dir)
    latest_in = d.agg(F.max(C.in_date)).scalar()
    open_ = d.filter(F.col(C.out_ts).isNull()).withColumn(
        "_held", F.datediff(latest_in, F.col(C.in_date)).cast("bigint")
    )
    counts = open_.groupBy(C.facility).agg(
        F.count(F.lit(1)).alias("open_stints"), F.count_distinct(C.uid).alias("persons")
    )
    med = lower_median(open_, [C.facility], "_held", "median_days_held")
    return join_null_safe(counts, med, [C.facility], "left")


# ---------------------------------------------------------------- flows


def monthly_book_ins_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book-ins per facility and month, split into new stays and transfers in."""
    d = steps.deduped_stints(spark, data_dir)
    new = F.col(C.in_ts) == F.col(C.stay_in_ts)
    return (
        d.groupBy(C.facility, month_start(C.in_date).alias("month"))
        .agg(F.count(F.lit(1)).alias("book_ins"), F.count_if(new).alias("new_stays"))
        .withColumn("transfers_in", F.col("book_ins") - F.col("new_stays"))
    )


def facility_turnover_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly book-ins and book-outs per facility (weeks start on Monday)."""
    d = steps.deduped_stints(spark, data_dir)
    ins = d.select(C.facility, week_start(C.in_date).alias("week_start"), F.lit(1).alias("i"), F.lit(0).alias("o"))
    outs = d.filter(F.col(C.out_date).isNotNull()).select(
        C.facility, week_start(C.out_date).alias("week_start"), F.lit(0).alias("i"), F.lit(1).alias("o")
    )
    return (
        ins.unionByName(outs)
        .groupBy(C.facility, "week_start")
        .agg(F.sum("i").cast("bigint").alias("book_ins"), F.sum("o").cast("bigint").alias("book_outs"))
        .withColumn("net", F.col("book_ins") - F.col("book_outs"))
    )


def _legs_with_next(spark: SparkSession, data_dir: str) -> DataFrame:
    return steps.legs(spark, data_dir).filter(F.col("next_detention_facility_code").isNotNull())


def transfer_flows_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers between facility pairs per month of the book-out, with distance."""
    return (
        _legs_with_next(spark, data_dir)
        .groupBy(
            F.col(C.facility).alias("from_code"),
            F.col("next_detention_facility_code").alias("to_code"),
            month_start(C.out_date).alias("month"),
        )
        .agg(F.count(F.lit(1)).alias("transfers"), F.max("distance_km").alias("distance_km"))
    )


def heavy_transfer_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes carrying more than 0.5% of all transfer legs.

    Route counts are exact: routes are facility pairs, far fewer than legs,
    and partial aggregation reduces them on every partition.
    """
    routes = (
        _legs_with_next(spark, data_dir)
        .groupBy(F.col(C.facility).alias("from_code"), F.col("next_detention_facility_code").alias("to_code"))
        .agg(F.count(F.lit(1)).alias("transfers"))
    )
    total = routes.agg(F.sum("transfers")).scalar()
    return routes.filter(F.col("transfers") > F.lit(0.005) * total)


def stay_transfer_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stints, transfers and distance travelled per stay."""
    nxt = F.col("next_detention_facility_code").isNotNull()
    return steps.legs(spark, data_dir).groupBy(C.stay_id).agg(
        F.count(F.lit(1)).alias("stints"),
        F.count_if(nxt).alias("transfers"),
        F.coalesce(F.sum("distance_km"), F.lit(0.0)).alias("known_km"),
        F.count_if(nxt & F.col("distance_km").isNull()).alias("unknown_legs"),
    )


def unmatched_facility_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility codes of bookings that the facility list does not know."""
    b = read_table(spark, data_dir, "bookings")
    known = read_table(spark, data_dir, "facility_list").select(C.facility).distinct()
    used = b.filter(F.col(C.facility).isNotNull() & (F.col(C.facility) != ""))
    person = F.when(F.col(C.uid) != "", F.col(C.uid))
    return (
        used.join(broadcast_if_small(known), C.facility, "left_anti")
        .groupBy(C.facility)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(person).alias("persons"),
            F.min(C.in_ts).alias("first_in"),
            F.max(C.in_ts).alias("last_in"),
        )
    )


def stints_per_stay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many stays have each number of stints."""
    d = steps.deduped_stints(spark, data_dir).filter(F.col(C.stay_id).isNotNull())
    per_stay = d.groupBy(C.stay_id).agg(F.count(F.lit(1)).alias("stints"))
    return per_stay.groupBy("stints").agg(F.count(F.lit(1)).alias("stays"))


def update_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival lag of stint updates by arrival day."""
    u = read_table(spark, data_dir, "booking_updates").dropDuplicates(["update_id"])
    event = F.coalesce(F.col(C.out_ts), F.col(C.in_ts))
    lag = F.floor(F.timestamp_diff("SECOND", event, F.col("received_at")) / 3600).cast("bigint")
    return (
        u.withColumn("lag_hours", lag)
        .groupBy(F.col("received_at").cast("date").alias("received_day"))
        .agg(
            F.count(F.lit(1)).alias("updates"),
            F.count_if(F.col("lag_hours") >= 168).alias("late_updates"),
            F.max("lag_hours").alias("max_lag_hours"),
        )
    )


# ---------------------------------------------------------------- stays


def _closed_stays_with_days(spark: SparkSession, data_dir: str) -> DataFrame:
    keyed = steps.keyed_stints(spark, data_dir)
    st = S.stays_from_keyed(keyed).filter(F.col("end").isNotNull() & (F.col("end") >= F.col("start")))
    ff = S.first_facility(steps.dedupe_stints_from(keyed))
    return st.join(ff, C.stay_id, "left").withColumn("days", S.days_between("start", "end"))


def stay_length_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed stay lengths by the facility where the stay began."""
    st = _closed_stays_with_days(spark, data_dir)
    agg = st.groupBy("first_facility").agg(
        F.count(F.lit(1)).alias("stays"), F.avg("days").alias("mean_days"), F.max("days").alias("max_days")
    )
    med = lower_median(st, ["first_facility"], "days", "median_days")
    return join_null_safe(agg, med, ["first_facility"], "left").select(
        "first_facility", "stays", "mean_days", "median_days", "max_days"
    )


def approx_stay_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of closed stay lengths."""
    st = _closed_stays_with_days(spark, data_dir)
    q = F.percentile_approx("days", [0.25, 0.5, 0.75, 0.9], 10000)
    return st.groupBy("first_facility").agg(F.count(F.lit(1)).alias("stays"), q.alias("_q")).select(
        "first_facility",
        "stays",
        *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])],
    )


def stay_survival_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of stays of each start month still held after 30, 90, 180 days."""
    keyed = steps.keyed_stints(spark, data_dir)
    st = S.stays_from_keyed(keyed)
    cutoff = S.stay_cutoff(keyed)
    aggs = [F.count(F.lit(1)).alias("stays")]
    for d in (30, 90, 180):
        horizon = F.col("start") + F.make_dt_interval(F.lit(d))
        at_risk = horizon <= cutoff
        held = at_risk & (F.col("end").isNull() | (F.col("end") > horizon))
        aggs += [F.count_if(at_risk).alias(f"at_risk_{d}"), F.count_if(held).alias(f"_held_{d}")]
    out = st.groupBy(month_start(F.col("start").cast("date")).alias("cohort_month")).agg(*aggs)
    return out.select(
        "cohort_month",
        "stays",
        *[
            c
            for d in (30, 90, 180)
            for c in (
                F.col(f"at_risk_{d}"),
                F.when(F.col(f"at_risk_{d}") > 0, F.col(f"_held_{d}") / F.col(f"at_risk_{d}")).alias(f"share_{d}"),
            )
        ],
    )


def stay_outcomes_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closed stays end, by citizenship country."""
    b = steps.backfilled_stints(spark, data_dir)
    st = S.final_stint_values(b, ["citizenship_country", C.stay_reason, C.stay_out_ts])
    closed = st.filter(F.col(C.stay_out_ts).isNotNull())
    counts = closed.groupBy("citizenship_country", C.stay_reason).agg(F.count(F.lit(1)).alias("stays"))
    w = Window.partitionBy("citizenship_country")
    return counts.withColumn("share", F.col("stays") / F.sum("stays").over(w))


def stay_outcome_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a person's stay outcomes follow one another, per facility type.

    The facility type is that of the facility in the stay's final rows. Each
    closed stay counts once, with the outcome of the person's next stay if there
    is one.
    """
    stays = S.stay_outcomes(steps.keyed_stints(spark, data_dir))
    order = Window.partitionBy(C.uid).orderBy("start", C.stay_id)
    closed = stays.select(
        "code",
        "outcome",
        "end",
        F.lead(C.stay_id).over(order).isNotNull().alias("followed"),
        F.lead("outcome").over(order).alias("next_outcome"),
    ).filter(F.col("end").isNotNull())
    listed = read_table(spark, data_dir, "facility_list").groupBy(F.col(C.facility).alias("code"))
    types = broadcast_if_small(listed.agg(F.min("type_grouped").alias("facility_type")))
    counts = closed.join(types, "code", "left").groupBy("facility_type", "outcome", "followed", "next_outcome").agg(
        F.count(F.lit(1)).alias("stays")
    )
    total = F.sum("stays").over(Window.partitionBy("facility_type", "outcome"))
    return counts.withColumn("share", F.col("stays") / total)


def readmission_after_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of non-removal releases followed by a new stay within 365 days.

    The next stay starting after a release comes from one ordered pass over
    the person's stay starts and ends, not from pairing stays.
    """
    keyed = steps.keyed_stints(spark, data_dir)
    cutoff = S.stay_cutoff(keyed)
    st = S.stays_from_keyed(keyed)
    reasons = S.final_stint_values(steps.backfilled_stints(spark, data_dir), [C.stay_reason]).drop(C.uid)
    st = st.join(reasons, C.stay_id, "left")
    events = st.select(
        C.uid, C.stay_id, F.col("start").alias("t"), F.lit(0).alias("kind"), F.col("start").alias("start_t"),
        F.lit(None).cast("timestamp_ntz").alias("end"), F.lit(None).cast("string").alias("reason"),
    ).unionByName(
        st.filter(F.col("end").isNotNull()).select(
            C.uid, C.stay_id, F.col("end").alias("t"), F.lit(1).alias("kind"),
            F.lit(None).cast("timestamp_ntz").alias("start_t"), "end", F.col(C.stay_reason).alias("reason"),
        )
    )
    # Starts sort before ends at the same instant, so a start found after an
    # end is strictly later than it.
    w = Window.partitionBy(C.uid).orderBy("t", "kind", C.stay_id).rowsBetween(1, Window.unboundedFollowing)
    ends = events.withColumn("next_start", F.first("start_t", ignorenulls=True).over(w)).filter("kind = 1")
    year = F.make_dt_interval(F.lit(365))
    eligible = ends.filter(
        F.col("reason").isNotNull()
        & ~F.col("reason").isin(C.removed, C.transferred)
        & (F.col("end") + year <= cutoff)
    )
    back = F.col("next_start").isNotNull() & (F.col("next_start") <= F.col("end") + year)
    return (
        eligible.groupBy(month_start(F.col("end").cast("date")).alias("release_month"))
        .agg(F.count(F.lit(1)).alias("eligible"), F.count_if(back).alias("readmitted"))
        .withColumn("rate", F.col("readmitted") / F.col("eligible"))
    )


def custody_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days out of custody between a person's consecutive stays."""
    st = S.stays_from_keyed(steps.keyed_stints(spark, data_dir))
    w = Window.partitionBy(C.uid).orderBy("start", C.stay_id)
    st = st.withColumns({"next_stay_id": F.lead(C.stay_id).over(w), "_next_start": F.lead("start").over(w)})
    return st.filter(F.col("next_stay_id").isNotNull() & F.col("end").isNotNull()).select(
        C.uid,
        C.stay_id,
        "next_stay_id",
        F.datediff(F.col("_next_start").cast("date"), F.col("end").cast("date")).cast("int").alias("gap_days"),
    )


def person_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per person: stays, stints, facilities, days held, first and
    last times, whether still held and whether ever removed."""
    d = steps.deduped_stints(spark, data_dir)
    per = d.groupBy(C.uid).agg(
        F.count_distinct(C.stay_id).alias("stays"),
        F.count(F.lit(1)).alias("stints"),
        F.count_distinct(C.facility).alias("facilities"),
        F.min(C.in_ts).alias("first_in"),
        F.max(C.out_ts).alias("last_out"),
        F.max(F.col(C.out_ts).isNull()).alias("open_now"),
        F.max(F.coalesce(F.col(C.stay_reason) == C.removed, F.lit(False))).alias("ever_removed"),
    )
    spans = steps.location_spans(d).withColumn("_new", first_new_day([C.uid], C.in_date, "last_detention_date"))
    new_days = F.greatest(F.datediff("last_detention_date", "_new") + 1, F.lit(0))
    days = spans.groupBy(C.uid).agg(F.sum(new_days).alias("days_held"))
    return per.join(days, C.uid, "left").select(
        C.uid, "stays", "stints", "facilities",
        F.coalesce("days_held", F.lit(0)).alias("days_held"),
        "first_in", "last_out", "open_now", "ever_removed",
    )


def sample_person_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible one-percent sample of whole person histories.

    A person is in the sample when the first 32 bits of the SHA-256 of the
    id fall below one percent of 2^32, so the choice depends on the id only.
    """
    b = read_table(spark, data_dir, "bookings")
    bits = F.conv(F.substring(F.sha2(F.col(C.uid), 256), 1, 8), 16, 10).cast("bigint")
    chosen = F.col(C.uid).isNotNull() & (F.col(C.uid) != "") & (bits < 42949673)
    return b.filter(chosen).select(C.uid, C.facility, C.in_ts, C.out_ts)
