"""Models over stays, persons and facilities, trained with Spark MLlib.

Features use only what is known when a stay begins. High-cardinality
categories (facility, country, charge) are target-encoded with smoothed
rates computed on the training stays, an aggregate joined back by key.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custodia.columns import COLUMNS as C
from custodia.operators import repair
from custodia.operators.facilities import broadcast_if_small
from custodia.operators.stats import join_null_safe, lower_median
from custodia.operators.updates import apply_updates_by_person
from custodia.operators.stints import flag_deduped_stints, key_stints
from custodia.plans import stays as S
from custodia.plans import steps
from custodia.sources import cut_lineage, read_table

SPLIT_DATE = "2024-07-01"
CATEGORICAL = ["first_facility", "type_grouped", "citizenship_country", "gender", "charge"]


def stay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stay with its outcome, length and book-in facts."""
    b = steps.backfilled_stints(spark, data_dir)
    first = F.struct(F.col(C.in_ts), F.col(C.detention_id))
    last = F.struct(F.col(C.in_ts), F.col(C.detention_id))
    st = b.groupBy(C.uid, C.stay_id, C.stay_number).agg(
        F.min(C.stay_in_ts).alias("start"),
        F.max_by(C.stay_out_ts, last).alias("end"),
        F.max_by(C.stay_reason, last).alias("reason"),
        F.min_by(C.facility, first).alias("first_facility"),
        F.min_by("citizenship_country", first).alias("citizenship_country"),
        F.min_by("gender", first).alias("gender"),
        F.min_by("birth_year", first).alias("birth_year"),
        F.min_by(F.lower("final_charge"), first).alias("charge"),
        F.min_by(F.col("final_order_yes_no").eqNullSafe("YES"), first).alias("final_order"),
    )
    dim = broadcast_if_small(
        steps.facilities(spark, data_dir).select(F.col(C.facility).alias("first_facility"), "type_grouped")
    )
    st = st.join(dim, "first_facility", "left")
    w = Window.partitionBy(C.uid).orderBy(C.stay_number, C.stay_id)
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    removed = F.coalesce(F.col("reason") == C.removed, F.lit(False)).cast("int")
    # Mean log length of earlier stays, used only when all of them had ended
    # by this stay's start (otherwise it was not known at book-in).
    far_future = F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")
    st = st.withColumns(
        {
            "_prior_len": F.log1p(S.days_between("start", "end")),
            "_prior_end": F.max(F.coalesce(F.col("end"), far_future)).over(earlier),
        }
    )
    known_before = F.coalesce(F.col("_prior_end") <= F.col("start"), F.lit(True))
    return st.withColumns(
        {
            "prior_stays": F.when(known_before, F.count(F.lit(1)).over(earlier)).otherwise(-1),
            "prior_log_days": F.coalesce(F.when(known_before, F.avg("_prior_len").over(earlier)), F.lit(-1.0)),
            "prior_removals": F.when(known_before, F.coalesce(F.sum(removed).over(earlier), F.lit(0))).otherwise(-1),
            "label": F.coalesce(F.col("reason") == C.removed, F.lit(False)),
        }
    )


def target_encode(df: DataFrame, cols: list[str], target: str, prior_weight: float = 20.0) -> DataFrame:
    """Add each category's smoothed mean target, `<column>_enc`.

    Training rows have a `fold` from 0 and see only the targets of other folds,
    so a rate never tells a row's own target. Rows with fold -1 see all.
    """
    train = df.filter("fold >= 0")
    mean = train.agg(F.avg(target)).scalar()
    for c in cols:
        own = train.groupBy(c, "fold").agg(F.sum(target).alias("_s"), F.count(F.lit(1)).alias("_n"))
        whole = own.groupBy(c).agg(F.sum("_s").alias("_all_s"), F.sum("_n").alias("_all_n"))
        others = join_null_safe(own, whole, [c]).select(c, "fold", (F.col("_all_s") - F.col("_s")).alias("_s"), (F.col("_all_n") - F.col("_n")).alias("_n"))
        seen = others.unionByName(whole.select(c, F.lit(-1).alias("fold"), F.col("_all_s").alias("_s"), F.col("_all_n").alias("_n")))
        rate = (F.col("_s") + F.lit(prior_weight) * mean) / (F.col("_n") + F.lit(prior_weight))
        df = join_null_safe(df, seen.select(c, "fold", rate.alias(f"{c}_enc")), [c, "fold"], "left")
        df = df.withColumn(f"{c}_enc", F.coalesce(f"{c}_enc", mean))
    return df


FOLDS = 5
NUMERIC = ["birth_year", "final_order", "prior_stays", "prior_removals", "prior_log_days"]


def _encoded(stays: DataFrame, target: str) -> DataFrame:
    """Stays with the target `_y`, `features` and their `fold`; later stays have fold -1.

    Training reads its input several times, so the features are materialized once.
    """
    early = F.col("start") < F.lit(SPLIT_DATE).cast("timestamp_ntz")
    fold = F.when(early, F.pmod(F.xxhash64(C.stay_id), F.lit(FOLDS))).otherwise(-1).cast("int")
    data = cut_lineage(stays.withColumns({"_y": F.col(target).cast("double"), "fold": fold}))
    data = target_encode(data, CATEGORICAL, "_y").withColumns({f"{c}_f": F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in NUMERIC})
    inputs = [f"{c}_enc" for c in CATEGORICAL] + [f"{c}_f" for c in NUMERIC]
    return cut_lineage(VectorAssembler(inputCols=inputs, outputCol="features").transform(data))


def _trust(held_out: DataFrame, predicted: Column, constant: float, loss) -> float:
    """How far to follow a model away from a constant: the share with the least loss on held-out training stays."""
    shares = [0.0, 0.25, 0.5, 0.75, 1.0]
    losses = held_out.agg(*[F.avg(loss(constant + w * (predicted - constant))) for w in shares]).first()
    return min(zip((x if x is not None else 0.0 for x in losses), shares))[1]


def removal_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a closed stay ends in removal, scored on stays that
    start on or after the split date by a model trained on earlier ones.

    One fold of the training stays is kept back. It decides how far the scores
    may leave the plain removal rate, so without a signal they stay there.
    """
    stays = stay_features(spark, data_dir)
    data = _encoded(stays.filter(F.col("end").isNotNull() & (F.col("end") >= F.col("start"))), "label")
    later = data.filter("fold = -1")
    rate, kinds = data.filter("fold >= 0").agg(F.avg("_y"), F.count_distinct("_y")).first()
    if kinds < 2:  # nothing to tell apart
        return later.select(C.stay_id, "label", F.lit(rate or 0.0).alias("score"))
    model = RandomForestClassifier(labelCol="_y", featuresCol="features", numTrees=40, maxDepth=6, seed=7)
    fitted = model.fit(data.filter("fold > 0"))
    score = vector_to_array("probability")[1]
    safe = lambda p: F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    log_loss = lambda p: -F.log(F.when(F.col("_y") == 1, safe(p)).otherwise(1 - safe(p)))
    trust = _trust(fitted.transform(data.filter("fold = 0")), score, rate, log_loss)
    return fitted.transform(later).select(C.stay_id, "label", (rate + trust * (score - rate)).alias("score"))


def stay_length_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted length in days of closed stays starting on or after the
    split date, from a model of log(1 + days) trained on earlier stays.

    As in removal_outcome_model, a fold kept back decides how far predictions
    may leave the median.
    """
    facts = stay_features(spark, data_dir).select(C.stay_id, *CATEGORICAL, *NUMERIC)
    stays = S.stays_from_keyed(steps.keyed_stints(spark, data_dir)).filter(F.col("end") >= F.col("start"))
    stays = stays.withColumn("days", S.days_between("start", "end")).withColumn("log_days", F.log1p("days"))
    data = _encoded(stays.join(facts, C.stay_id, "left"), "log_days")
    later = data.filter("fold = -1")
    median = data.filter("fold >= 0").agg(F.percentile_approx("_y", 0.5, 10000)).first()[0]
    if median is None:  # no stay to learn from
        return later.select(C.stay_id, F.col("days").alias("actual_days"), F.lit(0.0).alias("predicted_days"))
    train = data.filter("fold > 0")
    fitted = RandomForestRegressor(labelCol="_y", featuresCol="features", numTrees=40, maxDepth=6, seed=7).fit(train)
    # The forest predicts a mean of log(1 + days); moving it by the median
    # training residual aims at the median, which minimizes absolute error.
    shift = fitted.transform(train).agg(F.percentile_approx(F.col("_y") - F.col("prediction"), 0.5, 10000)).first()[0]
    moved = F.col("prediction") + shift
    trust = _trust(fitted.transform(data.filter("fold = 0")), moved, median, lambda p: F.abs(F.col("_y") - p))
    predicted = F.greatest(F.expm1(median + trust * (moved - median)), F.lit(0.0))
    return fitted.transform(later).select(C.stay_id, F.col("days").alias("actual_days"), predicted.alias("predicted_days"))


def person_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per person with reconciled attributes (latest known values)."""
    d = repair.reconcile_attributes(steps.deduped_stints(spark, data_dir))
    order = F.struct(F.col(C.in_date), F.col(C.in_ts), F.col(C.detention_id))

    def known(c: str):
        return F.max_by(c, F.when(F.col(c).isNotNull(), order))

    return d.groupBy(C.uid).agg(
        known("gender").alias("gender"),
        known("ethnicity").alias("ethnicity"),
        known("citizenship_country").alias("citizenship_country"),
        known("religion").alias("religion"),
        F.max("birth_year").alias("birth_year"),
    )


def conditional_mode(train: DataFrame, target: str, by: list[str]) -> DataFrame:
    """Most frequent target value per combination of `by` (ties: smallest)."""
    counts = train.groupBy(*by, target).agg(F.count(F.lit(1)).alias("_n"))
    best = F.struct(F.col("_n"), F.negative(F.hash(target)), F.col(target))
    return counts.groupBy(*by).agg(F.max(best).alias("_b")).select(*by, F.col(f"_b.{target}").alias(f"{target}_mode"))


def impute_values(persons: DataFrame, target: str) -> DataFrame:
    """Fill a missing attribute with the most frequent value among persons
    of the same country, or overall when the country has none."""
    train = persons.filter(F.col(target).isNotNull())
    by_country = conditional_mode(train, target, ["citizenship_country"])
    overall = conditional_mode(train.withColumn("_all", F.lit(1)), target, ["_all"]).drop("_all")
    out = join_null_safe(persons, by_country, ["citizenship_country"], "left")
    fallback = overall.select(f"{target}_mode").scalar()
    return out.withColumn(
        f"{target}_imputed", F.coalesce(F.col(target), F.col(f"{target}_mode"), fallback)
    ).drop(f"{target}_mode")


def impute_missing_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons missing gender or ethnicity, with both filled in."""
    p = person_attributes(spark, data_dir)
    missing = p.filter(F.col("gender").isNull() | F.col("ethnicity").isNull())
    g = impute_values(p, "gender").select(C.uid, "gender_imputed")
    e = impute_values(p, "ethnicity").select(C.uid, "ethnicity_imputed")
    return missing.select(C.uid).join(g, C.uid).join(e, C.uid).select(
        C.uid, F.col("gender_imputed").alias("gender"), F.col("ethnicity_imputed").alias("ethnicity")
    )


def facility_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per facility code of the stints: stint length, share of new stays,
    volume and transfer shares, with the listed grouped type if known."""
    d = steps.deduped_stints(spark, data_dir).filter(F.col(C.facility).isNotNull())
    hours = F.timestamp_diff("MINUTE", F.col(C.in_ts), F.col(C.out_ts)) / 60.0
    legs = steps.legs(spark, data_dir)
    out_legs = legs.groupBy(C.facility).agg(F.count_if(F.col("next_detention_facility_code").isNotNull()).alias("_out"))
    prof = d.groupBy(C.facility).agg(
        F.avg(F.log1p(F.greatest(hours, F.lit(0.0)))).alias("log_hours"),
        F.avg((F.col(C.in_ts) == F.col(C.stay_in_ts)).cast("double")).alias("new_share"),
        F.log1p(F.count(F.lit(1)).cast("double")).alias("log_stints"),
        F.avg(F.col(C.out_ts).isNull().cast("double")).alias("open_share"),
        F.count(F.lit(1)).alias("_n"),
    )
    prof = prof.join(out_legs, C.facility, "left").withColumn(
        "transfer_share", F.coalesce(F.col("_out"), F.lit(0)) / F.col("_n")
    )
    dim = broadcast_if_small(steps.facilities(spark, data_dir).select(C.facility, "type_grouped"))
    return prof.join(dim, C.facility, "left").fillna(0.0, ["log_hours"])


def facility_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grouped type of facilities whose type is missing or unknown, predicted
    by a random forest trained on the listed facilities' stint patterns."""
    prof = cut_lineage(facility_profiles(spark, data_dir))
    known = F.col("type_grouped").isNotNull() & (F.lower("type_grouped") != "unknown")
    feats = ["log_hours", "new_share", "log_stints", "open_share", "transfer_share"]
    pipe = Pipeline(
        stages=[
            StringIndexer(inputCol="type_grouped", outputCol="_y", handleInvalid="skip"),
            VectorAssembler(inputCols=feats, outputCol="features"),
            RandomForestClassifier(labelCol="_y", featuresCol="features", numTrees=50, maxDepth=6, seed=7),
        ]
    )
    model = pipe.fit(prof.filter(known))
    labels = model.stages[0].labels
    todo = prof.filter(~known).withColumn("type_grouped", F.lit(labels[0]))
    scored = model.transform(todo)
    names = F.array(*[F.lit(x) for x in labels])
    return scored.select(C.facility, F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted_type"))


def facility_location_clusters(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """Regional clusters of listed facilities by coordinates (k-means on a
    unit-sphere embedding, so distances follow the globe)."""
    dim = steps.facilities(spark, data_dir).filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    lat, lon = F.radians("latitude"), F.radians("longitude")
    emb = dim.withColumns({"_x": F.cos(lat) * F.cos(lon), "_y": F.cos(lat) * F.sin(lon), "_z": F.sin(lat)})
    emb = VectorAssembler(inputCols=["_x", "_y", "_z"], outputCol="features").transform(emb)
    model = KMeans(k=k, seed=7, featuresCol="features", predictionCol="cluster").fit(emb)
    out = model.transform(emb)
    centers = out.groupBy("cluster").agg(
        F.avg("latitude").alias("center_latitude"),
        F.avg("longitude").alias("center_longitude"),
        F.count(F.lit(1)).alias("facilities"),
    )
    return out.join(centers, "cluster").select(
        C.facility, "cluster", "latitude", "longitude", "center_latitude", "center_longitude", "facilities"
    )


def booking_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusualness of each stint for manual review.

    Sums three surprisal terms: how rare the stint's length is at its
    facility (squared z-score of log hours), how rare its release reason is,
    and how rare its move to the next facility is among moves from the same
    facility. Higher means more unusual.
    """
    legs = steps.legs(spark, data_dir)
    hours = F.timestamp_diff("MINUTE", F.col(C.in_ts), F.col(C.out_ts)) / 60.0
    df = legs.withColumn("_lh", F.log1p(F.greatest(hours, F.lit(0.0))))
    fac = df.groupBy(C.facility).agg(F.avg("_lh").alias("_mu"), F.stddev("_lh").alias("_sd"))
    total = df.agg(F.count(F.lit(1))).scalar()
    reasons = df.groupBy(C.reason).agg(F.count(F.lit(1)).alias("_rn"))
    moves = df.groupBy(C.facility, "next_detention_facility_code").agg(F.count(F.lit(1)).alias("_mn"))
    froms = df.groupBy(C.facility).agg(F.count(F.lit(1)).alias("_fn"))
    out = join_null_safe(df, fac, [C.facility], "left")
    out = join_null_safe(out, reasons, [C.reason], "left")
    out = join_null_safe(out, moves, [C.facility, "next_detention_facility_code"], "left")
    out = join_null_safe(out, froms, [C.facility], "left")
    z = F.when(F.col("_sd") > 0, (F.col("_lh") - F.col("_mu")) / F.col("_sd")).otherwise(F.lit(0.0))
    length_term = F.coalesce(z * z / 2, F.lit(0.0))
    reason_term = -F.log(F.col("_rn") / total)
    move_term = -F.log(F.col("_mn") / F.col("_fn"))
    out = out.withColumns(
        {"length_score": length_term, "reason_score": reason_term, "move_score": F.coalesce(move_term, F.lit(0.0))}
    )
    return out.select(
        C.detention_id, C.uid, C.facility, "length_score", "reason_score", "move_score",
        (F.col("length_score") + F.col("reason_score") + F.col("move_score")).alias("score"),
    )


HELD_BUCKETS = (0, 7, 30, 90, 180, 365)


def _bucket(days):
    b = F.lit(0)
    for i, lo in enumerate(HELD_BUCKETS):
        b = F.when(days >= lo, F.lit(i)).otherwise(b)
    return b


def open_stay_release_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast release dates of stays still open after applying the updates.

    For an open stay held d days at the cut-off, the forecast length is the
    median length of closed stays from the same first facility that lasted
    at least the lower bound of d's bucket (overall when the facility has
    none), and never less than d + 1 days.
    """
    table = apply_updates_by_person(read_table(spark, data_dir, "bookings"), read_table(spark, data_dir, "booking_updates"))
    # The last three columns can't decide which version of a stint counts, or its stay.
    keyed = key_stints(table.drop(C.stay_out_date, C.stay_reason, "last_update_id"), dealt=True)
    all_stays = cut_lineage(S.stays_with_first_facility(flag_deduped_stints(keyed, "_kept"), "_kept"))
    cutoff = all_stays.agg(F.max("last_book_in")).scalar()
    st = all_stays.filter("agreed")
    closed = st.filter(F.col("end").isNotNull() & (F.col("end") >= F.col("start"))).withColumn(
        "days", S.days_between("start", "end")
    )
    passed = closed.withColumn(
        "bucket", F.explode(F.array(*[F.when(F.col("days") >= lo, F.lit(i)) for i, lo in enumerate(HELD_BUCKETS)]))
    ).filter(F.col("bucket").isNotNull())
    by_fac = lower_median(passed, ["first_facility", "bucket"], "days", "_fac_median")
    overall = lower_median(passed, ["bucket"], "days", "_all_median")
    opened = st.filter(F.col("end").isNull()).withColumn(
        "held_days", F.timestamp_diff("SECOND", F.col("start"), cutoff) / 86400.0
    )
    opened = opened.withColumn("bucket", _bucket(F.col("held_days")))
    out = join_null_safe(opened, by_fac, ["first_facility", "bucket"], "left").join(overall, "bucket", "left")
    length = F.greatest(F.coalesce("_fac_median", "_all_median", F.col("held_days") + 1), F.col("held_days") + 1)
    return out.select(
        C.uid, C.stay_id, "first_facility", "start", "held_days",
        length.alias("forecast_days"),
        (F.col("start") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (length * 86400).cast("decimal(18,6)"))).cast("date").alias("forecast_release_date"),
    )
