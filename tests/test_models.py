"""Model queries: output shape and held-out checks on the stored tables."""

from pyspark.sql import functions as F

from custodia.plans import models, steps
from custodia.plans.stays import days_between, stays_from_keyed


EARLY = f"start < timestamp_ntz'{models.SPLIT_DATE}'"


def test_removal_scores_lose_nothing_against_the_plain_rate(spark, sf001):
    df = models.removal_outcome_model(spark, sf001)
    row = df.agg(F.min("score"), F.max("score"), F.count("*"), F.countDistinct("stay_id")).first()
    assert 0.0 <= row[0] <= row[1] <= 1.0
    assert row[2] == row[3] > 0
    early = models.stay_features(spark, sf001).filter(F.col("end") >= F.col("start")).filter(EARLY)
    rate = early.agg(F.avg(F.col("label").cast("double"))).first()[0]
    loss = lambda p: F.avg(-F.log(F.when(F.col("label"), p).otherwise(1 - p)))
    model, base = df.agg(loss(F.col("score")), loss(F.lit(rate))).first()
    assert model <= 1.02 * base


def test_stay_length_predictions_beat_the_facility_median(spark, sf001):
    pred = models.stay_length_model(spark, sf001)
    st = models.stay_features(spark, sf001).filter(F.col("end").isNotNull() & (F.col("end") >= F.col("start")))
    train = st.withColumn("days", days_between("start", "end")).filter(EARLY)
    med = train.groupBy("first_facility").agg(F.percentile_approx("days", 0.5, 10000).alias("m"))
    overall = train.agg(F.percentile_approx("days", 0.5, 10000)).first()[0]
    j = pred.join(st.select("stay_id", "first_facility"), "stay_id").join(med, "first_facility", "left")
    error = lambda p: F.avg(F.abs(F.log1p(p) - F.log1p("actual_days")))
    r = j.agg(
        error("predicted_days").alias("model"),
        error(F.coalesce("m", F.lit(overall))).alias("base"),
        error(F.lit(overall)).alias("plain"),
        F.min("predicted_days").alias("lo"),
    ).first()
    assert r.lo >= 0
    assert r.model < r.base
    assert r.model <= 1.02 * r.plain


def test_stay_lengths_are_those_of_the_length_report(spark, sf001):
    stays = stays_from_keyed(steps.keyed_stints(spark, sf001)).filter(F.col("end") >= F.col("start")).filter(f"not {EARLY}")
    expected = {r.stay_id: r.days for r in stays.select("stay_id", days_between("start", "end").alias("days")).collect()}
    assert {r.stay_id: r.actual_days for r in models.stay_length_model(spark, sf001).collect()} == expected


def test_a_country_that_decides_is_found(spark, sf001, scratch_dir):
    """Outcomes and lengths that depend on the country alone, made up for this test."""
    bookings = spark.read.parquet(f"{sf001}/bookings.parquet")
    home = bookings.groupBy("unique_identifier").agg(F.min("citizenship_country").alias("citizenship_country"))
    planted = bookings.drop("citizenship_country").join(home, "unique_identifier")
    half = F.coalesce(F.hash("citizenship_country") % 2 == 0, F.lit(False))
    end = F.col("stay_book_in_date_time") + F.when(half, F.expr("interval 2 days")).otherwise(F.expr("interval 60 days"))
    planted = planted.withColumns(
        {"stay_release_reason": F.when(half, "Removed").otherwise("Released"), "stay_book_out_date_time": end, "stay_book_out_date": end.cast("date")}
    )
    planted.select(*bookings.columns).write.parquet(f"{scratch_dir}/bookings.parquet")
    spark.read.parquet(f"{sf001}/facility_list.parquet").write.parquet(f"{scratch_dir}/facility_list.parquet")
    scored = models.removal_outcome_model(spark, scratch_dir).select("label", "score").toPandas()
    ranks, label = scored["score"].rank(), scored["label"]
    auc = (ranks[label].sum() - label.sum() * (label.sum() + 1) / 2) / (label.sum() * (~label).sum())
    assert auc >= 0.9
    lengths = models.stay_length_model(spark, scratch_dir)
    error = lambda p: F.avg(F.abs(F.log1p(p) - F.log1p("actual_days")))
    median = lengths.agg(F.percentile_approx("actual_days", 0.5)).first()[0]
    model, base = lengths.agg(error("predicted_days"), error(F.lit(median))).first()
    assert model <= 0.5 * base


def test_imputation_beats_the_most_frequent_value_on_held_out_persons(spark, sf001):
    persons = models.person_attributes(spark, sf001).filter(F.col("ethnicity").isNotNull())
    held = persons.filter(F.abs(F.hash("unique_identifier")) % 10 == 0)
    rest = persons.join(held.select("unique_identifier"), "unique_identifier", "left_anti")
    masked = rest.unionByName(held.withColumn("ethnicity", F.lit(None).cast("string")))
    filled = models.impute_values(masked, "ethnicity").join(
        held.select("unique_identifier", F.col("ethnicity").alias("truth")), "unique_identifier"
    )
    acc = filled.agg(F.avg((F.col("ethnicity_imputed") == F.col("truth")).cast("double"))).first()[0]
    mode = rest.groupBy("ethnicity").count().orderBy(F.desc("count")).first()["ethnicity"]
    base = held.agg(F.avg((F.col("ethnicity") == mode).cast("double"))).first()[0]
    assert acc >= base - 1e-9


def test_imputed_persons_have_no_nulls(spark, sf001):
    df = models.impute_missing_attributes(spark, sf001)
    assert df.filter(F.col("gender").isNull() | F.col("ethnicity").isNull()).count() == 0


def test_facility_types_are_known_types(spark, sf001):
    pred = models.facility_type_classifier(spark, sf001)
    known = {r.type_grouped for r in spark.read.parquet(f"{sf001}/facility_list.parquet").select("type_grouped").distinct().collect()}
    assert {r.predicted_type for r in pred.collect()} <= known
