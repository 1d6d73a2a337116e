"""How stays end: statistics for publication and the chance of each outcome over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custodia.columns import COLUMNS as C
from custodia.operators.anonymity import anonymous_groups
from custodia.plans import stays as S
from custodia.plans import steps

#: Persons that every published row covers at least.
LEAST_PERSONS = 10


def publish_anonymous_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed stays by start quarter, country, gender, birth decade and outcome.

    Every row covers ten persons or more. Rare combinations give up the birth
    decade first, then the country, the quarter, the gender and the outcome.
    """
    stays = S.stay_outcomes(steps.keyed_stints(spark, data_dir), "citizenship_country", "gender", C.birth_year)
    closed = stays.filter(F.col("end") >= F.col("start")).select(
        C.uid,
        F.trunc(F.col("start").cast("date"), "quarter").alias("start_quarter"),
        "citizenship_country",
        "gender",
        (F.floor(F.col(C.birth_year) / 10) * 10).cast("bigint").alias("birth_decade"),
        "outcome",
        S.days_between("start", "end").alias("days"),
    )
    keys = ["start_quarter", "citizenship_country", "gender", "birth_decade", "outcome"]
    withhold = ["birth_decade", "citizenship_country", "start_quarter", "gender", "outcome"]
    return anonymous_groups(closed, C.uid, keys, withhold, LEAST_PERSONS, stays=F.count(F.lit(1)), mean_days=F.avg("days"))


def stay_outcome_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that a stay has ended in each outcome after so many days, per start year.

    This is the Aalen-Johansen estimate for competing outcomes: a stay still open
    at the cut-off, the latest stay book-in, counts as held for the days seen and
    then leaves the sample. One row for each day on which stays of the cohort
    ended that way.
    """
    keyed = steps.keyed_stints(spark, data_dir)
    cutoff = S.stay_cutoff(keyed)
    stays = S.stay_outcomes(keyed).filter(F.col("end").isNull() | (F.col("end") >= F.col("start"))).withColumn("cutoff", cutoff)
    closed = F.coalesce(F.col("end") <= F.col("cutoff"), F.lit(False))
    days = F.timestamp_diff("DAY", "start", F.when(closed, F.col("end")).otherwise(F.col("cutoff"))).cast("int")
    counted = stays.groupBy(F.year("start").alias("cohort_year"), days.alias("days"), closed.alias("closed"), F.when(closed, F.col("outcome")).alias("outcome")).agg(F.count(F.lit(1)).alias("n"))

    # From here on a cohort has a few rows for each day at most.
    cohort = Window.partitionBy("cohort_year")
    after = cohort.orderBy(F.desc("days")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    by_day = counted.groupBy("cohort_year", "days").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("closed"), F.col("n")).otherwise(0)).alias("all_ended"),
        F.collect_list(F.when(F.col("closed"), F.struct("outcome", F.col("n").alias("ended")))).alias("ends"),
    )
    risks = by_day.withColumn("at_risk", F.sum("n").over(after))
    # Only a cohort's last day can end all stays at risk, so no later day needs its logarithm.
    stayed = F.log(F.nullif(1 - F.col("all_ended") / F.col("at_risk"), F.lit(0.0)))
    before = cohort.orderBy("days").rowsBetween(Window.unboundedPreceding, -1)
    held = risks.withColumn("held", F.exp(F.coalesce(F.sum(stayed).over(before), F.lit(0.0))))
    ended = held.select("cohort_year", "days", "at_risk", "held", F.inline("ends"))
    so_far = Window.partitionBy("cohort_year", "outcome").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return ended.select("cohort_year", "outcome", "days", "at_risk", "ended", F.sum(F.col("held") * F.col("ended") / F.col("at_risk")).over(so_far).alias("incidence"))
