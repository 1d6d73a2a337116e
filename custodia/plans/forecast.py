"""Forecast of facility populations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.columns import COLUMNS as C
from custodia.operators.forecast import forecast_series
from custodia.operators.population import daily_head_counts
from custodia.operators.stints import dedupe_stints, key_stints
from custodia.plans import steps
from custodia.sources import cut_lineage, read_table

FORECAST_DAYS = 28


def known_on(stints: DataFrame, day: dt.date) -> DataFrame:
    """The stints as they stood on a day: later book-ins are absent, later book-outs still open."""
    past = F.col(C.out_date) <= F.lit(day)
    return stints.filter(F.col(C.in_date) <= F.lit(day)).withColumns({c: F.when(past, F.col(c)) for c in (C.out_ts, C.out_date)})


def _population(stints: DataFrame, latest: dt.date | None = None) -> DataFrame:
    spans = steps.location_spans(stints, None if latest is None else F.lit(latest))
    return daily_head_counts(spans, [C.facility], C.uid, C.in_date, "last_detention_date")


def stint_periods(bookings: DataFrame) -> DataFrame:
    """Where and when each stint took place, in its latest version.

    Versions with the same book-out agree in all that is returned, so the columns
    that would choose between them need not be shuffled.
    """
    stints = dedupe_stints(key_stints(bookings.select(C.uid, C.facility, C.in_ts, C.out_ts, C.stay_in_ts), by_person=True))
    return stints.select(C.uid, C.detention_id, C.facility, C.in_ts, C.out_ts, C.in_date, C.out_date)


def facility_population_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected daily population of every facility in the four weeks after the extract.

    The four weeks before its end serve as a test: they are predicted from what
    was known when they began, and stand beside the true population.
    """
    stints = cut_lineage(stint_periods(read_table(spark, data_dir, "bookings")))
    codes = cut_lineage(stints.filter(F.col(C.facility).isNotNull()).select(C.facility).distinct())
    end = stints.agg(F.max(C.in_date)).first()[0] or dt.date(1970, 1, 1)  # an empty table has no facility to forecast
    start = end - dt.timedelta(FORECAST_DAYS)

    def forecast(day: dt.date) -> DataFrame:
        seen = _population(known_on(stints, day), day)
        return forecast_series(seen, C.facility, "detention_date", "persons", codes, day, FORECAST_DAYS)

    true = _population(stints).select(C.facility, F.col("detention_date").alias("forecast_date"), "persons")
    tested = forecast(start).join(true, [C.facility, "forecast_date"], "left").withColumn("persons", F.coalesce("persons", F.lit(0)))
    both = tested.unionByName(forecast(end).withColumn("persons", F.lit(None).cast("bigint")))
    return both.select(C.facility, "forecast_date", F.col("persons").cast("bigint").alias("persons"), F.col("predicted").alias("predicted_persons"))
