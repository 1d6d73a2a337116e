"""The population forecast on held-out weeks."""

import datetime as dt

from pyspark.sql import functions as F

from custodia.operators.forecast import forecast_series
from custodia.plans import forecast, reports, steps
from custodia.sources import read_table


def test_beats_repeating_the_last_population(spark, sf001):
    rows = forecast.facility_population_forecast(spark, sf001).collect()
    end = steps.deduped_stints(spark, sf001).agg(F.max("detention_book_in_date")).first()[0]
    start = end - dt.timedelta(28)
    true = {(r[0], r[1]): r.persons for r in reports.facility_daily_population(spark, sf001).filter(F.col("detention_date") <= F.lit(end)).collect()}
    tested = [r for r in rows if r.forecast_date <= end]
    assert len(rows) == 2 * len(tested) == 56 * len({r[0] for r in rows})
    assert all(r.persons == true.get((r[0], r[1]), 0) for r in tested)
    assert all(r.persons is None for r in rows if r.forecast_date > end)
    assert all(r.predicted_persons >= 0 for r in rows)
    known = forecast.known_on(steps.deduped_stints(spark, sf001), start)
    last = {r[0]: r.persons for r in forecast._population(known, start).filter(F.col("detention_date") == F.lit(start)).collect()}
    error = lambda predicted: sum((r.persons - predicted(r)) ** 2 for r in tested)
    assert error(lambda r: r.predicted_persons) < 0.95 * error(lambda r: last.get(r[0], 0))


def test_constant_series_go_on(spark):
    last = dt.date(2024, 3, 31)
    days = [(c, last - dt.timedelta(i), n) for c, n in (("a", 7), ("b", 100)) for i in range(400)]
    series = spark.createDataFrame(days, "code string, day date, n long")
    codes = spark.createDataFrame([("a",), ("b",), ("c",)], "code string")
    got = forecast_series(series, "code", "day", "n", codes, last, 5).collect()
    assert len(got) == 15
    assert all(abs(r.predicted - {"a": 7, "b": 100, "c": 0}[r.code]) < 1e-6 for r in got)


def test_odd_rows(spark, odd):
    assert forecast.facility_population_forecast(spark, odd).filter("predicted_persons is null").count() == 0


def test_stint_periods_shuffle_only_what_they_need(spark, odd, capsys):
    periods = forecast.stint_periods(read_table(spark, odd, "bookings"))
    whole = steps.deduped_stints(spark, odd).select(*periods.columns)
    assert periods.exceptAll(whole).isEmpty() and whole.exceptAll(periods).isEmpty()
    capsys.readouterr()
    periods.explain()
    assert "final_charge" not in capsys.readouterr().out
