"""Forecasts of many daily series by one regression over all of them."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A series is described by its means over so many last days.
SPANS = (1, 28, 91)
#: The regression learns from forecasts that could have been made in so many past weeks.
PAST_WEEKS = 26


def forecast_series(series: DataFrame, key: str, day: str, value: str, codes: DataFrame, last: dt.date, days: int) -> DataFrame:
    """(key, forecast_date, predicted) for the `days` days after `last`, for each row of `codes`.

    `series` holds the values up to `last`; days without a row count as 0. The
    prediction for a day is a weighted sum of the series' means over SPANS, with
    weights for each number of days ahead. These fit all series in past weeks,
    drawn towards repeating the last value, so short histories do no harm.
    """
    first = last - dt.timedelta(7 * PAST_WEEKS + days + max(SPANS))
    grid = codes.select(key, F.explode(F.sequence(F.lit(first), F.lit(last))).alias(day))
    filled = grid.join(series.select(key, day, value), [key, day], "left").fillna(0, [value])
    by_day = Window.partitionBy(key).orderBy(day)
    means = [F.avg(value).over(by_day.rowsBetween(1 - n, 0)) for n in SPANS]
    ahead = F.array(*[F.lead(value, h).over(by_day) for h in range(1, days + 1)])
    described = filled.select(key, day, F.array(*means).alias("x"), ahead.alias("ahead"))

    age = F.date_diff(F.lit(last), day) - days
    past = described.filter((age >= 0) & (age < 7 * PAST_WEEKS) & (age % 7 == 0)).select("x", F.posexplode("ahead").alias("h", "y"))
    n = len(SPANS)
    term = lambda i: F.col("x")[i]
    sums = [F.sum(term(i) * term(j)) for i in range(n) for j in range(n)] + [F.sum(term(i) * F.col("y")) for i in range(n)]
    weights = np.zeros((days, n))
    weights[:, 0] = 1
    for row in past.groupBy("h").agg(*sums).collect():  # a row for each day ahead
        xx, xy = np.array(row[1 : 1 + n * n], float).reshape(n, n), np.array(row[1 + n * n :], float)
        pull = 1e-3 * np.trace(xx) / n
        if pull > 0:
            weights[row["h"]] = np.linalg.solve(xx + pull * np.eye(n), xy + pull * np.eye(n)[0])

    weighted: list[Column] = [sum(term(i) * float(w[i]) for i in range(n)) for w in weights]
    predicted = described.filter(F.col(day) == F.lit(last)).select(key, F.posexplode(F.array(*weighted)).alias("h", "predicted"))
    return predicted.select(key, F.date_add(F.lit(last), F.col("h") + 1).alias("forecast_date"), F.greatest("predicted", F.lit(0.0)).alias("predicted"))
