"""Patterns over time: population levels of facilities, and the paths that stays take."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.columns import COLUMNS as C
from custodia.operators.levels import level_periods
from custodia.operators.paths import frequent_paths
from custodia.operators.population import daily_head_counts
from custodia.plans import steps
from custodia.sources import cut_lineage

#: Earlier days hold only persons with very long stays.
LEVELS_FROM = dt.date(2022, 10, 1)
#: Least length of a period, and what each further period must save of a series' deviation.
LEAST_DAYS, PERIOD_COST = 28, 0.05
#: A path is frequent if so many stays follow it, and so large a share of the stays with a transfer.
LEAST_STAYS, LEAST_SHARE = 10, 0.0005


def population_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which each facility's population kept its level, with the change from the period before."""
    stints = steps.deduped_stints(spark, data_dir)
    stints = cut_lineage(stints.select(C.uid, C.detention_id, C.facility, C.in_ts, C.out_ts, C.in_date, C.out_date))
    end = stints.agg(F.max(C.in_date)).first()[0] or LEVELS_FROM
    daily = daily_head_counts(steps.location_spans(stints), [C.facility], C.uid, C.in_date, "last_detention_date")
    daily = daily.filter(F.col(C.facility).isNotNull() & F.col("detention_date").between(F.lit(LEVELS_FROM), F.lit(end)))

    def periods(table: pa.Table) -> pa.Table:
        values = np.zeros((end - LEVELS_FROM).days + 1)
        values[[(d - LEVELS_FROM).days for d in table["detention_date"].to_pylist()]] = table["persons"].to_numpy()
        rows, before = [], None
        for first, after in level_periods(values, LEAST_DAYS, PERIOD_COST):
            mean = float(values[first:after].mean())
            day = lambda place: LEVELS_FROM + dt.timedelta(place)
            rows.append((table[C.facility][0].as_py(), day(first), day(after - 1), mean, None if before is None else mean - before))
            before = mean
        kinds = {C.facility: pa.string(), "from_date": pa.date32(), "to_date": pa.date32(), "mean_persons": pa.float64(), "change": pa.float64()}
        return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds.values())], names=list(kinds))

    # A facility has one row for each day of the calendar at most.
    schema = f"{C.facility} string, from_date date, to_date date, mean_persons double, change double"
    return daily.select(C.facility, "detention_date", "persons").groupBy(C.facility).applyInArrow(periods, schema)


def stay_routes(stints: DataFrame) -> DataFrame:
    """The facilities of each stay in order, without staying where one is."""
    stop = F.struct(C.in_ts, F.col(C.out_ts).isNull().alias("open"), C.out_ts, C.detention_id, C.facility)
    stays = stints.groupBy(C.stay_id).agg(F.array_sort(F.collect_list(stop))[C.facility].alias("stops"))
    moved = F.expr("filter(stops, (x, i) -> i = 0 or x != stops[i - 1])")
    return stays.select(C.stay_id, moved.alias("route"))


def frequent_facility_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of facilities through which many stays pass, with the number and share of these stays."""
    routes = cut_lineage(stay_routes(steps.deduped_stints(spark, data_dir)).filter(F.size("route") > 1).select("route"))
    stays = routes.count()
    least = max(LEAST_STAYS, int(np.ceil(LEAST_SHARE * stays - 1e-9)))
    return frequent_paths(routes, least).select("path", F.col("n").alias("stays"), (F.col("n") / F.lit(max(stays, 1))).alias("share"))
