"""Panel construction: censoring open stints, last occupied days, transfer
legs and the expansion to one row per person, stint and day.

Table-wide dates (the latest and earliest book-out) are scalar subqueries:
Spark computes each once and inlines it, with no cross join and no value
passing through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.columns import COLUMNS, HistoryColumns, PanelOptions
from custodia.functions import date_key, haversine_km


def flag_open_stays(df: DataFrame, cols: HistoryColumns = COLUMNS) -> DataFrame:
    return df.withColumn("in_detention", F.col(cols.stay_out_date).isNull())


def latest_out_date(df: DataFrame, cols: HistoryColumns = COLUMNS):
    return df.agg(F.max(cols.out_date)).scalar()


def censor_open_intervals(
    df: DataFrame, cols: HistoryColumns = COLUMNS, filled: str | None = None, latest: Column | None = None
) -> DataFrame:
    """A null book-out date becomes `latest`, by default the table's latest book-out date."""
    target = filled or cols.out_date
    latest = latest_out_date(df, cols) if latest is None else latest
    return df.withColumn(target, F.coalesce(F.col(cols.out_date), latest))


def last_occupied_day(
    df: DataFrame, cols: HistoryColumns = COLUMNS, out_date: str | None = None
) -> DataFrame:
    """last_detention_date: the out date, or the day before when the person's
    next stint (in any stay) starts on the out date; a shared day goes to
    the later stint."""
    out = F.col(out_date or cols.out_date)
    w = cols.person().orderBy(*cols.stint_order())
    nxt = F.lead(cols.in_date).over(w)
    df = df.withColumn("_nxt_in_date", nxt)
    last = F.when(F.col("_nxt_in_date") == out, F.date_sub(F.col("_nxt_in_date"), 1)).otherwise(out)
    return df.withColumn("last_detention_date", last).drop("_nxt_in_date")


def drop_pass_through(df: DataFrame, cols: HistoryColumns = COLUMNS) -> DataFrame:
    """Keep stints that own at least one day."""
    return df.filter(F.col(cols.in_date) <= F.col("last_detention_date"))


def transfer_legs(
    df: DataFrame, cols: HistoryColumns = COLUMNS, keep_coordinates: bool = False
) -> DataFrame:
    """Next facility within the stay and the great-circle distance to it."""
    w = cols.stay().orderBy(*cols.stint_order())
    df = df.withColumns(
        {
            "next_latitude": F.lead("latitude").over(w),
            "next_longitude": F.lead("longitude").over(w),
            "next_detention_facility_code": F.lead(cols.facility).over(w),
            "next_city": F.lead("city").over(w),
            "next_state": F.lead("state").over(w),
        }
    )
    df = df.withColumn(
        "distance_km",
        haversine_km("latitude", "longitude", "next_latitude", "next_longitude"),
    )
    if not keep_coordinates:
        df = df.drop("next_latitude", "next_longitude")
    return df


def clip_to_observation_start(df: DataFrame, cols: HistoryColumns = COLUMNS) -> DataFrame:
    """Raise book-in dates to the earliest book-out date of the table."""
    lo = df.agg(F.min(cols.out_date)).scalar()
    d = F.col(cols.in_date)
    return df.withColumn(cols.in_date, F.when(d < lo, lo).otherwise(d))


def expand_to_days(
    df: DataFrame,
    cols: HistoryColumns = COLUMNS,
    start: str | None = None,
    end: str = "last_detention_date",
    keep_empty: bool = False,
) -> DataFrame:
    """One row per day from start to end, both included, with the 0-based
    position of the day. An empty range gives no row (or one row with a null
    day when keep_empty)."""
    s, e = F.col(start or cols.in_date), F.col(end)
    days = F.when(s <= e, F.sequence(s, e))
    gen = F.posexplode_outer(days) if keep_empty else F.posexplode(days)
    return df.select(*df.columns, gen.alias("_day_pos", "detention_date"))


def day_counters(
    df: DataFrame, cols: HistoryColumns = COLUMNS, options: PanelOptions = PanelOptions()
) -> DataFrame:
    """days_in_current_detention from 1 on the first panel day of the stint,
    days_in_current_stay likewise per stint, or per stay with
    stay_counter='stay'; date_id as yyyymmdd."""
    det = (F.col("_day_pos") + 1).cast("int")
    df = df.withColumn("days_in_current_detention", det)
    if options.stay_counter == "stay":
        w = cols.stay().orderBy("detention_date", *cols.stint_order())
        df = df.withColumn("days_in_current_stay", F.row_number().over(w).cast("int"))
    else:
        df = df.withColumn("days_in_current_stay", det)
    return df.withColumn("date_id", date_key("detention_date")).drop("_day_pos")
