"""Daily head counts from stays of several days, without a row for every day held."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_new_day(keys: list[str], start: str, end: str) -> Column:
    """The first day of a span that no earlier span of the same keys covers.

    It lies after `end` if earlier spans cover all of it. Spans count in the
    order of their starts, so every covered day is new in exactly one of them.
    """
    earlier = Window.partitionBy(*keys).orderBy(start, end).rowsBetween(Window.unboundedPreceding, -1)
    return F.greatest(F.col(start), F.date_add(F.max(end).over(earlier), 1))


def daily_head_counts(
    spans: DataFrame, keys: list[str], person: str, start: str, end: str, day: str = "detention_date"
) -> DataFrame:
    """Distinct `persons` and the number of spans (`stint_days`) per keys and day.

    Each span adds one at its first day and takes one away after its last, and
    running totals turn these changes into counts. The shuffle grows with the
    spans, not with their length. Days without a span have no row. A null person
    is not counted, but the span is. Null keys form groups of their own. Spans
    must not end before they start.
    """
    new = spans.select(*keys, person, start, end, first_new_day([*keys, person], start, end).alias("_new"))
    after = F.date_add(end, 1)
    person_counts = F.when(F.col(person).isNotNull() & (F.col("_new") <= F.col(end)), 1).otherwise(0)
    change = lambda at, persons, stints: F.struct(at.alias("day"), persons.alias("persons"), F.lit(stints).alias("stints"))
    changes = F.array(
        change(F.col(start), F.lit(0), 1), change(F.col("_new"), person_counts, 0), change(after, -person_counts, -1)
    )
    daily = new.select(*keys, F.inline(changes)).groupBy(*keys, "day").agg(
        F.sum("persons").alias("persons"), F.sum("stints").alias("stints")
    )
    # One row per day at most in each group, so a group is as long as the calendar.
    by_day = Window.partitionBy(*(keys or [F.lit(0)])).orderBy("day")
    running = daily.select(
        *keys,
        F.col("day").alias("_from"),
        F.date_sub(F.lead("day").over(by_day), 1).alias("_to"),
        F.sum("persons").over(by_day).alias("persons"),
        F.sum("stints").over(by_day).alias("stint_days"),
    )
    held = running.filter((F.col("stint_days") > 0) & (F.col("_from") <= F.col("_to")))
    return held.select(*keys, F.explode(F.sequence("_from", "_to")).alias(day), "persons", "stint_days")
