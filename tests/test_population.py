"""Daily head counts against a walk over every day held."""

import datetime as dt
import random

from custodia.operators.population import daily_head_counts


def test_counts_equal_a_walk_over_the_days(spark):
    rng = random.Random(31)
    first = dt.date(2024, 2, 20)
    rows = []
    for _ in range(300):
        start = first + dt.timedelta(days=rng.randrange(60))
        end = start + dt.timedelta(days=rng.choice([0, 0, 1, 5, 40]))
        rows.append((rng.choice(["a", "b", None]), rng.choice(["p", "q", "r", "s", None]), start, end))
    rows += rows[:20]
    spans = spark.createDataFrame(rows, "place string, person string, start date, end date")
    for keys in (["place"], []):
        expected = {}
        for place, person, start, end in rows:
            for d in range((end - start).days + 1):
                key = (*([place] if keys else []), start + dt.timedelta(days=d))
                expected.setdefault(key, []).append(person)
        got = daily_head_counts(spans, keys, "person", "start", "end", "day").collect()
        assert len(got) == len(expected)
        for *key, persons, stint_days in got:
            held = expected[tuple(key)]
            assert (persons, stint_days) == (len(set(held) - {None}), len(held))
