"""Exact medians and distinct counts against brute force."""

import random

from custodia.operators.stats import approx_distinct_exact_small, lower_median


def brute_lower_median(values):
    v = sorted(values)
    return v[(len(v) + 1) // 2 - 1]


def test_lower_median_with_a_hot_group(spark):
    rng = random.Random(5)
    rows = [("hot", rng.random() * 100) for _ in range(60000)]
    rows += [(f"g{i}", float(rng.randint(0, 5))) for i in range(300) for _ in range(rng.randint(1, 7))]
    rows += [(None, 1.0), (None, 3.0), ("n", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.m for r in lower_median(df, ["k"], "v", "m").collect()}
    groups = {}
    for k, v in rows:
        if v is not None:
            groups.setdefault(k, []).append(v)
    assert got == {k: brute_lower_median(v) for k, v in groups.items()}


def test_tied_rows_are_counted_before_values_are_ordered(spark):
    rows = [("hot", 3)] * 5000 + [("hot", 1)] * 10 + [("hot", 9)] * 20 + [("b", 2), ("b", 4)]
    medians = lower_median(spark.createDataFrame(rows, "k string, v long"), ["k"], "v", "m")
    assert {r.k: r.m for r in medians.collect()} == {"hot": 3, "b": 2}
    plan = medians._jdf.queryExecution().optimizedPlan().toString().splitlines()
    steps = [line.lstrip(" :+-").split(" ")[0] for line in plan]
    windows = [i for i, step in enumerate(steps) if step == "Window"]
    below = [next(s for s in steps[i:] if s not in ("Window", "Project")) for i in windows]
    assert below and set(below) == {"Aggregate"}


def test_distinct_counts_are_exact_for_small_groups(spark):
    rows = [("a", i % 50) for i in range(500)] + [("b", 1), ("b", 1), (None, 2)]
    df = spark.createDataFrame(rows, "k string, u long")
    got = {r.k: r.n for r in approx_distinct_exact_small(df, ["k"], "u", "n").collect()}
    assert got == {"a": 50, "b": 1, None: 1}
