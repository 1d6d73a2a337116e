"""Population levels and frequent paths against exhaustive searches."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from custodia.operators.levels import level_periods
from custodia.operators.paths import frequent_paths
from custodia.plans import patterns, reports, steps


def division_cost(values, periods, penalty):
    deviation = lambda v: ((v - v.mean()) ** 2).sum()
    return sum(deviation(values[a:b]) for a, b in periods) + penalty * deviation(values) * (len(periods) - 1)


def test_division_is_the_cheapest():
    rng = np.random.default_rng(61)
    for _ in range(30):
        values = rng.integers(0, 4, 14) + np.repeat(rng.integers(0, 9, 2), 7).astype(float)
        cheapest = min(
            division_cost(values, list(zip([0, *cuts], [*cuts, 14])), 0.05)
            for k in range(5)
            for cuts in combinations(range(3, 12), k)
            if all(b - a >= 3 for a, b in zip([0, *cuts], [*cuts, 14]))
        )
        assert abs(division_cost(values, level_periods(values, 3, 0.05), 0.05) - cheapest) < 1e-9


def test_planted_shifts():
    values = np.repeat([10.0, 40.0, 0.0], [100, 50, 80])
    assert level_periods(values, 28, 0.05) == [(0, 100), (100, 150), (150, 230)]
    assert level_periods(np.full(300, 5.0), 28, 0.05) == [(0, 300)]
    assert level_periods(values[:20], 28, 0.05) == [(0, 20)]


def test_levels_cover_the_calendar(spark, sf0001):
    end = steps.deduped_stints(spark, sf0001).agg({"detention_book_in_date": "max"}).first()[0]
    held = defaultdict(dict)
    for r in reports.facility_daily_population(spark, sf0001).filter("detention_facility_code is not null").collect():
        if patterns.LEVELS_FROM <= r.detention_date <= end:
            held[r.detention_facility_code][r.detention_date] = r.persons
    found = defaultdict(list)
    for r in patterns.population_level_shifts(spark, sf0001).orderBy("from_date").collect():
        found[r.detention_facility_code].append(r)
    assert set(found) == set(held)
    for code, periods in found.items():
        assert periods[0].from_date == patterns.LEVELS_FROM and periods[-1].to_date == end
        for before, after in zip(periods, periods[1:]):
            assert after.from_date - before.to_date == dt.timedelta(1)
            assert abs(after.change - (after.mean_persons - before.mean_persons)) < 1e-9
        total = sum(p.mean_persons * ((p.to_date - p.from_date).days + 1) for p in periods)
        assert abs(total - sum(held[code].values())) < 1e-6


def plain_paths(routes, least):
    counts = Counter()
    for route in routes:
        counts.update({p for k in range(2, len(route) + 1) for p in combinations(route, k)})
    return {p: n for p, n in counts.items() if n >= least}


def test_paths_equal_all_subsequences(spark):
    rng = np.random.default_rng(62)
    routes = [["abcde"[i] for i in rng.integers(0, 5, rng.integers(1, 9))] for _ in range(300)]
    got = frequent_paths(spark.createDataFrame([(r,) for r in routes], "route array<string>"), 25)
    assert {tuple(r.path): r.n for r in got.collect()} == plain_paths(routes, 25)


def test_stored_paths(spark, sf001, odd):
    order = lambda r: (r.detention_book_in_date_time, r.detention_book_out_date_time or dt.datetime.max, r.detention_id)
    stays = defaultdict(list)
    for r in sorted(steps.deduped_stints(spark, sf001).collect(), key=order):
        if not stays[r.stay_id] or stays[r.stay_id][-1] != r.detention_facility_code:
            stays[r.stay_id].append(r.detention_facility_code)
    routes = [r for r in stays.values() if len(r) > 1]
    found = {tuple(r.path): r.stays for r in patterns.frequent_facility_paths(spark, sf001).collect()}
    follows = lambda path, route: all(c in places for places in [iter(route)] for c in path)
    # Every frequent path extends a frequent one, so single codes and found paths with one more code are all there is to try.
    codes = {c for r in routes for c in r}
    passing = {c: [r for r in routes if c in r] for c in codes}
    least = max(10, len(routes) * 0.0005)
    expected, grown = {}, [(c,) for c in codes if len(passing[c]) >= least]
    while grown:
        tried = {(*p, c): [r for r in passing[c] if follows((*p, c), r)] for p in grown for c in codes if len(passing[c]) >= least}
        grown = [p for p, r in tried.items() if len(r) >= least]
        expected.update({p: len(tried[p]) for p in grown})
    assert found == expected
    assert patterns.frequent_facility_paths(spark, odd).count() >= 0
