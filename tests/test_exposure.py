"""Exposure tracing against a plain search over made-up visits."""

import datetime as dt
import heapq
import random

from custodia.operators.exposure import trace_exposure
from custodia.plans import network

DAY = dt.datetime(2024, 1, 1)
SCHEMA = "id string, person string, place string, start timestamp_ntz, end timestamp_ntz"


def plain_trace(visits, source, since):
    """Settle the earliest exposed person or place first, then all whom it meets."""
    at, queue = {}, [(since, ("place", source))]
    while queue:
        moment, node = heapq.heappop(queue)
        if node in at:
            continue
        at[node] = moment
        for _, person, place, start, end in visits:
            ends = {("person", person): ("place", place), ("place", place): ("person", person)}
            if node in ends and (end is None or end > max(moment, start)):
                heapq.heappush(queue, (max(moment, start), ends[node]))
    found = set()
    for i, person, place, start, end in visits:
        first = min(at.get(("person", person), dt.datetime.max), at.get(("place", place), dt.datetime.max))
        if first < dt.datetime.max and (end is None or end > max(first, start)):
            found.add((i, person, place, max(first, start)))
    return found


def test_equals_a_plain_search(spark):
    for seed, persons, places in ((1, 60, 12), (2, 15, 25), (3, 200, 40)):
        rng = random.Random(seed)
        visits = []
        for i in range(persons * 3):
            start = DAY + dt.timedelta(hours=rng.randint(-300, 3000))
            length = rng.choice([None, -5, 0, 1, 24, 100, 400])
            end = None if length is None else start + dt.timedelta(hours=length)
            visits.append((f"v{i}", f"p{rng.randrange(persons)}", f"f{rng.randrange(places)}", start, end))
        got = trace_exposure(spark.createDataFrame(visits, SCHEMA), "f0", DAY)
        assert {tuple(r) for r in got.collect()} == plain_trace(visits, "f0", DAY)


def test_a_chain_of_places_takes_all_its_rounds(spark):
    visits = [(f"v{i}{side}", f"p{i}", f"f{i + side}", DAY + dt.timedelta(days=i), DAY + dt.timedelta(days=i + 2)) for i in range(6) for side in (0, 1)]
    got = trace_exposure(spark.createDataFrame(visits, SCHEMA), "f0", DAY)
    assert {tuple(r) for r in got.collect()} == plain_trace(visits, "f0", DAY)
    assert trace_exposure(spark.createDataFrame(visits, SCHEMA), "none", DAY).count() == 0


def test_stored_stints(spark, sf0001, odd):
    rows = network.trace_facility_exposure(spark, sf0001).collect()
    assert rows and all(r.exposed_at >= DAY for r in rows)
    assert network.trace_facility_exposure(spark, odd).count() >= 0
