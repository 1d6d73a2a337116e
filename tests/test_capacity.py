"""Capacity figures against a walk over every calendar day."""

import calendar
import datetime as dt

import pytest

from custodia.plans import reports
from custodia.sources import read_table


def test_every_day_of_every_month_counts(spark, sf0001):
    beds = {}
    for r in read_table(spark, sf0001, "facility_list").filter("guaranteed_minimum is not null").collect():
        beds[r.detention_facility_code] = max(r.guaranteed_minimum, beds.get(r.detention_facility_code, 0))
    persons = {}
    for r in reports.facility_daily_population(spark, sf0001).collect():
        persons.setdefault(r.detention_facility_code, {})[r.detention_date] = r.persons
    expected = {}
    for code in beds.keys() & persons.keys():
        month, last = min(persons[code]).replace(day=1), max(persons[code])
        while month <= last:
            days = calendar.monthrange(month.year, month.month)[1]
            held = [persons[code].get(month + dt.timedelta(days=d), 0) for d in range(days)]
            short = [beds[code] - h for h in held if h < beds[code]]
            expected[code, month] = (beds[code], sum(held) / days, len(short), sum(short))
            month = (month + dt.timedelta(days=31)).replace(day=1)
    got = reports.facility_capacity_utilization(spark, sf0001).collect()
    assert len(got) == len(expected) > 0
    for r in got:
        minimum, adp, below, unused = expected[r.detention_facility_code, r.month]
        assert (r.guaranteed_minimum, r.days_below, r.unused_bed_days) == (minimum, below, unused)
        assert r.adp == pytest.approx(adp)
        assert r.utilization == (pytest.approx(adp / minimum) if minimum else None)
