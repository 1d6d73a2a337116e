"""Approximate reports against their exact counterparts."""

from pyspark.sql import functions as F

from custodia.plans import reports, steps


def test_distinct_persons_within_bounds(spark, sf001):
    approx = reports.approx_distinct_persons_by_facility_month(spark, sf001)
    exact = (
        steps.daily_location_slice(spark, sf001)
        .groupBy("detention_facility_code", F.trunc("detention_date", "month").alias("month"))
        .agg(F.count_distinct("unique_identifier").alias("exact"))
    )
    j = exact.join(approx, ["detention_facility_code", "month"], "full").collect()
    assert all(r.exact is not None and r.persons is not None for r in j)
    assert all(r.persons == r.exact for r in j if r.exact < 100)
    close = sum(1 for r in j if abs(r.persons - r.exact) <= 0.05 * r.exact)
    assert close >= 0.95 * len(j)


def test_stay_length_quantiles_within_one_percent_of_rank(spark, sf001):
    approx = {r.first_facility: r for r in reports.approx_stay_length_quantiles(spark, sf001).collect()}
    closed = reports._closed_stays_with_days(spark, sf001).select("first_facility", "days").collect()
    by_fac = {}
    for r in closed:
        by_fac.setdefault(r.first_facility, []).append(r.days)
    for fac, days in by_fac.items():
        days.sort()
        n = len(days)
        row = approx[fac]
        assert row.stays == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            v = getattr(row, name)
            lo = sum(1 for d in days if d < v)
            hi = sum(1 for d in days if d <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (fac, name)
