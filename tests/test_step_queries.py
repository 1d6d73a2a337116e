"""Each single-step query equals its reference SQL on the stored tables."""

import pytest

from custodia.plans import reference_sql, steps

NAMES = sorted(reference_sql.ORACLE_SQL)


@pytest.mark.parametrize("name", [n for n in NAMES if hasattr(steps, n)])
def test_step_query_matches_sql(spark, sf001, name):
    from tests.compare import assert_same

    df = getattr(steps, name)(spark, sf001)
    assert_same(df, reference_sql.ORACLE_SQL[name], sf001)


@pytest.mark.parametrize("name", ["dedupe_stint_versions", "number_stays", "merge_transfer_stays",
                                  "prior_removal_flags", "daily_location_slice", "transfer_legs"])
def test_step_query_on_odd_rows(spark, odd, name):
    from tests.compare import assert_same

    df = getattr(steps, name)(spark, odd)
    assert_same(df, reference_sql.ORACLE_SQL[name], odd)
