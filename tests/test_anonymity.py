"""Published stay statistics against a plain loop over the same stays."""

from collections import defaultdict

import pytest

from custodia.plans import outcomes, steps
from custodia.plans.stays import stay_outcomes
from tests.compare import same_within_tolerance

KEYS = ("quarter", "country", "gender", "decade", "outcome")
WITHHOLD = ("decade", "country", "quarter", "gender", "outcome")


def plain_groups(stays, least=10):
    for step in range(6):
        hidden = WITHHOLD[:step]
        groups = defaultdict(list)
        for stay in stays:
            groups[tuple(None if k in hidden else stay[k] for k in KEYS)].append(stay)
        stays = []
        for key, group in groups.items():
            persons = len({s["uid"] for s in group})
            if persons >= least:
                yield (*key, step, persons, len(group), sum(s["days"] for s in group) / len(group))
            else:
                stays += group


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_published_stays_equal_a_plain_loop(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = stay_outcomes(steps.keyed_stints(spark, folder), "citizenship_country", "gender", "birth_year").collect()
    stays = [
        {
            "uid": r.unique_identifier,
            "quarter": r.start.date().replace(month=(r.start.month - 1) // 3 * 3 + 1, day=1),
            "country": r.citizenship_country,
            "gender": r.gender,
            "decade": None if r.birth_year is None else r.birth_year // 10 * 10,
            "outcome": r.outcome,
            "days": (r.end - r.start).total_seconds() / 86400,
        }
        for r in rows
        if r.end is not None and r.end >= r.start
    ]
    got = outcomes.publish_anonymous_stays(spark, folder).select(
        "start_quarter", "citizenship_country", "gender", "birth_decade", "outcome", "withheld", "persons", "stays", "mean_days"
    )
    got = [tuple(r) for r in got.collect()]
    assert all(r[6] >= 10 for r in got)
    assert same_within_tolerance(got, list(plain_groups(stays)))
