"""Pay versions and monthly demand on rows worked out by hand."""

import datetime
import random

import pytest

from hirelens import schemas
from hirelens.operators.pay_history import pay_history
from hirelens.operators.trends import monthly_skill_demand

NAN = float("nan")


def feed(spark, rows):
    given = [dict(zip(("src_seq", "job_id", "min_salary", "max_salary", "med_salary", "pay_period"), r)) for r in rows]
    return spark.createDataFrame([tuple(g.get(f.name) for f in schemas.FEED_POSTINGS) for g in given], schemas.FEED_POSTINGS)


@pytest.mark.parametrize("stretch", [1 << 20, 4, 1])
def test_pay_versions(spark, stretch):
    rows = [
        (1, "a", 10.0, 20.0, None, "HOURLY"),
        (2, "b", None, None, None, None),
        (3, "a", 10.0, 20.0, NAN, "HOURLY"),  # NaN is NULL: nothing changed
        (4, None, 1.0, 1.0, 1.0, "YEARLY"),
        (5, "a", 10.0, 25.0, None, "HOURLY"),
        (7, "a", 10.0, 20.0, None, "HOURLY"),  # the first amount returns
        (8, "b", None, None, None, "yearly"),
        (9, "a", 10.0, 20.0, None, "HOURLY"),
        (10, "b", None, None, None, "YEARLY"),  # compared exactly
    ]
    out = pay_history(feed(spark, rows), stretch)
    assert sorted(out.collect(), key=lambda r: (r.job_id, r.version)) == [
        ("a", 1, 1, 3, 2, 10.0, 20.0, None, "HOURLY", False),
        ("a", 2, 5, 5, 1, 10.0, 25.0, None, "HOURLY", False),
        ("a", 3, 7, 9, 2, 10.0, 20.0, None, "HOURLY", True),
        ("b", 1, 2, 2, 1, None, None, None, None, False),
        ("b", 2, 8, 8, 1, None, None, None, "yearly", False),
        ("b", 3, 10, 10, 1, None, None, None, "YEARLY", True),
    ]


def test_pay_versions_across_stretches(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice("aaaaabc"), float(rng.randint(1, 2)), None, None, None) for i in range(400)]
    expected = {}
    for seq, job, low, *_ in rows:
        versions = expected.setdefault(job, [])
        if not versions or versions[-1][2] != low:
            versions.append([seq, 0, low])
        versions[-1][1] += 1
    for stretch in (7, 1000):
        out = pay_history(feed(spark, rows), stretch).collect()
        assert {(r.job_id, r.version): (r.first_seq, r.arrivals, r.min_salary) for r in out} == {
            (job, i): tuple(v) for job, versions in expected.items() for i, v in enumerate(versions, 1)
        }
        assert {r.job_id: r.version for r in out if r.is_current} == {job: len(v) for job, v in expected.items()}


def test_monthly_demand(spark):
    day = datetime.date
    dates = {1: day(2025, 1, 31), 2: day(2025, 1, 1), 3: day(2025, 1, 9), 4: day(2025, 2, 28), 5: day(2025, 4, 1), 6: None}
    postings = spark.createDataFrame(list(dates.items()), "job_id long, date_posted date")
    tags = spark.createDataFrame([(1, "sql"), (2, "sql"), (3, "excel"), (5, "sql"), (6, "sas")], "job_id long, skill_name string")
    out = monthly_skill_demand(postings, tags).collect()
    january, february, april = (day(2025, m, 1) for m in (1, 2, 4))
    assert sorted(out) == [
        (january, "excel", 1, 3, 33.3, None),
        (january, "sas", 0, 3, 0.0, None),
        (january, "sql", 2, 3, 66.7, None),
        (february, "excel", 0, 1, 0.0, 33.3),
        (february, "sas", 0, 1, 0.0, 0.0),
        (february, "sql", 0, 1, 0.0, 66.7),
        (april, "excel", 0, 1, 0.0, None),  # March has no posting
        (april, "sas", 0, 1, 0.0, None),
        (april, "sql", 1, 1, 100.0, None),
    ]
