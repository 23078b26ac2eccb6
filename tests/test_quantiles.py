"""Exact quantiles equal numpy's linear percentiles, with narrow and wide bins,
ties and a group holding most rows."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from hirelens.functions.quantiles import exact_quantiles

PROBS = [0.25, 0.5, 0.75]


@settings(max_examples=12, deadline=None)
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(min_value=-20, max_value=40)),
        min_size=1,
        max_size=300,
    ),
    bins_per_e=st.sampled_from([0.1, 2, 4096]),
)
def test_matches_numpy(spark, rows, bins_per_e):
    df = spark.createDataFrame([(g, float(v)) for g, v in rows], "g string, v double")
    got = {r["g"]: (r["n"], r["q0"], r["q1"], r["q2"]) for r in exact_quantiles(df, ["g"], "v", PROBS, bins_per_e=bins_per_e).collect()}
    want = {}
    for g in {g for g, _ in rows}:
        xs = np.array([v for h, v in rows if h == g], dtype=float)
        want[g] = (len(xs), *[float(np.percentile(xs, p * 100)) for p in PROBS])
    assert got.keys() == want.keys()
    for g in got:
        assert got[g][0] == want[g][0]
        assert np.allclose(got[g][1:], want[g][1:], rtol=1e-12, atol=1e-9)


def test_no_group_and_nulls(spark):
    df = spark.createDataFrame([(1.0,), (None,), (3.0,), (2.0,)], "v double")
    row = exact_quantiles(df, [], "v", [0.5], names=["median"]).collect()[0]
    assert (row["n"], row["median"]) == (3, 2.0)


def test_approx_box_stats_rank_tolerance(spark, sf001):
    from hirelens.operators.pay import salary_box_stats_approx
    from hirelens.plans.star import star_for

    postings = star_for(spark, sf001).postings
    paid = postings.where("salary_avg IS NOT NULL AND job_category <> 'Other'").collect()
    groups: dict[str, list[float]] = {}
    for r in paid:
        groups.setdefault(r["job_category"], []).append(r["salary_avg"])
    rows = salary_box_stats_approx(postings).collect()
    assert {r["job_category"] for r in rows} == set(groups)
    for r in rows:
        xs = sorted(groups[r["job_category"]])
        n = len(xs)
        assert r["n"] == n
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            value = r[name]
            assert value in xs
            ranks = [i for i, x in enumerate(xs) if x == value]
            target = p * (n - 1)
            assert min(abs(i - target) for i in ranks) <= 0.01 * n + 1
