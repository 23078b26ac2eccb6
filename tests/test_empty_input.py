"""Reports over a star built from no postings at all."""

import pytest

from hirelens import schemas
from hirelens.functions import rules as R
from hirelens.operators import demand, fit, market, pay, star as star_ops
from hirelens.plans.star import build_from_raw
from hirelens.sources import tables
from hirelens.sources.dictionary import load_terms


@pytest.fixture(scope="module")
def empty(spark, sf001, tmp_path_factory):
    raw = spark.createDataFrame([], schemas.RAW_POSTINGS)
    rules = R.load_rules(tables.match_rules(spark, sf001))
    terms = load_terms(tables.skill_dictionary(spark, sf001))
    return build_from_raw(spark, raw, rules, terms, str(tmp_path_factory.mktemp("empty")))


def test_one_row_reports(empty):
    row = market.summary_stats(empty.postings).collect()
    assert [tuple(r) for r in row] == [(0, 0, 0, None, None, None, None, None, None)]
    overview = market.market_overview(empty.postings).collect()
    assert [tuple(r) for r in overview] == [(0, 0, None, None, None, None)]


def test_empty_and_zero_filled_reports(spark, sf001, empty):
    tags = empty.tags()
    overall = demand.skill_demand_overall(tags, empty.postings)
    profiles = tables.candidate_profiles(spark, sf001)
    assert overall.count() == 0
    assert demand.skill_demand(tags).count() == 0
    assert demand.skill_cooccurrence(empty.bridge, empty.dim, overall).count() == 0
    assert demand.skill_category_matrix(tags, empty.postings, overall).count() == 0
    assert pay.salary_box_stats(empty.postings).count() == 0
    assert pay.salary_by_seniority(empty.postings).count() == 0
    assert [r["companies"] for r in market.company_tiers(empty.postings).orderBy("tier_order").collect()] == [0] * 5
    assert [r["count"] for r in market.modal_values(empty.postings).collect()] == [0] * 6
    assert fit.posting_qualification(profiles, empty.postings, tags).count() == 0
    scores = fit.profile_fit_score(profiles, empty.dim).collect()
    assert scores and all(r["demanded_skills"] == 0 and r["fit_score"] is None for r in scores)
    audit = star_ops.star_integrity_audit(star_ops.fact_rows(empty.postings), empty.dim, empty.bridge).collect()
    assert len(audit) == 8 and all(r["violations"] == 0 for r in audit)
