"""The five-row worked example through cleaning, tagging and the reports."""

import pytest
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.functions import rules as R
from hirelens.operators import demand, fit, market
from hirelens.operators.star import enrich_postings
from hirelens.plans.star import build_from_raw
from hirelens.sources import tables
from hirelens.sources.dictionary import dictionary_from_mapping, load_terms

RAW = [
    (1, "Data Analyst", "A", "Dublin (Hybrid)", 40000.0, 50000.0, "SQL and Tableau"),
    (2, "Data Analyst\t", "A", "Dublin (Hybrid)", 90000.0, 99000.0, "Python"),
    (3, "Senior ML Engineer", "B", "Remote", 80000.0, None, "Python, SQL, PyTorch"),
    (4, "Data Steward", None, None, None, None, None),
    (5, "Junior Data Analyst", "A", "Cork", None, None, "Tableau"),
]


@pytest.fixture(scope="module")
def star(spark, sf001, tmp_path_factory):
    raw = spark.createDataFrame(
        [(s, t, c, loc, None, lo, hi, None, d, "2025-01-01", None, "sample") for s, t, c, loc, lo, hi, d in RAW],
        schemas.RAW_POSTINGS,
    )
    rules = R.load_rules(tables.match_rules(spark, sf001))
    terms = load_terms(dictionary_from_mapping(spark, {"Languages": ["python", "sql"], "Other": ["tableau", "pytorch"]}))
    return build_from_raw(spark, raw, rules, terms, str(tmp_path_factory.mktemp("star")))


def test_cleaned_rows(star):
    rows = {
        r["job_id"]: (r["job_category"], r["city"], r["work_model"], r["seniority"], r["salary_avg"])
        for r in star.postings.collect()
    }
    assert rows == {
        1: ("Data Analyst", "Dublin", "Hybrid", "Not Specified", 45000.0),
        2: ("Data Scientist", "Remote", "Remote", "Senior", 80000.0),
        3: ("Other", "Unknown", "On-site", "Not Specified", None),
        4: ("Data Analyst", "Cork", "On-site", "Junior", None),
    }


def test_skill_ids_and_percentages(star):
    dim = {r["skill_name"]: r["skill_id"] for r in star.dim.collect()}
    assert dim == {"sql": 1, "tableau": 2, "python": 3, "pytorch": 4}
    view = {r["skill_name"]: (r["job_count"], r["pct_of_jobs"]) for r in demand.skill_demand(star.tags()).collect()}
    assert view == {"sql": (2, 66.7), "tableau": (2, 66.7), "python": (1, 33.3), "pytorch": (1, 33.3)}
    overall = {r["skill_name"]: r["pct"] for r in demand.skill_demand_overall(star.tags(), star.postings).collect()}
    assert overall == {"sql": 50.0, "tableau": 50.0, "python": 25.0, "pytorch": 25.0}
    stats = {r["skill_name"]: r["avg_salary_for_skill"] for r in demand.skill_stats(star.dim, star.bridge, star.postings).collect()}
    assert stats == {"sql": 62500.0, "tableau": 45000.0, "python": 80000.0, "pytorch": 80000.0}


def test_summary_row(star):
    row = market.summary_stats(star.postings).collect()
    assert [tuple(r) for r in row] == [(2, 2, 2, 62500.0, 62500.0, 45000.0, 80000.0, "Data Analyst", "Cork")]


def test_fit_and_qualification(spark, star):
    profile = spark.createDataFrame([(1, "sql")], schemas.CANDIDATE_PROFILES)
    score = fit.profile_fit_score(profile, star.dim).collect()[0]
    assert (score["demanded_skills"], score["held_skills"], score["fit_score"]) == (4, 1, 25.0)
    q = fit.posting_qualification(profile, star.postings, star.tags())
    assert sorted(r["job_id"] for r in q.where("qualifies").collect()) == [1, 3]


def test_bridge_sizes_agree(star):
    total_pairs = star.bridge.count()
    assert total_pairs == sum(r["job_count"] for r in demand.skill_demand(star.tags()).collect())
    assert total_pairs == enrich_postings(star.postings, star.bridge).agg(F.sum("skill_count")).collect()[0][0]
