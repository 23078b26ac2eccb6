"""Properties of the pipeline: partition-count independence, idempotent
cleaning, gap-free ids, symmetric co-occurrence, consistent denominators, and
no Python evaluation in the plans of the reports."""

import pytest
from compare import normalized

from hirelens import schemas
from hirelens.functions import rules as R
from hirelens.operators import clean, skills
from hirelens.plans import reports
from hirelens.plans.star import star_for
from hirelens.sources import tables


@pytest.fixture(scope="module")
def rules(spark, sf001):
    return R.load_rules(tables.match_rules(spark, sf001))


def test_cleaning_ignores_partitioning(spark, odd_dir, rules):
    raw = tables.raw_postings(spark, odd_dir)
    base = normalized(clean.clean_postings(raw, rules).collect())
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            again = clean.clean_postings(raw.repartition(int(parts) + 2), rules, buckets=7)
            assert normalized(again.collect()) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_ids_are_one_to_n(spark, odd_dir, rules):
    ids = sorted(r["job_id"] for r in clean.clean_postings(tables.raw_postings(spark, odd_dir), rules).collect())
    assert ids == list(range(1, len(ids) + 1))


def test_cleaning_is_idempotent(spark, odd_dir, rules):
    once = clean.clean_postings(tables.raw_postings(spark, odd_dir), rules)
    as_raw = once.withColumnRenamed("job_id", "src_seq").withColumn("date_posted", once["date_posted"].cast("string"))
    twice = clean.clean_postings(tables.conform(as_raw, schemas.RAW_POSTINGS), rules)
    assert normalized(twice.collect()) == normalized(once.collect())


def test_cooccurrence_symmetric_and_denominators(spark, sf001):
    grid = {(r["skill_a"], r["skill_b"]): r["postings"] for r in reports.skill_cooccurrence(spark, sf001).collect()}
    assert all(grid[(a, b)] == grid[(b, a)] for a, b in grid)
    assert all(grid[(a, a)] == 0 for a, _ in grid)
    view = {r["skill_name"]: r["pct_of_jobs"] for r in reports.skill_demand(spark, sf001).collect()}
    overall = {r["skill_name"]: r["pct"] for r in reports.skill_demand_overall(spark, sf001).collect()}
    assert view.keys() == overall.keys() and all(view[k] >= overall[k] for k in view)


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize(
    "name",
    ["skill_demand", "skill_stats", "salary_box_stats", "summary_stats", "company_tiers",
     "posting_qualification", "skill_cooccurrence", "key_findings"],
)
def test_reports_run_without_python(spark, sf001, name):
    star_for(spark, sf001)
    plan = getattr(reports, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_matching_plan_has_no_python(spark, sf001):
    s = star_for(spark, sf001)
    plan = skills.match_skills(s.postings, s.terms)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)
    assert "Exchange" not in plan or "RoundRobinPartitioning" in plan
