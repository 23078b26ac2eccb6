"""All analysis tables of the market, written from the published star.

A load publishes the star once; this job opens it in any later session and writes
one table per report, without cleaning or tagging again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hirelens.operators import demand, fit, market, pay
from hirelens.plans.reports import findings_of
from hirelens.plans.star import Star
from hirelens.plans.warehouse import published_star
from hirelens.session import path_fingerprint, work_path
from hirelens.sources import storage, tables


def overall(s: Star) -> DataFrame:
    return demand.skill_demand_overall(s.tags(), s.postings)


# Each report from the star and the candidate profiles.
REPORTS: dict[str, Callable[[Star, DataFrame], DataFrame]] = {
    "market_overview": lambda s, p: market.market_overview(s.postings),
    "category_share": lambda s, p: market.category_share(s.postings),
    "attribute_distribution": lambda s, p: market.attribute_distribution(s.postings, s.dim),
    "skill_demand_overall": lambda s, p: overall(s),
    "skill_hierarchy": lambda s, p: demand.skill_hierarchy(s.tags()),
    "skill_category_matrix": lambda s, p: demand.skill_category_matrix(s.tags(), s.postings, overall(s)),
    "skill_cooccurrence": lambda s, p: demand.skill_cooccurrence(s.bridge, s.dim, overall(s)),
    "salary_box_stats": lambda s, p: pay.salary_box_stats(s.postings),
    "salary_by_seniority": lambda s, p: pay.salary_by_seniority(s.postings),
    "salary_summary": lambda s, p: pay.salary_summary(s.postings),
    "skill_salary_premium": lambda s, p: pay.skill_salary_premium(s.tags(), s.postings),
    "top_companies": lambda s, p: market.top_companies(s.postings),
    "company_tiers": lambda s, p: market.company_tiers(s.postings),
    "profile_fit_score": lambda s, p: fit.profile_fit_score(p, s.dim),
    "owned_skills": lambda s, p: fit.owned_skills(overall(s), p),
    "skill_gaps": lambda s, p: fit.skill_gaps(overall(s), p),
    "top_skill_coverage": lambda s, p: fit.top_skill_coverage(overall(s), p),
    "qualification_by_category": lambda s, p: fit.qualification_by_category(p, s.postings, s.tags()),
    "key_findings": findings_of,
}


def analysis_root(spark: SparkSession, data_dir: str) -> str:
    return work_path(spark, "out", path_fingerprint(data_dir), "analysis")


def read_report(spark: SparkSession, data_dir: str, report: str) -> DataFrame:
    """A report's table as the last finished run wrote it."""
    return spark.read.parquet(f"{storage.latest_published(spark, analysis_root(spark, data_dir))}/{report}")


def stored_star_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every report's table and return how many rows each has.

    The tables of one run take the place of the earlier ones together, once all are
    written; a run that stops leaves the earlier ones as they are.
    """
    loaded = published_star(spark, data_dir)
    star = Star(loaded.postings(), loaded.dim, loaded.bridge, [], {}, loaded.root)
    profiles = tables.candidate_profiles(spark, data_dir)
    counts = []
    with storage.output(spark, analysis_root(spark, data_dir)) as out:
        for name, report in REPORTS.items():
            report(star, profiles).write.parquet(f"{out}/{name}")
            counts.append((name, spark.read.parquet(f"{out}/{name}").count()))
    return spark.createDataFrame(counts, "report string, row_count long")
