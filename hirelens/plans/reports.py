"""Reports over the star of a data folder.

Each function takes ``(spark, data_dir)``: ``data_dir`` holds the input
tables (``raw_postings``, ``match_rules``, ``skill_dictionary``,
``candidate_profiles``, ...) as Parquet. The star is built once per session
(see ``plans.star``) and each report is a lazy DataFrame over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.numbers import pct_half_up_sql, pct_sql
from hirelens.functions.quantiles import exact_quantiles
from hirelens.functions.sampling import sample_exact
from hirelens.operators.clean import star_sql
from hirelens.operators.demand import OVERALL_CTE
from hirelens.operators import demand, fit, job_matches, market, moves, pay, star as star_ops, trends
from hirelens.plans.star import Star, star_for
from hirelens.sources import tables

DEFAULT_PROFILE = 9001


def _overall(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_for(spark, data_dir)
    return demand.skill_demand_overall(s.tags(), s.postings)


def clean_postings_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned postings: one row per distinct posting with gap-free ids."""
    return star_for(spark, data_dir).postings


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The figures that the cleaning run behind the star logged."""
    return spark.read.parquet(f"{star_for(spark, data_dir).root}/cleaning_report")


def tag_skills_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per matched (posting, skill) with the skill's name and category."""
    return star_for(spark, data_dir).tags()


def skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per skill with the percent of postings that have any skill."""
    return demand.skill_demand(star_for(spark, data_dir).tags())


def skill_demand_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per skill with the percent of all postings."""
    return _overall(spark, data_dir)


def top_skills(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most demanded skills."""
    return demand.top_skills(_overall(spark, data_dir), k)


def monthly_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand for each skill month by month, beside the month before."""
    s = star_for(spark, data_dir)
    return trends.monthly_skill_demand(s.postings, s.tags())


def career_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a move from one job category to another changes in pay, and the skills to add."""
    s = star_for(spark, data_dir)
    return moves.career_moves(s.postings, s.tags())


def skill_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.skill_category_totals(star_for(spark, data_dir).tags())


def skill_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.skill_hierarchy(star_for(spark, data_dir).tags())


def skill_category_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_for(spark, data_dir)
    return demand.skill_category_matrix(s.tags(), s.postings, _overall(spark, data_dir))


def skill_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_for(spark, data_dir)
    return demand.skill_cooccurrence(s.bridge, s.dim, _overall(spark, data_dir))


def skill_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_for(spark, data_dir)
    return demand.skill_stats(s.dim, s.bridge, s.postings)


def posting_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_for(spark, data_dir)
    return star_ops.posting_skills(s.bridge, s.dim, s.postings)


def enrich_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_for(spark, data_dir)
    return star_ops.enrich_postings(s.postings, s.bridge)


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_for(spark, data_dir)
    return star_ops.star_integrity_audit(star_ops.fact_rows(s.postings), s.dim, s.bridge)


def salary_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay.salary_by_category(star_for(spark, data_dir).postings)


def jobs_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.jobs_by_city(star_for(spark, data_dir).postings)


def top_cities(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    return market.top_cities(star_for(spark, data_dir).postings, k)


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.summary_stats(star_for(spark, data_dir).postings)


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.market_overview(star_for(spark, data_dir).postings)


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.category_share(star_for(spark, data_dir).postings)


def attribute_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_for(spark, data_dir)
    return market.attribute_distribution(s.postings, s.dim)


def coverage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_for(spark, data_dir)
    return market.coverage_profile(tables.raw_postings(spark, data_dir), s.postings, s.dim, s.bridge)


def company_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.company_tiers(star_for(spark, data_dir).postings)


def top_companies(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return market.top_companies(star_for(spark, data_dir).postings, k)


def modal_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.modal_values(star_for(spark, data_dir).postings)


def salary_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay.salary_box_stats(star_for(spark, data_dir).postings)


def salary_box_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay.salary_box_stats_approx(star_for(spark, data_dir).postings)


def salary_by_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay.salary_by_seniority(star_for(spark, data_dir).postings)


def salary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay.salary_summary(star_for(spark, data_dir).postings)


def skill_salary_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_for(spark, data_dir)
    return pay.skill_salary_premium(s.tags(), s.postings)


def salaried_postings(
    spark: SparkSession, data_dir: str, drop_other: bool = False, drop_unspecified: bool = False
) -> DataFrame:
    return pay.salaried_postings(star_for(spark, data_dir).postings, drop_other, drop_unspecified)


def sample_postings(spark: SparkSession, data_dir: str, n: int = 500, seed: int = 42) -> DataFrame:
    """A seeded sample of exactly min(n, postings) postings."""
    postings = star_for(spark, data_dir).postings.select("job_id", "job_category")
    return sample_exact(postings, n, seed, ["job_id"])


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.candidate_profiles(spark, data_dir)


def profile_fit_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit.profile_fit_score(_profiles(spark, data_dir), star_for(spark, data_dir).dim)


def profile_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit.profile_overlap(_profiles(spark, data_dir), star_for(spark, data_dir).dim)


def posting_qualification(spark: SparkSession, data_dir: str, threshold: float = fit.DEFAULT_THRESHOLD) -> DataFrame:
    """For every profile and posting, whether the profile holds enough of the posting's skills."""
    s = star_for(spark, data_dir)
    return fit.posting_qualification(_profiles(spark, data_dir), s.postings, s.tags(), threshold)


def posting_qualification_large(
    spark: SparkSession, data_dir: str, threshold: float = fit.DEFAULT_THRESHOLD
) -> DataFrame:
    """The same for a large pool of candidates."""
    s = star_for(spark, data_dir)
    return fit.posting_qualification(tables.candidate_pool(spark, data_dir), s.postings, s.tags(), threshold)


def candidate_job_matches(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each candidate of a large pool, the ``k`` postings that fit their skills best."""
    s = star_for(spark, data_dir)
    return job_matches.best_postings(tables.candidate_pool(spark, data_dir), s.postings, s.tags(), k)


def next_skill_to_learn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile, how many more postings each skill that it lacks would open."""
    s = star_for(spark, data_dir)
    return fit.next_skill_to_learn(_profiles(spark, data_dir), s.postings, s.tags())


def qualification_by_category(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = 42) -> DataFrame:
    s = star_for(spark, data_dir)
    postings = s.postings
    if n is not None:
        postings = postings.join(sample_postings(spark, data_dir, n, seed).select("job_id"), "job_id", "left_semi")
    return fit.qualification_by_category(_profiles(spark, data_dir), postings, s.tags())


def skill_fit(spark: SparkSession, data_dir: str, profile_id: int = DEFAULT_PROFILE) -> DataFrame:
    return fit.skill_fit(skill_stats(spark, data_dir), _profiles(spark, data_dir), profile_id)


def owned_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit.owned_skills(_overall(spark, data_dir), _profiles(spark, data_dir))


def skill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit.skill_gaps(_overall(spark, data_dir), _profiles(spark, data_dir))


def top_skill_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit.top_skill_coverage(_overall(spark, data_dir), _profiles(spark, data_dir))


# Roles whose median pay the findings report, in this order.
FINDING_ROLES = ("Data Analyst", "Data Scientist", "Data Engineer")


def key_findings(spark: SparkSession, data_dir: str, profile_id: int = DEFAULT_PROFILE) -> DataFrame:
    """Headline findings as ``(section, rank, label, value)`` rows."""
    return findings_of(star_for(spark, data_dir), _profiles(spark, data_dir), profile_id)


def findings_of(s: Star, profiles: DataFrame, profile_id: int = DEFAULT_PROFILE) -> DataFrame:
    """The headline findings of a star, with the fit of one profile."""
    spark, postings = s.postings.sparkSession, s.postings
    overall = demand.skill_demand_overall(s.tags(), postings)
    profiles = profiles.where(F.col("profile_id") == profile_id)

    def rows(df: DataFrame, section: str, label: str, value: str) -> DataFrame:
        return df.select(
            F.lit(section).alias("section"),
            F.col("rank").cast("int").alias("rank"),
            F.col(label).cast("string").alias("label"),
            F.col(value).cast("double").alias("value"),
        )

    top3 = rows(demand.top_skills(overall, 3), "top_skill", "skill_name", "pct")
    roles = spark.createDataFrame([(i + 1, r) for i, r in enumerate(FINDING_ROLES)], "rank int, job_category string")
    medians = exact_quantiles(
        pay.salaried(postings).where(F.col("job_category").isin(list(FINDING_ROLES))),
        ["job_category"],
        "salary_avg",
        [0.5],
        names=["value"],
    ).drop("n")
    median_pay = rows(roles.join(medians, "job_category", "left"), "median_pay", "job_category", "value")
    score = fit.profile_fit_score(profiles, s.dim).select(
        F.lit(1).alias("rank"), F.lit("fit_score").alias("label"), F.col("fit_score").alias("value")
    )
    fit_row = rows(score, "fit", "label", "value")
    gaps = rows(fit.skill_gaps(overall, profiles, 5), "gap", "skill_name", "job_count")
    share = market.category_share(postings)
    lead_cat = rows(
        demand.ranked(share, 1, [F.col("job_count").desc(), F.col("job_category").asc()]), "category", "job_category", "pct"
    )
    total = postings.agg(F.count(F.lit(1))).scalar()
    models = postings.groupBy("work_model").agg(F.count(F.lit(1)).alias("n")).where(F.col("work_model").isNotNull())
    lead_model = demand.ranked(models, 1, [F.col("n").desc(), F.col("work_model").asc()]).withColumn(
        "value", F.col("n") * 100.0 / total
    )
    work_model = rows(lead_model, "work_model", "work_model", "value")
    companies = postings.agg(F.count_distinct("company").alias("value")).select(
        F.lit(1).alias("rank"), F.lit("unique_companies").alias("label"), "value"
    )
    company_row = rows(companies, "companies", "label", "value")
    top5 = rows(market.top_companies(postings, 5), "top_company", "company", "job_count")
    out = top3
    for part in (median_pay, fit_row, gaps, lead_cat, work_model, company_row, top5):
        out = out.unionByName(part)
    return out


# Reference SQL (DuckDB) for the seeded sample and the findings table.
SAMPLE_POSTINGS_SQL = star_sql(
    "SELECT job_id, job_category FROM postings ORDER BY md5('42:' || CAST(job_id AS VARCHAR)), job_id LIMIT 500"
)

_FINDING_SECTIONS = [
    "SELECT 'top_skill' AS section, rank, skill_name AS label, pct AS value FROM ranked_skills WHERE rank <= 3",
    f"""SELECT 'median_pay', r.rank, r.job_category, m.value
FROM (VALUES {", ".join(f"({i + 1}, '{role}')" for i, role in enumerate(FINDING_ROLES))}) r(rank, job_category)
LEFT JOIN (SELECT job_category, quantile_cont(salary_avg, 0.5) AS value FROM postings
           WHERE salary_avg IS NOT NULL GROUP BY job_category) m ON m.job_category = r.job_category""",
    f"""SELECT 'fit', 1, 'fit_score',
       {pct_sql("(SELECT count(*) FROM dim WHERE skill_name IN (SELECT skill_name FROM held))", "(SELECT count(*) FROM dim)")}
WHERE EXISTS (SELECT 1 FROM held)""",
    """SELECT 'gap', CAST(row_number() OVER (ORDER BY job_count DESC, skill_name) AS INTEGER) AS gap_rank,
       skill_name, job_count
FROM ranked_skills WHERE skill_name NOT IN (SELECT skill_name FROM held) AND EXISTS (SELECT 1 FROM held)
QUALIFY gap_rank <= 5""",
    f"""SELECT 'category', 1, job_category, {pct_half_up_sql("count(*)", "(SELECT count(*) FROM postings)")}
FROM postings GROUP BY job_category ORDER BY count(*) DESC, job_category LIMIT 1""",
    """SELECT 'work_model', 1, work_model, CAST(count(*) AS DOUBLE) * 100.0 / (SELECT count(*) FROM postings)
FROM postings WHERE work_model IS NOT NULL GROUP BY work_model ORDER BY count(*) DESC, work_model LIMIT 1""",
    "SELECT 'companies', 1, 'unique_companies', CAST(count(DISTINCT company) AS DOUBLE) FROM postings",
    """SELECT 'top_company', CAST(row_number() OVER (ORDER BY count(*) DESC, company) AS INTEGER) AS rank, company, count(*)
FROM postings WHERE company IS NOT NULL GROUP BY company QUALIFY rank <= 5""",
]

KEY_FINDINGS_SQL = star_sql(
    "SELECT section, CAST(rank AS INTEGER) AS rank, label, CAST(value AS DOUBLE) AS value FROM ("
    + "\nUNION ALL\n".join(f"(SELECT * FROM ({q}))" for q in _FINDING_SECTIONS)
    + ")",
    OVERALL_CTE,
    """ranked_skills AS (
  SELECT CAST(row_number() OVER (ORDER BY job_count DESC, skill_name) AS INTEGER) AS rank, * FROM overall
)""",
    f"held AS (SELECT DISTINCT skill_name FROM candidate_profiles WHERE profile_id = {DEFAULT_PROFILE})",
)
