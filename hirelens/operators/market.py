"""Market overview: KPIs, shares, distributions, employers and cities.

All grouping is on low-cardinality labels or on employers; every aggregate is
partial on the map side, so an employer holding a large share of postings
collapses to one row per task before the shuffle. Modal values use
``min_by`` aggregates rather than a window over each attribute's values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.numbers import money, pct, pct_half_up, pct_half_up_sql, pct_sql
from hirelens.functions.quantiles import exact_quantiles
from hirelens.operators.clean import star_sql

# Employer tiers by number of postings: (order, label, lowest count); the top
# tier is open-ended.
COMPANY_TIERS = (
    (1, "1 posting", 1),
    (2, "2-3 postings", 2),
    (3, "4-10 postings", 4),
    (4, "11-50 postings", 11),
    (5, "50+ postings", 51),
)

MODAL_ATTRIBUTES = ("job_category", "city", "work_model", "seniority", "company", "source")
DISTRIBUTION_ATTRIBUTES = ("seniority", "work_model", "city", "source")


def most_frequent(df: DataFrame, col: str) -> Column:
    """Scalar subquery: the most frequent non-NULL value, ties to the smallest."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col(col).asc())
        .limit(1)
        .select(col)
        .scalar()
    )


def salaried_median(postings: DataFrame) -> Column:
    """Scalar subquery: the interpolated median of ``salary_avg`` (NULL if none)."""
    return exact_quantiles(postings, [], "salary_avg", [0.5], names=["median"]).select("median").scalar()


def summary_stats(postings: DataFrame) -> DataFrame:
    """One KPI row: counts and pay over salaried postings; the most common
    category and city over all postings."""
    top_category = most_frequent(postings, "job_category")
    top_city = most_frequent(postings, "city")
    median = salaried_median(postings)
    v = F.col("salary_avg")
    return (
        postings.where(v.isNotNull())
        .agg(
            F.count(F.lit(1)).alias("total_jobs"),
            F.count_distinct("company").alias("total_companies"),
            F.count_distinct("city").alias("total_cities"),
            money(F.avg(v)).alias("avg_salary"),
            money(F.min(v)).alias("min_salary"),
            money(F.max(v)).alias("max_salary"),
        )
        .select(
            "total_jobs",
            "total_companies",
            "total_cities",
            "avg_salary",
            money(median).alias("median_salary"),
            "min_salary",
            "max_salary",
            top_category.alias("top_category"),
            top_city.alias("top_city"),
        )
    )


def market_overview(postings: DataFrame) -> DataFrame:
    top_category = most_frequent(postings, "job_category")
    median = salaried_median(postings)
    v = F.col("salary_avg")
    return postings.agg(
        F.count(F.lit(1)).alias("total_jobs"),
        F.count_distinct("company").alias("total_companies"),
        F.avg(v).alias("avg_salary"),
        F.count(v).alias("salaried"),
    ).select(
        "total_jobs",
        "total_companies",
        "avg_salary",
        median.alias("median_salary"),
        pct(F.col("salaried"), F.col("total_jobs")).alias("pct_with_salary"),
        top_category.alias("top_category"),
    )


def category_share(postings: DataFrame) -> DataFrame:
    total = postings.agg(F.count(F.lit(1))).scalar()
    return (
        postings.groupBy("job_category")
        .agg(F.count(F.lit(1)).alias("job_count"))
        .withColumn("__den", total)
        .select("job_category", "job_count", pct_half_up(F.col("job_count"), F.col("__den")).alias("pct"))
    )


def attribute_distribution(postings: DataFrame, dim: DataFrame) -> DataFrame:
    long_form = postings.select(*DISTRIBUTION_ATTRIBUTES).unpivot(
        [], list(DISTRIBUTION_ATTRIBUTES), "attribute", "value"
    )
    counts = long_form.where(F.col("value").isNotNull()).groupBy("attribute", "value").agg(
        F.count(F.lit(1)).alias("count")
    )
    per_category = (
        dim.where(F.col("skill_category").isNotNull())
        .groupBy(F.col("skill_category").alias("value"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.lit("skill_category").alias("attribute"), "value", "count")
    )
    return counts.unionByName(per_category)


def coverage_profile(raw: DataFrame, postings: DataFrame, dim: DataFrame, bridge: DataFrame) -> DataFrame:
    raw_rows = raw.agg(F.count(F.lit(1))).scalar()
    skills = dim.agg(F.count(F.lit(1))).scalar()
    pairs = bridge.agg(F.count(F.lit(1))).scalar()
    return postings.agg(
        F.count(F.lit(1)).alias("postings"),
        F.min("date_posted").alias("first_date"),
        F.max("date_posted").alias("last_date"),
        F.count("salary_avg").alias("salaried"),
        F.count("description").alias("described"),
    ).withColumn("raw_rows", raw_rows).select(
        "raw_rows",
        "postings",
        (F.col("raw_rows") - F.col("postings")).alias("duplicates_removed"),
        skills.alias("skills"),
        pairs.alias("pairs"),
        "first_date",
        "last_date",
        pct(F.col("salaried"), F.col("postings")).alias("pct_with_salary"),
        pct(F.col("described"), F.col("postings")).alias("pct_with_description"),
    )


def employer_counts(postings: DataFrame) -> DataFrame:
    return (
        postings.where(F.col("company").isNotNull())
        .groupBy("company")
        .agg(F.count(F.lit(1)).alias("job_count"), F.avg("salary_avg").alias("avg_salary"))
    )


def company_tiers(postings: DataFrame) -> DataFrame:
    n = F.col("job_count")
    tier = None
    for order, _label, low in reversed(COMPANY_TIERS):
        tier = F.when(n >= low, F.lit(order)) if tier is None else tier.when(n >= low, F.lit(order))
    counts = (
        employer_counts(postings)
        .groupBy(tier.alias("tier_order"))
        .agg(F.count(F.lit(1)).alias("companies"))
    )
    tiers = postings.sparkSession.createDataFrame(
        [(o, label) for o, label, _ in COMPANY_TIERS], "tier_order int, tier string"
    )
    return tiers.join(counts, "tier_order", "left").select(
        "tier_order", "tier", F.coalesce(F.col("companies"), F.lit(0)).cast("long").alias("companies")
    )


def top_companies(postings: DataFrame, k: int = 20) -> DataFrame:
    order = [F.col("job_count").desc(), F.col("company").asc()]
    return (
        employer_counts(postings)
        .orderBy(*order)
        .limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        .select("rank", "company", "job_count", "avg_salary")
    )


def jobs_by_city(postings: DataFrame) -> DataFrame:
    return (
        postings.groupBy("city")
        .agg(F.count(F.lit(1)).alias("job_count"), money(F.avg("salary_avg")).alias("avg_salary"))
        .orderBy(F.col("job_count").desc(), F.col("city"))
    )


def top_cities(postings: DataFrame, k: int = 8) -> DataFrame:
    order = [F.col("job_count").desc(), F.col("city").asc()]
    return (
        jobs_by_city(postings)
        .orderBy(*order)
        .limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        .select("rank", "city", "job_count", "avg_salary")
    )


def modal_values(postings: DataFrame, attributes=MODAL_ATTRIBUTES) -> DataFrame:
    long_form = postings.select(*attributes).unpivot([], list(attributes), "attribute", "value")
    counts = long_form.where(F.col("value").isNotNull()).groupBy("attribute", "value").agg(
        F.count(F.lit(1)).alias("count")
    )
    best = counts.groupBy("attribute").agg(
        F.min_by(F.struct("value", "count"), F.struct((-F.col("count")).alias("k"), F.col("value"))).alias("b")
    )
    names = postings.sparkSession.createDataFrame(
        [(i, a) for i, a in enumerate(attributes)], "attr_pos int, attribute string"
    )
    return names.join(best, "attribute", "left").select(
        "attribute",
        F.col("b.value").alias("value"),
        F.coalesce(F.col("b.count"), F.lit(0)).cast("long").alias("count"),
    )


# Reference SQL (DuckDB) for the reports above, over the cleaned postings and
# tagged skills CTEs. Tests compare each report with its SQL.
def _most_frequent_sql(col: str, where: str = "") -> str:
    cond = f"WHERE {col} IS NOT NULL" + (f" AND {where}" if where else "")
    return f"(SELECT {col} FROM postings {cond} GROUP BY {col} ORDER BY count(*) DESC, {col} LIMIT 1)"


SUMMARY_STATS_SQL = star_sql(
    f"""SELECT count(*) AS total_jobs, count(DISTINCT company) AS total_companies,
       count(DISTINCT city) AS total_cities, round(avg(salary_avg)) AS avg_salary,
       round(quantile_cont(salary_avg, 0.5)) AS median_salary, round(min(salary_avg)) AS min_salary,
       round(max(salary_avg)) AS max_salary,
       {_most_frequent_sql("job_category")} AS top_category, {_most_frequent_sql("city")} AS top_city
FROM postings WHERE salary_avg IS NOT NULL"""
)

MARKET_OVERVIEW_SQL = star_sql(
    f"""SELECT count(*) AS total_jobs, count(DISTINCT company) AS total_companies,
       avg(salary_avg) AS avg_salary, quantile_cont(salary_avg, 0.5) AS median_salary,
       {pct_sql("count(salary_avg)", "count(*)")} AS pct_with_salary,
       {_most_frequent_sql("job_category")} AS top_category
FROM postings"""
)

CATEGORY_SHARE_SQL = star_sql(
    f"""SELECT job_category, count(*) AS job_count,
       {pct_half_up_sql("count(*)", "(SELECT count(*) FROM postings)")} AS pct
FROM postings GROUP BY job_category"""
)

ATTRIBUTE_DISTRIBUTION_SQL = star_sql(
    "\nUNION ALL\n".join(
        f"SELECT '{a}' AS attribute, {a} AS value, count(*) AS count FROM postings WHERE {a} IS NOT NULL GROUP BY {a}"
        for a in DISTRIBUTION_ATTRIBUTES
    )
    + "\nUNION ALL\nSELECT 'skill_category', skill_category, count(*) FROM dim"
    " WHERE skill_category IS NOT NULL GROUP BY skill_category"
)

COVERAGE_PROFILE_SQL = star_sql(
    f"""SELECT (SELECT count(*) FROM raw_postings) AS raw_rows, count(*) AS postings,
       (SELECT count(*) FROM raw_postings) - count(*) AS duplicates_removed,
       (SELECT count(*) FROM dim) AS skills, (SELECT count(*) FROM tags) AS pairs,
       min(date_posted) AS first_date, max(date_posted) AS last_date,
       {pct_sql("count(salary_avg)", "count(*)")} AS pct_with_salary,
       {pct_sql("count(description)", "count(*)")} AS pct_with_description
FROM postings"""
)

EMPLOYERS_CTE = """employers AS (
  SELECT company, count(*) AS job_count, avg(salary_avg) AS avg_salary
  FROM postings WHERE company IS NOT NULL GROUP BY company
)"""

COMPANY_TIERS_SQL = star_sql(
    """SELECT t.tier_order, t.tier, CAST(count(e.company) AS BIGINT) AS companies
FROM (VALUES """
    + ", ".join(f"({o}, '{label}', {low})" for o, label, low in COMPANY_TIERS)
    + """) t(tier_order, tier, low)
LEFT JOIN employers e ON e.job_count >= t.low
  AND e.job_count < coalesce((SELECT min(low) FROM (VALUES """
    + ", ".join(f"({low})" for _o, _label, low in COMPANY_TIERS)
    + """) x(low) WHERE x.low > t.low), 9223372036854775807)
GROUP BY t.tier_order, t.tier""",
    EMPLOYERS_CTE,
)

TOP_COMPANIES_SQL = star_sql(
    """SELECT CAST(row_number() OVER (ORDER BY job_count DESC, company) AS INTEGER) AS rank,
       company, job_count, avg_salary
FROM employers QUALIFY rank <= 20""",
    EMPLOYERS_CTE,
)

CITIES_CTE = """cities AS (
  SELECT city, count(*) AS job_count, round(avg(salary_avg)) AS avg_salary FROM postings GROUP BY city
)"""

JOBS_BY_CITY_SQL = star_sql("SELECT city, job_count, avg_salary FROM cities", CITIES_CTE)

TOP_CITIES_SQL = star_sql(
    """SELECT CAST(row_number() OVER (ORDER BY job_count DESC, city) AS INTEGER) AS rank,
       city, job_count, avg_salary
FROM cities QUALIFY rank <= 8""",
    CITIES_CTE,
)

MODAL_VALUES_SQL = star_sql(
    "\nUNION ALL\n".join(
        f"""SELECT '{a}' AS attribute,
       (SELECT CAST({a} AS VARCHAR) FROM postings WHERE {a} IS NOT NULL GROUP BY {a} ORDER BY count(*) DESC, {a} LIMIT 1) AS value,
       coalesce((SELECT count(*) FROM postings WHERE {a} IS NOT NULL GROUP BY {a} ORDER BY count(*) DESC, {a} LIMIT 1), 0) AS count"""
        for a in MODAL_ATTRIBUTES
    )
)
