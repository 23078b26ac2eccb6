"""Pay analyses over salaried postings (``salary_avg`` not NULL).

Exact quartiles and medians come from ``functions.quantiles``, whose
per-task state stays bounded even for a group holding most of the rows;
``salary_box_stats_approx`` returns the fixed-size sketch's answer directly.
Whiskers and outliers are a second aggregate pass with the per-group fences
(one row per group) joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.numbers import money
from hirelens.functions.quantiles import exact_quantiles
from hirelens.operators.clean import star_sql

# Histogram bins per seniority level.
HISTOGRAM_BINS = 10

# percentile_approx accuracy: rank error at most n / accuracy.
APPROX_ACCURACY = 10000


def salaried(postings: DataFrame) -> DataFrame:
    return postings.where(F.col("salary_avg").isNotNull())


def salaried_postings(postings: DataFrame, drop_other: bool = False, drop_unspecified: bool = False) -> DataFrame:
    out = salaried(postings)
    if drop_other:
        out = out.where(F.col("job_category") != "Other")
    if drop_unspecified:
        out = out.where(F.col("seniority").isNull() | (F.col("seniority") != "Not Specified"))
    return out.select("job_id", "job_category", "seniority", "city", "salary_min", "salary_max", "salary_avg")


def salary_by_category(postings: DataFrame) -> DataFrame:
    return (
        salaried(postings)
        .groupBy("job_category")
        .agg(
            F.count(F.lit(1)).alias("job_count"),
            money(F.avg("salary_avg")).alias("avg_salary"),
            money(F.min("salary_min")).alias("min_salary"),
            money(F.max("salary_max")).alias("max_salary"),
        )
        .orderBy(F.col("avg_salary").desc(), F.col("job_category"))
    )


def salary_summary(postings: DataFrame) -> DataFrame:
    v = F.col("salary_avg")
    paid = salaried(postings)
    medians = exact_quantiles(paid, ["job_category"], "salary_avg", [0.5], names=["median"]).drop("n")
    return (
        paid.groupBy("job_category")
        .agg(
            F.count(F.lit(1)).alias("count"),
            money(F.avg(v)).alias("mean"),
            money(F.min(v)).alias("min"),
            money(F.max(v)).alias("max"),
            money(F.stddev_samp(v)).alias("std"),
        )
        .join(medians, "job_category")
        .select("job_category", "count", "mean", money(F.col("median")).alias("median"), "min", "max", "std")
        .orderBy(F.col("median").desc(), F.col("job_category"))
    )


def box_stats(values: DataFrame, group: str, value: str = "salary_avg") -> DataFrame:
    """Quartiles (linear interpolation), whiskers at the last value inside
    1.5 IQR, and the number of values outside, per ``group``."""
    v = F.col(value)
    quart = exact_quantiles(values, [group], value, [0.25, 0.5, 0.75], names=["q1", "median", "q3"])
    fences = quart.select(
        group,
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("hi"),
    )
    inside = v.between(F.col("lo"), F.col("hi"))
    whiskers = (
        values.join(fences, group)
        .groupBy(group)
        .agg(
            F.min(F.when(inside, v)).alias("lower_whisker"),
            F.max(F.when(inside, v)).alias("upper_whisker"),
            F.count_if(~inside).alias("outliers"),
        )
    )
    return quart.join(whiskers, group).select(
        group, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", F.col("outliers").cast("long")
    )


def salary_box_stats(postings: DataFrame) -> DataFrame:
    vals = salaried(postings).where(F.col("job_category") != "Other").select("job_category", "salary_avg")
    return box_stats(vals, "job_category")


def salary_box_stats_approx(postings: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate quartiles from a fixed-size sketch per group; exact n."""
    vals = salaried(postings).where(F.col("job_category") != "Other")
    return vals.groupBy("job_category").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("salary_avg", [0.25, 0.5, 0.75], accuracy).alias("q"),
    ).select(
        "job_category",
        "n",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
    )


def histogram(values: DataFrame, group: str, value: str = "salary_avg", bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts in ``bins`` equal-width bins over each group's range, low to high.
    A group whose values are all equal puts them in the first bin."""
    v = F.col(value)
    ranges = values.groupBy(group).agg(F.min(v).alias("lo"), F.max(v).alias("hi"))
    width = F.col("hi") - F.col("lo")
    b = F.when(width > 0, F.least(F.lit(bins), F.floor((v - F.col("lo")) * bins / width) + 1)).otherwise(F.lit(1))
    per_bin = (
        values.join(F.broadcast(ranges), group)
        .groupBy(group, b.cast("int").alias("bin"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    return per_bin.groupBy(group).agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "c"))).alias("m")
    ).select(
        group,
        F.transform(F.sequence(F.lit(1), F.lit(bins)), lambda i: F.coalesce(F.try_element_at(F.col("m"), i), F.lit(0)).cast("long")).alias(
            "histogram"
        ),
    )


def salary_by_seniority(postings: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    vals = (
        salaried(postings)
        .where(F.col("seniority").isNotNull() & (F.col("seniority") != "Not Specified"))
        .select("seniority", "salary_avg")
    )
    return box_stats(vals, "seniority").join(histogram(vals, "seniority", bins=bins), "seniority")


def skill_salary_premium(tags: DataFrame, postings: DataFrame, min_postings: int = 10, k: int = 20) -> DataFrame:
    per_skill = (
        tags.join(salaried(postings).select("job_id", "salary_avg"), "job_id")
        .groupBy("skill_name")
        .agg(F.avg("salary_avg").alias("avg_salary"), F.count(F.lit(1)).alias("job_count"))
        .where(F.col("job_count") >= min_postings)
    )
    order = [F.col("avg_salary").desc(), F.col("skill_name").asc()]
    return (
        per_skill.orderBy(*order)
        .limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        .select("rank", "skill_name", "avg_salary", "job_count")
    )


# Reference SQL (DuckDB) for the exact reports above, over the cleaned
# postings CTEs. Tests compare each report with its SQL.
SALARIED_CTE = "salaried AS (SELECT * FROM postings WHERE salary_avg IS NOT NULL)"

SALARIED_POSTINGS_SQL = star_sql(
    "SELECT job_id, job_category, seniority, city, salary_min, salary_max, salary_avg FROM salaried",
    SALARIED_CTE,
)

SALARY_BY_CATEGORY_SQL = star_sql(
    """SELECT job_category, count(*) AS job_count, round(avg(salary_avg)) AS avg_salary,
       round(min(salary_min)) AS min_salary, round(max(salary_max)) AS max_salary
FROM salaried GROUP BY job_category""",
    SALARIED_CTE,
)

SALARY_SUMMARY_SQL = star_sql(
    """SELECT job_category, count(*) AS count, round(avg(salary_avg)) AS mean,
       round(quantile_cont(salary_avg, 0.5)) AS median, round(min(salary_avg)) AS min,
       round(max(salary_avg)) AS max, round(stddev_samp(salary_avg)) AS std
FROM salaried GROUP BY job_category""",
    SALARIED_CTE,
)


def box_stats_sql(group: str, where: str, with_histogram: bool = False, bins: int = HISTOGRAM_BINS) -> str:
    hist_cols = ""
    hist_ctes: list[str] = []
    if with_histogram:
        cells = ", ".join(f"count_if(b.bin = {i})" for i in range(1, bins + 1))
        hist_ctes = [
            f"""binned AS (
  SELECT v.{group},
         CASE WHEN q.hi > q.lo THEN least({bins}, CAST(floor((v.salary_avg - q.lo) * {bins} / (q.hi - q.lo)) AS BIGINT) + 1)
              ELSE 1 END AS bin
  FROM vals v JOIN quart q ON q.{group} = v.{group}
)""",
            f"hist AS (SELECT {group}, [{cells}] AS histogram FROM binned b GROUP BY {group})",
        ]
        hist_cols = ", h.histogram"
    select = f"""SELECT q.{group}, q.n, q.q1, q.median, q.q3,
       min(CASE WHEN v.salary_avg BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1) THEN v.salary_avg END) AS lower_whisker,
       max(CASE WHEN v.salary_avg BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1) THEN v.salary_avg END) AS upper_whisker,
       CAST(count_if(NOT (v.salary_avg BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1))) AS BIGINT) AS outliers{hist_cols}
FROM quart q JOIN vals v ON v.{group} = q.{group}
{"JOIN hist h ON h." + group + " = q." + group if with_histogram else ""}
GROUP BY q.{group}, q.n, q.q1, q.median, q.q3{hist_cols}"""
    return star_sql(
        select,
        SALARIED_CTE,
        f"vals AS (SELECT {group}, salary_avg FROM salaried WHERE {where})",
        f"""quart AS (
  SELECT {group}, count(*) AS n,
         quantile_cont(salary_avg, 0.25) AS q1, quantile_cont(salary_avg, 0.5) AS median,
         quantile_cont(salary_avg, 0.75) AS q3, min(salary_avg) AS lo, max(salary_avg) AS hi
  FROM vals GROUP BY {group}
)""",
        *hist_ctes,
    )


SALARY_BOX_STATS_SQL = box_stats_sql("job_category", "job_category <> 'Other'")

SALARY_BY_SENIORITY_SQL = box_stats_sql(
    "seniority", "seniority IS NOT NULL AND seniority <> 'Not Specified'", with_histogram=True
)

SKILL_SALARY_PREMIUM_SQL = star_sql(
    """SELECT CAST(row_number() OVER (ORDER BY avg(s.salary_avg) DESC, t.skill_name) AS INTEGER) AS rank,
       t.skill_name, avg(s.salary_avg) AS avg_salary, count(*) AS job_count
FROM tags t JOIN salaried s ON s.job_id = t.job_id
GROUP BY t.skill_name HAVING count(*) >= 10
QUALIFY rank <= 20""",
    SALARIED_CTE,
)
