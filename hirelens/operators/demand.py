"""Skill demand: counts, shares, rankings, hierarchies and matrices.

Inputs are the star's tables: ``postings`` (cleaned postings), ``tags``
(posting-skill rows with name and category) or ``bridge`` and ``dim``.
Every aggregate here is a partial (map-side) aggregate on the bridge followed
by work on at most one row per dictionary term; one-row denominators are
scalar subqueries, never joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.numbers import pct_half_up, pct_half_up_sql
from hirelens.operators.clean import star_sql


def skill_counts(tags: DataFrame) -> DataFrame:
    """``(skill_name, skill_category, job_count)`` per matched skill."""
    return tags.groupBy("skill_name", "skill_category").agg(F.count(F.lit(1)).alias("job_count"))


def skill_demand(tags: DataFrame) -> DataFrame:
    """Postings per skill, percent of postings that have at least one skill."""
    with_skill = tags.agg(F.count_distinct("job_id")).scalar()
    # bind the one-row denominator once, so the plan holds one subquery
    return skill_counts(tags).withColumn("__den", with_skill).select(
        "skill_name",
        "skill_category",
        "job_count",
        pct_half_up(F.col("job_count"), F.col("__den")).alias("pct_of_jobs"),
    )


def skill_demand_overall(tags: DataFrame, postings: DataFrame) -> DataFrame:
    """Postings per skill, percent of all postings."""
    total = postings.agg(F.count(F.lit(1))).scalar()
    return skill_counts(tags).withColumn("__den", total).select(
        "skill_name", "skill_category", "job_count", pct_half_up(F.col("job_count"), F.col("__den")).alias("pct")
    )


def ranked(df: DataFrame, k: int | None, order: list, rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows by ``order`` (a bounded top-k), numbered from 1."""
    top = df.orderBy(*order)
    if k is not None:
        top = top.limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def demand_order() -> list:
    """Most demanded first; ties by skill name."""
    return [F.col("job_count").desc(), F.col("skill_name").asc()]


def top_skills(overall: DataFrame, k: int = 10) -> DataFrame:
    """The k most demanded skills; ties at the cut go to the smaller name."""
    return ranked(overall, k, demand_order()).select(
        "rank", "skill_name", "skill_category", "job_count", "pct"
    )


def skill_category_totals(tags: DataFrame) -> DataFrame:
    return tags.groupBy("skill_category").agg(
        F.count(F.lit(1)).alias("total_mentions"),
        F.count_distinct("skill_name").alias("unique_skills"),
    )


def skill_hierarchy(tags: DataFrame) -> DataFrame:
    """Mentions per (category, skill) plus category subtotals (no grand total)."""
    rolled = tags.rollup("skill_category", "skill_name").agg(
        F.count(F.lit(1)).alias("mentions"), F.grouping_id().alias("g")
    )
    return rolled.where("g < 3").select(
        F.when(F.col("g") == 0, F.lit("skill")).otherwise(F.lit("category")).alias("level"),
        "skill_category",
        F.when(F.col("g") == 0, F.col("skill_name")).alias("skill_name"),
        "mentions",
    )


def skill_stats(dim: DataFrame, bridge: DataFrame, postings: DataFrame) -> DataFrame:
    """Per dimension skill: postings, percent of all postings, mean pay of its
    salaried postings (rounded; NULL when none is salaried)."""
    total = postings.agg(F.count(F.lit(1))).scalar()
    per_skill = (
        bridge.join(postings.select("job_id", "salary_avg"), "job_id")
        .groupBy("skill_id")
        .agg(F.count(F.lit(1)).alias("job_count"), F.avg("salary_avg").alias("avg_pay"))
    )
    return (
        dim.select("skill_id", "skill_name", "skill_category")
        .join(per_skill, "skill_id", "left")
        .withColumn("__den", total)
        .select(
            "skill_id",
            "skill_name",
            "skill_category",
            F.coalesce(F.col("job_count"), F.lit(0)).cast("long").alias("job_count"),
            pct_half_up(F.coalesce(F.col("job_count"), F.lit(0)), F.col("__den")).alias("pct_of_jobs"),
            F.round(F.col("avg_pay"), 0).alias("avg_salary_for_skill"),
        )
    )


def _top_labels(df: DataFrame, col: str, k: int, order: list) -> list[str]:
    """The labels of a bounded top-k list (k small), for building a grid."""
    return [r[col] for r in df.orderBy(*order).limit(k).select(col).collect()]


def skill_category_matrix(
    tags: DataFrame, postings: DataFrame, overall: DataFrame, k_skills: int = 15, k_categories: int = 5
) -> DataFrame:
    """Percent of each main category's postings asking for each top skill.

    Main categories are the top ``k_categories`` by postings with ``Other``
    removed afterwards. Skills or categories without any cell are left out;
    the remaining grid is zero-filled.
    """
    top = _top_labels(overall, "skill_name", k_skills, demand_order())
    cat_sizes = postings.groupBy("job_category").agg(F.count(F.lit(1)).alias("n"))
    main = [
        c
        for c in _top_labels(
            cat_sizes.where(F.col("job_category").isNotNull()),
            "job_category",
            k_categories,
            [F.col("n").desc(), F.col("job_category").asc()],
        )
        if c != "Other"
    ]
    cells = (
        tags.where(F.col("skill_name").isin(top))
        .join(postings.where(F.col("job_category").isin(main)).select("job_id", "job_category"), "job_id")
        .groupBy("skill_name", "job_category")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    present = cells.agg(
        F.collect_set("skill_name").alias("skills"), F.collect_set("job_category").alias("cats")
    )
    grid = present.select(F.explode("skills").alias("skill_name"), "cats").select(
        "skill_name", F.explode("cats").alias("job_category")
    )
    return (
        grid.join(cells, ["skill_name", "job_category"], "left")
        .join(cat_sizes, "job_category")
        .select(
            "skill_name",
            "job_category",
            pct_half_up(F.coalesce(F.col("cnt"), F.lit(0)), F.col("n")).alias("pct"),
        )
    )


def skill_cooccurrence(bridge: DataFrame, dim: DataFrame, overall: DataFrame, k: int = 10) -> DataFrame:
    """Postings asking for both skills of each ordered pair of the top ``k``.

    Each posting is reduced to a bit mask of the top skills it has; postings
    are counted per mask (at most 2^k rows after a partial aggregate), and
    pair counts are sums over the masks that contain both bits. No pairs are
    emitted per posting. The full k x k grid is returned, diagonal 0.
    """
    top = _top_labels(overall, "skill_name", k, demand_order())
    if not top:
        return bridge.sparkSession.createDataFrame([], "skill_a string, skill_b string, postings bigint")
    bit_of = F.create_map(*[x for i, name in enumerate(top) for x in (F.lit(name), F.lit(1 << i))])
    masks = (
        bridge.join(F.broadcast(dim.where(F.col("skill_name").isin(top)).select("skill_id", "skill_name")), "skill_id")
        .groupBy("job_id")
        .agg(F.sum(F.try_element_at(bit_of, F.col("skill_name"))).alias("mask"))
        .groupBy("mask")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = [(a, b, i, j) for i, a in enumerate(top) for j, b in enumerate(top)]
    grid = bridge.sparkSession.createDataFrame(pairs, "skill_a string, skill_b string, i int, j int")
    k_top = len(top)
    pair_bits = F.array(
        *[
            F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit((1 << i) | (1 << j)).alias("bits"))
            for i in range(k_top)
            for j in range(k_top)
            if i != j
        ]
    )
    counted = (
        masks.select("n", "mask", F.explode(pair_bits).alias("p"))
        .where(F.col("mask").bitwiseAND(F.col("p.bits")) == F.col("p.bits"))
        .groupBy(F.col("p.i").alias("i"), F.col("p.j").alias("j"))
        .agg(F.sum("n").alias("postings"))
    )
    return grid.join(counted, ["i", "j"], "left").select(
        "skill_a", "skill_b", F.coalesce(F.col("postings"), F.lit(0)).cast("long").alias("postings")
    )


# Reference SQL (DuckDB) for the reports above, over the cleaned postings and
# tagged skills CTEs. Tests compare each report with its SQL.
TOTAL_POSTINGS_SQL = "(SELECT count(*) FROM postings)"
OVERALL_CTE = f"""overall AS (
  SELECT skill_name, skill_category, count(*) AS job_count,
         {pct_half_up_sql("count(*)", TOTAL_POSTINGS_SQL)} AS pct
  FROM tags GROUP BY skill_name, skill_category
)"""


def top_skills_cte(k: int) -> str:
    return f"top AS (SELECT skill_name FROM overall ORDER BY job_count DESC, skill_name LIMIT {k})"


SKILL_DEMAND_SQL = star_sql(
    f"""SELECT skill_name, skill_category, count(*) AS job_count,
       {pct_half_up_sql("count(*)", "(SELECT count(DISTINCT job_id) FROM tags)")} AS pct_of_jobs
FROM tags GROUP BY skill_name, skill_category"""
)

SKILL_DEMAND_OVERALL_SQL = star_sql("SELECT * FROM overall", OVERALL_CTE)

TOP_SKILLS_SQL = star_sql(
    """SELECT CAST(row_number() OVER (ORDER BY job_count DESC, skill_name) AS INTEGER) AS rank,
       skill_name, skill_category, job_count, pct
FROM overall QUALIFY rank <= 10""",
    OVERALL_CTE,
)

SKILL_CATEGORY_TOTALS_SQL = star_sql(
    """SELECT skill_category, count(*) AS total_mentions, count(DISTINCT skill_name) AS unique_skills
FROM tags GROUP BY skill_category"""
)

SKILL_HIERARCHY_SQL = star_sql(
    """SELECT 'skill' AS level, skill_category, skill_name, count(*) AS mentions
FROM tags GROUP BY skill_category, skill_name
UNION ALL
SELECT 'category', skill_category, NULL, count(*) FROM tags GROUP BY skill_category"""
)

SKILL_STATS_SELECT = f"""SELECT d.skill_id, d.skill_name, d.skill_category, count(t.job_id) AS job_count,
       {pct_half_up_sql("count(t.job_id)", TOTAL_POSTINGS_SQL)} AS pct_of_jobs,
       round(avg(p.salary_avg)) AS avg_salary_for_skill
FROM dim d LEFT JOIN tags t ON t.skill_id = d.skill_id LEFT JOIN postings p ON p.job_id = t.job_id
GROUP BY d.skill_id, d.skill_name, d.skill_category"""

SKILL_STATS_SQL = star_sql(SKILL_STATS_SELECT)

SKILL_CATEGORY_MATRIX_SQL = star_sql(
    f"""SELECT g.skill_name, g.job_category, {pct_half_up_sql("coalesce(c.cnt, 0)", "z.n")} AS pct
FROM grid g LEFT JOIN cells c ON c.skill_name = g.skill_name AND c.job_category = g.job_category
JOIN cat_sizes z ON z.job_category = g.job_category""",
    OVERALL_CTE,
    top_skills_cte(15),
    "cat_sizes AS (SELECT job_category, count(*) AS n FROM postings GROUP BY job_category)",
    """main AS (
  SELECT job_category FROM (SELECT * FROM cat_sizes ORDER BY n DESC, job_category LIMIT 5)
  WHERE job_category <> 'Other'
)""",
    """cells AS (
  SELECT t.skill_name, p.job_category, count(*) AS cnt
  FROM tags t JOIN postings p ON p.job_id = t.job_id
  WHERE t.skill_name IN (SELECT skill_name FROM top) AND p.job_category IN (SELECT job_category FROM main)
  GROUP BY t.skill_name, p.job_category
)""",
    """grid AS (
  SELECT s.skill_name, c.job_category
  FROM (SELECT DISTINCT skill_name FROM cells) s, (SELECT DISTINCT job_category FROM cells) c
)""",
)

SKILL_COOCCURRENCE_SQL = star_sql(
    """SELECT a.skill_name AS skill_a, b.skill_name AS skill_b, CAST(coalesce(co.n, 0) AS BIGINT) AS postings
FROM top a CROSS JOIN top b LEFT JOIN co ON co.skill_a = a.skill_name AND co.skill_b = b.skill_name""",
    OVERALL_CTE,
    top_skills_cte(10),
    "top_tags AS (SELECT job_id, skill_name FROM tags WHERE skill_name IN (SELECT skill_name FROM top))",
    """co AS (
  SELECT a.skill_name AS skill_a, b.skill_name AS skill_b, count(*) AS n
  FROM top_tags a JOIN top_tags b ON a.job_id = b.job_id AND a.skill_name <> b.skill_name
  GROUP BY a.skill_name, b.skill_name
)""",
)
