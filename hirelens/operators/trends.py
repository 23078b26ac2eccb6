"""Skill demand over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.numbers import pct_half_up, pct_half_up_sql
from hirelens.operators.clean import star_sql


def monthly_skill_demand(postings: DataFrame, tags: DataFrame) -> DataFrame:
    """Postings per month and skill, as a share of the month's postings, beside the
    share in the calendar month before.

    Every month with a posting has all skills that any posting asks for, with 0
    where none does. The month before is NULL if it has no posting at all.
    """
    dated = postings.where("date_posted IS NOT NULL").select("job_id", F.trunc("date_posted", "month").alias("month"))
    asked = (
        tags.select("job_id", "skill_name")
        .join(dated, "job_id")
        .groupBy("month", "skill_name")
        .agg(F.count(F.lit(1)).alias("postings"))
    )
    skills = tags.agg(F.collect_set("skill_name")).scalar()  # at most one per dictionary term
    months = dated.groupBy("month").agg(F.count(F.lit(1)).alias("month_postings"))
    grid = months.withColumn("skills", skills).select("month", "month_postings", F.explode("skills").alias("skill_name"))
    shares = grid.join(asked, ["month", "skill_name"], "left").select(
        "month",
        "skill_name",
        F.coalesce("postings", F.lit(0).cast("long")).alias("postings"),
        "month_postings",
        pct_half_up(F.coalesce("postings", F.lit(0)), F.col("month_postings")).alias("pct"),
    )
    by_month = Window.partitionBy("skill_name").orderBy("month")
    follows = F.lag("month").over(by_month) == F.add_months("month", -1)
    return shares.withColumn("prev_pct", F.when(follows, F.lag("pct").over(by_month)))


MONTHLY_SKILL_DEMAND_SQL = star_sql(
    "SELECT g.*, p.pct AS prev_pct FROM shares g LEFT JOIN shares p"
    " ON p.skill_name = g.skill_name AND p.month = CAST(g.month - INTERVAL 1 MONTH AS DATE)",
    "dated AS (SELECT job_id, CAST(date_trunc('month', date_posted) AS DATE) AS month FROM postings WHERE date_posted IS NOT NULL)",
    f"""shares AS (
  SELECT m.month, d.skill_name, count(t.job_id) AS postings, m.n AS month_postings, {pct_half_up_sql("count(t.job_id)", "m.n")} AS pct
  FROM (SELECT month, count(*) AS n FROM dated GROUP BY month) m CROSS JOIN dim d
  LEFT JOIN (SELECT t.job_id, t.skill_name, x.month FROM tags t JOIN dated x ON x.job_id = t.job_id) t
    ON t.month = m.month AND t.skill_name = d.skill_name
  GROUP BY m.month, d.skill_name, m.n
)""",
)
