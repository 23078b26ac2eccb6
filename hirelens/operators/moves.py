"""Moves from one job category to another: what they change in pay, and which skills they ask for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.numbers import money
from hirelens.operators.clean import DEFAULT_CATEGORY, star_sql

# Skills named for each move.
SKILLS_TO_ADD = 5


def career_moves(postings: DataFrame, tags: DataFrame, most: int = SKILLS_TO_ADD) -> DataFrame:
    """One row per ordered pair of different categories that state pay: the change in
    mean pay, and up to ``most`` skills that a larger share of the postings asks for
    there than here, the most demanded first.

    Postings and tags are counted once per category; pairs of categories are formed
    from these counts alone, which the category rules and the dictionary bound.
    """
    sizes = postings.groupBy("job_category").agg(
        F.count(F.lit(1)).alias("size"), money(F.avg("salary_avg")).alias("pay")
    )
    asked = (
        tags.select("job_id", "skill_name")
        .join(postings.select("job_id", "job_category"), "job_id")
        .groupBy("job_category", "skill_name")
        .agg(F.count(F.lit(1)).alias("pairs"))
        .groupBy("job_category")
        .agg(F.map_from_entries(F.collect_list(F.struct("skill_name", "pairs"))).alias("asked"))
    )
    categories = (
        sizes.where(F.col("pay").isNotNull() & (F.col("job_category") != DEFAULT_CATEGORY))
        .join(asked, "job_category", "left")
        .select(F.struct("job_category", "pay", "size", "asked").alias("to"))
    )
    everywhere = categories.agg(F.collect_list("to")).scalar()
    moves = (
        categories.withColumn("others", everywhere)
        .select("to", F.explode("others").alias("from"))
        .where(F.col("from.job_category") != F.col("to.job_category"))
    )

    def asked_more(skill: Column) -> Column:
        here = F.coalesce(F.try_element_at("from.asked", skill["key"]), F.lit(0))
        return skill["value"] * F.col("from.size") > here * F.col("to.size")

    gained = F.transform(
        F.filter(F.map_entries("to.asked"), asked_more),
        lambda skill: F.struct((-skill["value"]).alias("rank"), skill["key"].alias("skill_name")),
    )
    named = F.slice(F.array_sort(gained), 1, most)["skill_name"]
    return moves.select(
        F.col("from.job_category").alias("from_category"),
        F.col("to.job_category").alias("to_category"),
        (F.col("to.pay") - F.col("from.pay")).alias("pay_change"),
        F.coalesce(named, F.array().cast("array<string>")).alias("skills_to_add"),
    )


CAREER_MOVES_SQL = star_sql(
    f"""SELECT a.job_category AS from_category, b.job_category AS to_category, b.pay - a.pay AS pay_change,
       coalesce((SELECT list(g.skill_name ORDER BY g.place) FROM gained g
                 WHERE g.here = a.job_category AND g.there = b.job_category AND g.place <= {SKILLS_TO_ADD}), []) AS skills_to_add
FROM categories a JOIN categories b ON a.job_category <> b.job_category""",
    f"""categories AS (
  SELECT job_category, count(*) AS size, round(avg(salary_avg)) AS pay FROM postings
  WHERE job_category <> '{DEFAULT_CATEGORY}' GROUP BY job_category HAVING count(salary_avg) > 0
)""",
    """asked AS (
  SELECT p.job_category, t.skill_name, count(*) AS pairs FROM tags t JOIN postings p ON p.job_id = t.job_id
  GROUP BY p.job_category, t.skill_name
)""",
    """gained AS (
  SELECT a.job_category AS here, b.job_category AS there, s.skill_name,
         row_number() OVER (PARTITION BY a.job_category, b.job_category ORDER BY s.pairs DESC, s.skill_name) AS place
  FROM categories a JOIN categories b ON a.job_category <> b.job_category
  JOIN asked s ON s.job_category = b.job_category
  LEFT JOIN asked o ON o.job_category = a.job_category AND o.skill_name = s.skill_name
  WHERE s.pairs * a.size > coalesce(o.pairs, 0) * b.size
)""",
)
