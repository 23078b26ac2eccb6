"""Star-schema operators: the joined base of skill analyses, the enriched fact
extract, typed fact rows and the key audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.operators.clean import star_sql
from hirelens.sources.tables import conform


def posting_skills(bridge: DataFrame, dim: DataFrame, postings: DataFrame) -> DataFrame:
    """Bridge rows with their skill (broadcast dimension) and posting columns."""
    facts = postings.select("job_id", "job_category", "city", "seniority", "work_model", "salary_avg")
    return (
        bridge.join(F.broadcast(dim.select("skill_id", "skill_name", "skill_category")), "skill_id")
        .join(facts, "job_id")
        .select(
            "job_id",
            "skill_id",
            "skill_name",
            "skill_category",
            "job_category",
            "city",
            "seniority",
            "work_model",
            "salary_avg",
        )
    )


def enrich_postings(postings: DataFrame, bridge: DataFrame) -> DataFrame:
    """Every posting with ``has_salary``, ``salary_avg_filled`` and
    ``skill_count``; the bridge is counted per posting before the join."""
    counts = bridge.groupBy("job_id").agg(F.count(F.lit(1)).alias("skill_count"))
    return postings.join(counts, "job_id", "left").select(
        *schemas.CLEAN_COLUMNS,
        F.when(F.col("salary_avg").isNotNull(), F.lit("Yes")).otherwise(F.lit("No")).alias("has_salary"),
        F.coalesce(F.col("salary_avg"), F.lit(0.0)).alias("salary_avg_filled"),
        F.coalesce(F.col("skill_count"), F.lit(0)).cast("long").alias("skill_count"),
    )


def fact_rows(postings: DataFrame) -> DataFrame:
    """Cleaned postings typed as the star's fact table (money as decimal)."""
    return conform(postings, schemas.FACT_JOBS)


def star_integrity_audit(facts: DataFrame, dim: DataFrame, bridge: DataFrame) -> DataFrame:
    """One row per key check with its number of violations (0 when sound)."""

    def count(df: DataFrame) -> F.Column:
        return df.agg(F.count(F.lit(1))).scalar()

    def duplicate_keys(df: DataFrame, keys: list[str]) -> F.Column:
        return count(df.where(" AND ".join(f"{k} IS NOT NULL" for k in keys)).groupBy(*keys).count().where("count > 1"))

    checks = [
        ("fact_null_key", count(facts.where("job_id IS NULL"))),
        ("fact_duplicate_key", duplicate_keys(facts, ["job_id"])),
        ("dim_null_key", count(dim.where("skill_id IS NULL"))),
        ("dim_duplicate_key", duplicate_keys(dim, ["skill_id"])),
        ("bridge_null_key", count(bridge.where("job_id IS NULL OR skill_id IS NULL"))),
        ("bridge_duplicate_pair", duplicate_keys(bridge, ["job_id", "skill_id"])),
        (
            "bridge_orphan_job",
            count(bridge.where("job_id IS NOT NULL").join(facts.select("job_id"), "job_id", "left_anti")),
        ),
        (
            "bridge_orphan_skill",
            count(bridge.where("skill_id IS NOT NULL").join(dim.select("skill_id"), "skill_id", "left_anti")),
        ),
    ]
    one = facts.sparkSession.range(1)
    return one.select(
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("check"), value.cast("long").alias("violations")) for name, value in checks])
        ).alias("c")
    ).select("c.check", "c.violations")


# Reference SQL (DuckDB) for the reports above, over the cleaned postings and
# tagged skills CTEs.
POSTING_SKILLS_SQL = star_sql(
    """SELECT t.job_id, t.skill_id, t.skill_name, t.skill_category, p.job_category, p.city, p.seniority,
       p.work_model, p.salary_avg
FROM tags t JOIN postings p ON p.job_id = t.job_id"""
)

ENRICH_POSTINGS_SQL = star_sql(
    """SELECT p.*, CASE WHEN p.salary_avg IS NOT NULL THEN 'Yes' ELSE 'No' END AS has_salary,
       coalesce(p.salary_avg, 0.0) AS salary_avg_filled, coalesce(c.n, 0) AS skill_count
FROM postings p LEFT JOIN (SELECT job_id, count(*) AS n FROM tags GROUP BY job_id) c ON c.job_id = p.job_id"""
)

STAR_INTEGRITY_AUDIT_SQL = star_sql(
    """SELECT 'fact_null_key' AS check, (SELECT count(*) FROM postings WHERE job_id IS NULL) AS violations
UNION ALL SELECT 'fact_duplicate_key', (SELECT count(*) FROM (SELECT job_id FROM postings WHERE job_id IS NOT NULL GROUP BY job_id HAVING count(*) > 1))
UNION ALL SELECT 'dim_null_key', (SELECT count(*) FROM dim WHERE skill_id IS NULL)
UNION ALL SELECT 'dim_duplicate_key', (SELECT count(*) FROM (SELECT skill_id FROM dim WHERE skill_id IS NOT NULL GROUP BY skill_id HAVING count(*) > 1))
UNION ALL SELECT 'bridge_null_key', (SELECT count(*) FROM tags WHERE job_id IS NULL OR skill_id IS NULL)
UNION ALL SELECT 'bridge_duplicate_pair', (SELECT count(*) FROM (SELECT job_id, skill_id FROM tags WHERE job_id IS NOT NULL AND skill_id IS NOT NULL GROUP BY job_id, skill_id HAVING count(*) > 1))
UNION ALL SELECT 'bridge_orphan_job', (SELECT count(*) FROM tags WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT job_id FROM postings))
UNION ALL SELECT 'bridge_orphan_skill', (SELECT count(*) FROM tags WHERE skill_id IS NOT NULL AND skill_id NOT IN (SELECT skill_id FROM dim))"""
)
