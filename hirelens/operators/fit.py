"""Candidate fit: which demanded skills a profile holds, what it lacks, which
postings it qualifies for, and what to learn next.

A profile holds the distinct skill names of its rows, compared exactly (case
counts). Profiles and postings are compared as bit vectors of the demanded skills
(``operators.skill_sets``), the same way for any number of profiles. Reports that
only count postings compare each distinct set of a profile with each distinct set
of a posting once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.numbers import pct, pct_half_up, pct_half_up_sql, pct_sql
from hirelens.operators.clean import star_sql
from hirelens.operators.demand import OVERALL_CTE, SKILL_STATS_SELECT, demand_order
from hirelens.operators.skill_sets import SkillPlaces, skill_places

HAVE = "✅ You Have"
GAP = "❌ Gap"

DEFAULT_THRESHOLD = 0.4


def held_skills(profiles: DataFrame) -> DataFrame:
    """Distinct ``(profile_id, skill_name)``."""
    return profiles.select("profile_id", "skill_name").where(F.col("skill_name").isNotNull()).distinct()


def profile_ids(profiles: DataFrame) -> DataFrame:
    return profiles.select("profile_id").distinct()


def profile_fit_score(profiles: DataFrame, dim: DataFrame) -> DataFrame:
    demanded = dim.select("skill_name").distinct()
    n_demanded = demanded.agg(F.count(F.lit(1))).scalar()
    held = (
        held_skills(profiles)
        .join(F.broadcast(demanded), "skill_name", "left_semi")
        .groupBy("profile_id")
        .agg(F.count(F.lit(1)).alias("held_skills"))
    )
    return (
        profile_ids(profiles)
        .join(held, "profile_id", "left")
        .select(
            "profile_id",
            n_demanded.alias("demanded_skills"),
            F.coalesce(F.col("held_skills"), F.lit(0)).cast("long").alias("held_skills"),
        )
        .withColumn("fit_score", pct(F.col("held_skills"), F.col("demanded_skills")))
    )


def profile_overlap(profiles: DataFrame, dim: DataFrame) -> DataFrame:
    return held_skills(profiles).join(F.broadcast(dim.select("skill_name")), "skill_name", "left_semi").select(
        "profile_id", "skill_name"
    )


def all_pairs(left: DataFrame, right: DataFrame, buckets: int) -> DataFrame:
    """Every (left row, right row). ``right`` (the smaller side) is copied to
    each of ``buckets`` keys and each ``left`` row hashed to one key, so the
    pairs are spread evenly over ``buckets`` tasks."""
    keyed = left.withColumn("__b", F.pmod(F.xxhash64(*left.columns), F.lit(buckets)))
    copies = right.withColumn("__b", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return keyed.join(copies, "__b").drop("__b")


def _buckets(df: DataFrame) -> int:
    return max(1, df.sparkSession.sparkContext.defaultParallelism)


def posting_sets(postings: DataFrame, tags: DataFrame, places: SkillPlaces) -> DataFrame:
    """``(job_id, job_category, asked)`` of every posting, also of those without skills."""
    asked = places.sets(tags, "job_id", "asked")
    return postings.select("job_id", "job_category").join(asked, "job_id", "left").select(
        "job_id", "job_category", F.coalesce("asked", places.none()).alias("asked")
    )


def profile_sets(profiles: DataFrame, places: SkillPlaces) -> DataFrame:
    """``(profile_id, held)`` of every profile, also of those without a demanded skill."""
    held = places.sets(profiles, "profile_id", "held")
    return profile_ids(profiles).join(held, "profile_id", "left").select(
        "profile_id", F.coalesce("held", places.none()).alias("held")
    )


def enough(matched: Column, required: Column, threshold: float) -> Column:
    """Whether holding ``matched`` of ``required`` skills qualifies."""
    return (required == 0) | (matched.cast("double") / F.greatest(required, F.lit(1)) >= F.lit(float(threshold)))


def posting_qualification(
    profiles: DataFrame, postings: DataFrame, tags: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """One row per (profile, posting): skills required and held, and whether
    the profile holds at least ``threshold`` of them (a posting with no
    skills qualifies)."""
    places = skill_places(tags)
    asked = posting_sets(postings, tags, places).select("job_id", "asked")
    return (
        all_pairs(asked, profile_sets(profiles, places), _buckets(postings))
        .select(
            "profile_id",
            "job_id",
            places.count(F.col("asked")).alias("required_skills"),
            places.shared(F.col("asked"), F.col("held")).alias("matched_skills"),
        )
        .withColumn("qualifies", enough(F.col("matched_skills"), F.col("required_skills"), threshold))
    )


def qualification_by_category(
    profiles: DataFrame, postings: DataFrame, tags: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Per profile and job category, how many postings the profile qualifies for."""
    places = skill_places(tags)
    asked = posting_sets(postings, tags, places).groupBy("job_category", "asked").agg(F.count(F.lit(1)).alias("n"))
    holders = profile_sets(profiles, places)
    fits = enough(places.shared(F.col("asked"), F.col("held")), places.count(F.col("asked")), threshold)
    counted = (
        all_pairs(asked, holders.select("held").distinct(), _buckets(postings))
        .groupBy("held", "job_category")
        .agg(F.sum("n").alias("total"), F.sum(F.when(fits, F.col("n")).otherwise(0)).alias("qualifies"))
    )
    return holders.join(counted, "held").select(
        "profile_id",
        "job_category",
        "total",
        "qualifies",
        pct_half_up(F.col("qualifies"), F.col("total")).alias("fit_pct"),
    )


def next_skill_to_learn(
    profiles: DataFrame, postings: DataFrame, tags: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Per profile and demanded skill it lacks, how many postings it would newly
    qualify for with that skill, best first.

    Only a posting that lies one skill short counts, once for each of its skills
    that the profile lacks.
    """
    places = skill_places(tags)
    asked = posting_sets(postings, tags, places).groupBy("asked").agg(F.count(F.lit(1)).alias("n"))
    holders = profile_sets(profiles, places)
    matched = places.shared(F.col("asked"), F.col("held"))
    required = places.count(F.col("asked"))
    gained = (
        all_pairs(asked, holders.select("held").distinct(), _buckets(postings))
        .where(~enough(matched, required, threshold) & enough(matched + 1, required, threshold))
        .select("held", "n", F.explode(places.places(F.col("asked"), without=F.col("held"))).alias("place"))
        .groupBy("held", "place")
        .agg(F.sum("n").alias("new_postings"))
    )
    every = places.skills.agg(F.collect_list("place")).scalar()
    lacking = (
        holders.withColumn("every", every)
        .select("profile_id", "held", F.explode(F.array_except("every", places.places(F.col("held")))).alias("place"))
        .join(F.broadcast(places.skills), "place")
        .join(gained, ["held", "place"], "left")
        .withColumn("new_postings", F.coalesce("new_postings", F.lit(0).cast("long")))
    )
    order = Window.partitionBy("profile_id").orderBy(F.desc("new_postings"), F.desc("job_count"), "skill_name")
    return lacking.select(
        "profile_id", "skill_name", F.row_number().over(order).cast("int").alias("rank"), "new_postings", "job_count"
    )


def skill_fit(stats: DataFrame, profiles: DataFrame, profile_id: int) -> DataFrame:
    mine = held_skills(profiles).where(F.col("profile_id") == profile_id).select("skill_name", F.lit(True).alias("has"))
    has = F.coalesce(F.col("has"), F.lit(False))
    return stats.join(F.broadcast(mine), "skill_name", "left").select(
        "skill_id",
        "skill_name",
        "skill_category",
        "job_count",
        "pct_of_jobs",
        "avg_salary_for_skill",
        F.when(has, F.lit("Yes")).otherwise(F.lit("No")).alias("you_have"),
        F.when(has, F.lit(HAVE)).otherwise(F.lit(GAP)).alias("status"),
    )


def _per_profile(overall: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every (profile, demanded skill) with ``held``; profiles x dictionary-sized."""
    known = overall.select("skill_name", F.lit(True).alias("known"))
    held = (
        profiles.join(F.broadcast(known), "skill_name", "left")
        .groupBy("profile_id")
        .agg(F.collect_set(F.when(F.col("known"), F.col("skill_name"))).alias("names"))
    )
    skills = overall.agg(F.collect_list(F.struct(*overall.columns))).scalar()
    pairs = held.withColumn("skills", skills).select("profile_id", "names", F.explode("skills").alias("s"))
    return pairs.select("profile_id", "s.*", F.array_contains("names", F.col("s.skill_name")).alias("held"))


def _rank_per_profile(df: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("profile_id").orderBy(*demand_order())
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def owned_skills(overall: DataFrame, profiles: DataFrame, k: int = 15) -> DataFrame:
    rows = _per_profile(overall, profiles).where("held")
    return _rank_per_profile(rows, k).select("profile_id", "rank", "skill_name", "job_count", "pct")


def skill_gaps(overall: DataFrame, profiles: DataFrame, k: int = 15) -> DataFrame:
    rows = _per_profile(overall, profiles).where(~F.col("held"))
    return _rank_per_profile(rows, k).select("profile_id", "rank", "skill_name", "job_count", "pct")


def top_skill_coverage(overall: DataFrame, profiles: DataFrame, k: int = 25) -> DataFrame:
    top = overall.orderBy(*demand_order()).limit(k).withColumn(
        "rank", F.row_number().over(Window.orderBy(*demand_order())).cast("int")
    )
    return _per_profile(top, profiles).select(
        "profile_id",
        "rank",
        "skill_name",
        "job_count",
        "pct",
        F.when(F.col("held"), F.lit(HAVE)).otherwise(F.lit(GAP)).alias("status"),
    )


# Reference SQL (DuckDB) for the reports above, over the cleaned postings and
# tagged skills CTEs and the candidate_profiles table.
HELD_CTE = "held AS (SELECT DISTINCT profile_id, skill_name FROM candidate_profiles WHERE skill_name IS NOT NULL)"
PROFILE_IDS_CTE = "pids AS (SELECT DISTINCT profile_id FROM candidate_profiles)"
PER_PROFILE_CTE = """per_profile AS (
  SELECT i.profile_id, o.skill_name, o.job_count, o.pct, h.skill_name IS NOT NULL AS held
  FROM pids i CROSS JOIN overall o
  LEFT JOIN held h ON h.profile_id = i.profile_id AND h.skill_name = o.skill_name
)"""

PROFILE_FIT_SCORE_SQL = star_sql(
    f"""SELECT i.profile_id, (SELECT count(*) FROM dim) AS demanded_skills,
       count(d.skill_name) AS held_skills,
       {pct_sql("count(d.skill_name)", "(SELECT count(*) FROM dim)")} AS fit_score
FROM pids i LEFT JOIN held h ON h.profile_id = i.profile_id LEFT JOIN dim d ON d.skill_name = h.skill_name
GROUP BY i.profile_id""",
    HELD_CTE,
    PROFILE_IDS_CTE,
)

PROFILE_OVERLAP_SQL = star_sql(
    "SELECT profile_id, skill_name FROM held WHERE skill_name IN (SELECT skill_name FROM dim)", HELD_CTE
)

QUALIFICATION_CTES = (
    HELD_CTE,
    PROFILE_IDS_CTE,
    """required AS (
  SELECT p.job_id, p.job_category, count(t.skill_id) AS n FROM postings p LEFT JOIN tags t ON t.job_id = p.job_id
  GROUP BY p.job_id, p.job_category
)""",
    """matched AS (
  SELECT h.profile_id, t.job_id, count(*) AS n FROM tags t JOIN held h ON h.skill_name = t.skill_name
  GROUP BY h.profile_id, t.job_id
)""",
    f"""qualified AS (
  SELECT i.profile_id, r.job_id, r.job_category, r.n AS required_skills, coalesce(m.n, 0) AS matched_skills,
         r.n = 0 OR coalesce(m.n, 0) / r.n >= {DEFAULT_THRESHOLD} AS qualifies
  FROM pids i CROSS JOIN required r LEFT JOIN matched m ON m.profile_id = i.profile_id AND m.job_id = r.job_id
)""",
)

POSTING_QUALIFICATION_SQL = star_sql(
    "SELECT profile_id, job_id, required_skills, matched_skills, qualifies FROM qualified", *QUALIFICATION_CTES
)

QUALIFICATION_BY_CATEGORY_SQL = star_sql(
    f"""SELECT profile_id, job_category, count(*) AS total, count_if(qualifies) AS qualifies,
       {pct_half_up_sql("count_if(qualifies)", "count(*)")} AS fit_pct
FROM qualified GROUP BY profile_id, job_category""",
    *QUALIFICATION_CTES,
)

POSTING_QUALIFICATION_LARGE_SQL = POSTING_QUALIFICATION_SQL.replace("candidate_profiles", "candidate_pool")

NEXT_SKILL_TO_LEARN_SQL = star_sql(
    f"""SELECT profile_id, skill_name,
       CAST(row_number() OVER (PARTITION BY profile_id ORDER BY new_postings DESC, job_count DESC, skill_name) AS INTEGER) AS rank,
       new_postings, job_count
FROM (
  SELECT i.profile_id, d.skill_name, count(*) AS job_count,
         count_if(NOT q.qualifies AND (q.matched_skills + 1) / q.required_skills >= {DEFAULT_THRESHOLD}) AS new_postings
  FROM pids i CROSS JOIN dim d
  JOIN tags t ON t.skill_name = d.skill_name
  JOIN qualified q ON q.profile_id = i.profile_id AND q.job_id = t.job_id
  WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.profile_id = i.profile_id AND h.skill_name = d.skill_name)
  GROUP BY i.profile_id, d.skill_name
)""",
    *QUALIFICATION_CTES,
)

SKILL_FIT_SQL = star_sql(
    f"""SELECT s.*, CASE WHEN h.skill_name IS NULL THEN 'No' ELSE 'Yes' END AS you_have,
       CASE WHEN h.skill_name IS NULL THEN '{GAP}' ELSE '{HAVE}' END AS status
FROM stats s LEFT JOIN (SELECT skill_name FROM held WHERE profile_id = 9001) h ON h.skill_name = s.skill_name""",
    f"stats AS ({SKILL_STATS_SELECT})",
    HELD_CTE,
)


def _ranked_per_profile_sql(where: str, k: int) -> str:
    return star_sql(
        f"""SELECT profile_id,
       CAST(row_number() OVER (PARTITION BY profile_id ORDER BY job_count DESC, skill_name) AS INTEGER) AS rank,
       skill_name, job_count, pct
FROM per_profile WHERE {where} QUALIFY rank <= {k}""",
        OVERALL_CTE,
        HELD_CTE,
        PROFILE_IDS_CTE,
        PER_PROFILE_CTE,
    )


OWNED_SKILLS_SQL = _ranked_per_profile_sql("held", 15)
SKILL_GAPS_SQL = _ranked_per_profile_sql("NOT held", 15)

TOP_SKILL_COVERAGE_SQL = star_sql(
    f"""SELECT i.profile_id, t.rank, t.skill_name, t.job_count, t.pct,
       CASE WHEN h.skill_name IS NULL THEN '{GAP}' ELSE '{HAVE}' END AS status
FROM pids i CROSS JOIN top25 t LEFT JOIN held h ON h.profile_id = i.profile_id AND h.skill_name = t.skill_name""",
    OVERALL_CTE,
    HELD_CTE,
    PROFILE_IDS_CTE,
    """top25 AS (
  SELECT CAST(row_number() OVER (ORDER BY job_count DESC, skill_name) AS INTEGER) AS rank, *
  FROM overall QUALIFY rank <= 25
)""",
)
