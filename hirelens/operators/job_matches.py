"""The postings that fit each candidate best.

Postings are ranked by the share of their skills that a candidate holds, then by how
many those are, then by age (lowest id). Most candidates hold all the skills of
some postings, so the search begins with these and only goes on to smaller shares
for candidates with places left to fill.

A posting of r skills of which m or more must be held shares one of its r - m + 1
rarest skills with every candidate it fits. It is therefore looked up by these
alone: at a share of 1 by its single rarest skill. Popular skills, which many
candidates hold, lead to few postings. Equal sets of skills are compared once, and
of postings with equal skills only the ``k`` oldest can be among anyone's best.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.operators.clean import star_sql
from hirelens.operators.fit import DEFAULT_THRESHOLD, QUALIFICATION_CTES, enough, posting_sets, profile_sets
from hirelens.operators.skill_sets import skill_places
from hirelens.sources.storage import stored

SHARES = (1.0, 0.7)  # tried before the threshold
SPREAD = 16  # tasks that the postings looked up by one skill are dealt to


def best_postings(
    profiles: DataFrame, postings: DataFrame, tags: DataFrame, k: int = 10, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Up to ``k`` postings per profile, ranked from 1, of which it holds a skill and
    at least ``threshold`` of all. Profiles without such a posting have no row."""
    places = skill_places(tags)
    by_age = Window.partitionBy("asked").orderBy("job_id")
    asked = (
        posting_sets(postings, tags, places)
        .withColumn("required", places.count(F.col("asked")))
        .where("required > 0")
        .withColumn("age", F.row_number().over(by_age))
        .where(F.col("age") <= k)
        .groupBy("asked", "required")
        .agg(F.array_sort(F.collect_list("job_id")).alias("jobs"))
        .withColumn("salt", F.pmod(F.xxhash64("asked"), F.lit(SPREAD)).cast("int"))
    )
    asked = stored(asked, "posting_sets")
    holders = stored(profile_sets(profiles, places), "profile_sets")
    open_sets = holders.select("held").distinct()

    best = None
    for share in [*(s for s in SHARES if s > threshold), threshold]:
        found = stored(_best_of_share(asked, open_sets, places, k, share), "best_postings")
        full = found.where(F.col("rank") == k).select("held")
        last = share == threshold
        done = found if last else found.join(full, "held", "left_semi")
        best = done if best is None else best.unionByName(done)
        open_sets = open_sets.join(full, "held", "left_anti")
    return (
        holders.join(best, "held")
        .join(postings.select("job_id", "job_title", "company"), "job_id")
        .select(
            "profile_id",
            "rank",
            "job_id",
            "job_title",
            "company",
            F.col("required").alias("required_skills"),
            F.col("matched").alias("matched_skills"),
        )
    )


def _best_of_share(asked: DataFrame, open_sets: DataFrame, places, k: int, share: float) -> DataFrame:
    """The best postings of each held set among those of which it has ``share`` or more."""
    required = F.col("required")
    # A hair less than the product, so that rounding never asks for one skill too many.
    least = F.greatest(F.lit(1), F.ceil(required * share - 1e-9)).cast("int")
    by_skill = asked.withColumn("place", F.explode(F.slice(places.places(F.col("asked")), F.lit(1), required.cast("int") - least + 1)))
    seekers = open_sets.select(
        "held", F.explode(places.places(F.col("held"))).alias("place")
    ).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    met = (
        by_skill.join(seekers, ["place", "salt"])
        .where(places.rarest_shared(F.col("asked"), F.col("held")) == F.col("place"))  # each pair of sets once
        .withColumn("matched", places.shared(F.col("asked"), F.col("held")))
        .where(enough(F.col("matched"), required, share))
    )
    order = [F.desc(F.col("matched") / required), F.desc("matched")]
    sets = Window.partitionBy("held").orderBy(*order, F.col("jobs")[0])
    jobs = Window.partitionBy("held").orderBy(*order, "job_id")
    return (
        met.withColumn("rank", F.row_number().over(sets))
        .where(F.col("rank") <= k)
        .select("held", "required", "matched", F.explode("jobs").alias("job_id"))
        .withColumn("rank", F.row_number().over(jobs).cast("int"))
        .where(F.col("rank") <= k)
    )


CANDIDATE_JOB_MATCHES_SQL = star_sql(
    """SELECT q.profile_id,
       CAST(row_number() OVER (
         PARTITION BY q.profile_id ORDER BY matched_skills / required_skills DESC, matched_skills DESC, q.job_id
       ) AS INTEGER) AS rank,
       q.job_id, p.job_title, p.company, q.required_skills, q.matched_skills
FROM qualified q JOIN postings p ON p.job_id = q.job_id
WHERE q.qualifies AND q.matched_skills > 0 QUALIFY rank <= 10""",
    *QUALIFICATION_CTES,
).replace("candidate_profiles", "candidate_pool")
