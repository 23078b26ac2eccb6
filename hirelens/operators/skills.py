"""Skill tagging: postings x dictionary -> skill dimension and bridge.

Matching is map-only: the dictionary (bounded configuration) is compiled into
one array expression per row and exploded into ``(job_id, term_pos)`` pairs.
The skill dimension numbers matched terms by the lowest posting that mentions
them, then by dictionary position; it has at most one row per dictionary term,
so it is broadcast back onto the pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.functions.matching import matched_positions, posting_text
from hirelens.sources.dictionary import Term


def terms_frame(spark: SparkSession, terms: Sequence[Term]) -> DataFrame:
    """The compiled term list as a small DataFrame."""
    return spark.createDataFrame(
        [(t.position, t.name, t.category) for t in terms],
        "term_pos int, skill_name string, skill_category string",
    )


def match_skills(
    postings: DataFrame, terms: Sequence[Term], id_col: str = "job_id"
) -> DataFrame:
    """``(job_id, term_pos)`` for every term a posting's title and description
    mention; each term at most once per posting."""
    text = posting_text(F.col("job_title"), F.col("description"))
    positions = matched_positions(text, [(t.position, t.name) for t in terms])
    return spread(postings).select(F.col(id_col), F.explode(positions).alias("term_pos"))


def spread(df: DataFrame) -> DataFrame:
    """Matching costs CPU per row, not per byte: when the input has fewer
    partitions than the cluster has cores (small inputs pack into one file
    split), spread its rows over all cores. Large inputs keep their splits and
    are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def match_terms(
    docs: DataFrame, terms: Sequence[str], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, term)`` for each term a lower-cased document text matches."""
    indexed = list(enumerate(terms))
    positions = matched_positions(F.lower(F.col(text_col)), indexed)
    names = F.array(*[F.lit(t) for t in terms]) if terms else F.array().cast("array<string>")
    return spread(docs).select(
        F.col(id_col), F.explode(F.transform(positions, lambda p: F.get(names, p))).alias("term")
    )


def build_skill_dimension(pairs: DataFrame, terms_df: DataFrame) -> DataFrame:
    """``(skill_id, skill_name, skill_category, term_pos)`` for matched terms,
    ``skill_id`` from 1 by first posting, then dictionary position."""
    first_seen = pairs.groupBy("term_pos").agg(F.min("job_id").alias("first_job"))
    order = Window.orderBy("first_job", "term_pos")
    return (
        first_seen.join(F.broadcast(terms_df), "term_pos")
        .withColumn("skill_id", F.row_number().over(order).cast("int"))
        .select("skill_id", "skill_name", "skill_category", "term_pos")
    )


def build_job_skills(pairs: DataFrame, dim: DataFrame) -> DataFrame:
    """Resolve pairs to ``(job_id, skill_id)``. Pairs are distinct by
    construction (one array slot per term), so no shuffle is needed."""
    return pairs.join(F.broadcast(dim.select("term_pos", "skill_id")), "term_pos").select(
        "job_id", "skill_id"
    )


def tag_rows(bridge: DataFrame, dim: DataFrame) -> DataFrame:
    """One row per matched (posting, skill) with the skill's name and category."""
    return bridge.join(
        F.broadcast(dim.select("skill_id", "skill_name", "skill_category")), "skill_id"
    ).select("job_id", "skill_id", "skill_name", "skill_category")


# Word characters for the reference SQL's boundary tests (RE2 syntax).
_SQL_WORD = r"[\p{L}\p{Nd}_]"
_SQL_NON_WORD = r"[^\p{L}\p{Nd}_]"


def sql_boundary_pattern(term: str) -> str:
    """DuckDB expression: RE2 pattern finding ``term`` on word boundaries.
    RE2 has no look-around, so boundaries consume the neighbouring character
    (or the start or end of the text)."""
    return (
        f"CASE WHEN regexp_full_match(left({term}, 1), '{_SQL_WORD}') THEN '(^|{_SQL_NON_WORD})' ELSE '{_SQL_WORD}' END"
        f" || regexp_replace({term}, '([.^$|?*+()\\[\\]{{}}\\\\])', '\\\\\\1', 'g')"
        f" || CASE WHEN regexp_full_match(right({term}, 1), '{_SQL_WORD}') THEN '($|{_SQL_NON_WORD})' ELSE '{_SQL_WORD}' END"
    )


def sql_match(text: str, term: str) -> str:
    """DuckDB predicate: lower-cased ``text`` matches dictionary ``term``."""
    pattern = sql_boundary_pattern(term)
    return (
        f"CASE WHEN length({term}) <= 3 THEN regexp_matches({text}, {pattern}) "
        f"ELSE contains({text}, {term}) END"
    )


# Reference SQL (DuckDB) for the flattened dictionary: CTEs ending in ``terms``.
DICTIONARY_TERMS_CTES = """
dict_listed AS (
  SELECT cat_pos, category, unnest(terms) AS term, generate_subscripts(terms, 1) AS i
  FROM skill_dictionary
),
dict_numbered AS (
  SELECT term, category, row_number() OVER (ORDER BY cat_pos, i) AS term_pos
  FROM dict_listed WHERE term IS NOT NULL
),
terms AS (
  SELECT term AS skill_name, CAST(min(term_pos) AS INTEGER) AS term_pos,
         arg_min(category, term_pos) AS skill_category
  FROM dict_numbered GROUP BY term
)"""

# Reference SQL (DuckDB) for the posting-skill pairs, the skill dimension and
# the tagged rows; follows the cleaned postings CTEs.
TAG_SKILLS_CTES = DICTIONARY_TERMS_CTES + f""",
posting_text AS (
  SELECT job_id, lower(coalesce(job_title, '') || ' ' || coalesce(description, '')) AS t FROM postings
),
term_patterns AS (
  SELECT term_pos, skill_name, {sql_boundary_pattern("skill_name")} AS pattern FROM terms WHERE length(skill_name) <= 3
),
pairs AS (
  SELECT p.job_id, tm.term_pos FROM posting_text p JOIN terms tm
    ON length(tm.skill_name) > 3 AND contains(p.t, tm.skill_name)
  UNION ALL
  SELECT p.job_id, tp.term_pos FROM posting_text p JOIN term_patterns tp
    ON contains(p.t, tp.skill_name) AND regexp_matches(p.t, tp.pattern)
),
dim AS (
  SELECT CAST(row_number() OVER (ORDER BY f.first_job, f.term_pos) AS INTEGER) AS skill_id,
         tm.skill_name, tm.skill_category, f.term_pos
  FROM (SELECT term_pos, min(job_id) AS first_job FROM pairs GROUP BY term_pos) f
  JOIN terms tm ON tm.term_pos = f.term_pos
),
tags AS (
  SELECT p.job_id, d.skill_id, d.skill_name, d.skill_category
  FROM pairs p JOIN dim d ON d.term_pos = p.term_pos
)"""


def _star_sql(select: str) -> str:
    from hirelens.operators.clean import star_sql

    return star_sql(select)


TAG_SKILLS_SQL = _star_sql("SELECT * FROM tags")

SKILL_DICTIONARY_TERMS_SQL = (
    "WITH " + DICTIONARY_TERMS_CTES + "\nSELECT term_pos, skill_name, skill_category FROM terms"
)
