"""Cleaning: raw postings to one row per distinct posting.

Order of steps (each a ``DataFrame -> DataFrame`` function):

1. missing-value tokens become NULL in every text field;
2. Unicode white space is stripped from title, company, location and
   description, and a remaining ``nan`` becomes NULL;
3. the lowest-``src_seq`` row per stripped (title, company, location) survives
   (case-sensitive, NULLs equal) and survivors are numbered 1..N in
   ``src_seq`` order;
4. category, city, work model and seniority are derived from ordered rules;
   the average of the present pay bounds is added;
5. empty text becomes NULL, dates are parsed strictly, columns are conformed.

Dedup and numbering run on a narrow projection (keys and ``src_seq``): the
key aggregate is partial on the map side, so a key repeated millions of times
costs one row per task before the shuffle; the wide rows move once, in the
join that attaches ``job_id`` (on the unique ``src_seq``, so it cannot skew).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens import schemas
from hirelens.functions import rules as R
from hirelens.functions.ids import BUCKETS, number_rows
from hirelens.functions.numbers import pct_half_up, pct_half_up_sql
from hirelens.functions.text import NULL_TOKENS, WHITE_SPACE, empty_to_null, null_if_token, strip_space

STRIPPED = ("job_title", "company", "location", "description")
DEDUP_KEYS = ("job_title", "company", "location")

DEFAULT_CATEGORY = "Other"
UNKNOWN_CITY = "Unknown"
OTHER_CITY = "Other"
DEFAULT_SENIORITY = "Not Specified"
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def normalize_missing(df: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Text fields that equal a missing-value token become NULL."""
    strings = set(_string_columns(df))
    return df.select(
        *[null_if_token(F.col(c), tokens).alias(c) if c in strings else F.col(c) for c in df.columns]
    )


def clean_text(df: DataFrame, cols: Sequence[str] = STRIPPED) -> DataFrame:
    """Strip Unicode white space from ``cols``; a stripped ``nan`` is NULL.
    Blank text stays ``''`` here (it is a distinct dedup key)."""
    return df.select(
        *[
            F.nullif(strip_space(F.col(c)), F.lit("nan")).alias(c) if c in cols else F.col(c)
            for c in df.columns
        ]
    )


def deduplicate_and_number(
    df: DataFrame,
    keys: Sequence[str] = DEDUP_KEYS,
    order_col: str = "src_seq",
    id_col: str = "job_id",
    buckets: int = BUCKETS,
) -> DataFrame:
    """Dedup and numbering in one pass over narrow columns, then one join of
    the wide rows to the surviving ``(src_seq, job_id)`` pairs."""
    survivors = (
        df.select(order_col, *keys)
        .groupBy(*keys)
        .agg(F.min(order_col).alias(order_col))
        .select(order_col)
    )
    ids = number_rows(survivors, order_col, id_col, buckets)
    return df.join(ids, order_col)


def classify_titles(df: DataFrame, rules: list[R.Rule], default: str = DEFAULT_CATEGORY) -> DataFrame:
    return df.withColumn("job_category", R.first_match(F.lower(F.col("job_title")), rules, default))


def extract_city(df: DataFrame, rules: list[R.Rule]) -> DataFrame:
    loc = F.col("location")
    city = F.when(loc.isNull(), F.lit(UNKNOWN_CITY)).otherwise(
        R.first_match(F.lower(loc), rules, OTHER_CITY)
    )
    return df.withColumn("city", city)


def work_model_of(location: Column) -> Column:
    low = F.lower(F.coalesce(location, F.lit("")))
    return (
        F.when(low.contains("remote"), F.lit("Remote"))
        .when(low.contains("hybrid"), F.lit("Hybrid"))
        .otherwise(F.lit("On-site"))
    )


def extract_work_model(df: DataFrame) -> DataFrame:
    return df.withColumn("work_model", work_model_of(F.col("location")))


def infer_seniority(df: DataFrame, rules: list[R.Rule], default: str = DEFAULT_SENIORITY) -> DataFrame:
    given = F.col("seniority")
    inferred = R.first_match(F.lower(F.col("job_title")), rules, default)
    return df.withColumn(
        "seniority", F.when(given.isNull() | (given == ""), inferred).otherwise(given)
    )


def normalize_salaries(df: DataFrame) -> DataFrame:
    """Bounds as doubles; ``salary_avg`` is the mean of the bounds present."""
    lo = F.col("salary_min").cast("double")
    hi = F.col("salary_max").cast("double")
    return (
        df.withColumn("salary_min", lo)
        .withColumn("salary_max", hi)
        .withColumn("salary_avg", F.coalesce((lo + hi) / 2.0, lo, hi))
    )


def parse_posting_date(col: Column) -> Column:
    """A date only for text shaped yyyy-mm-dd that names a real day."""
    return F.when(col.rlike(DATE_SHAPE), F.try_to_date(col, "yyyy-MM-dd"))


def conform_postings(df: DataFrame) -> DataFrame:
    """Empty text becomes NULL; the 16 posting columns in order and type."""
    out = []
    for field in schemas.CLEAN_POSTINGS.fields:
        c = F.col(field.name)
        if field.name == "date_posted":
            c = parse_posting_date(c) if isinstance(df.schema["date_posted"].dataType, T.StringType) else c
        elif isinstance(field.dataType, T.StringType):
            c = empty_to_null(c)
        out.append(c.cast(field.dataType).alias(field.name))
    return df.select(*out)


def prepare_raw(raw: DataFrame) -> DataFrame:
    """Missing-value tokens to NULL, then white space stripped (steps 1-2)."""
    return clean_text(normalize_missing(raw))


def finish_postings(numbered: DataFrame, rules: dict[str, list[R.Rule]]) -> DataFrame:
    """Derived labels and pay, then conformed columns (steps 4-5)."""
    enriched = (
        numbered.transform(classify_titles, rules.get("category", []))
        .transform(extract_city, rules.get("city", []))
        .transform(extract_work_model)
        .transform(infer_seniority, rules.get("seniority", []))
        .transform(normalize_salaries)
    )
    return conform_postings(enriched)


def clean_postings(
    raw: DataFrame,
    rules: dict[str, list[R.Rule]],
    keys: Sequence[str] = DEDUP_KEYS,
    buckets: int = BUCKETS,
) -> DataFrame:
    """The whole cleaning pipeline as one lazy plan."""
    numbered = deduplicate_and_number(prepare_raw(raw), keys, buckets=buckets)
    return finish_postings(numbered, rules)


def cleaning_report(raw: DataFrame, postings: DataFrame, cities: int = 10) -> DataFrame:
    """The figures of one cleaning run as ``(section, rank, label, value, pct)``:
    duplicates removed, pay coverage, and how postings spread over categories,
    seniority levels and the most frequent ``cities``."""
    sections = {"job_category": "category", "city": "city", "seniority": "seniority"}
    label = F.coalesce(*sections)
    section = F.coalesce(*[F.when(F.col(c).isNotNull(), F.lit(name)) for c, name in sections.items()])
    spread = (
        postings.groupingSets([[c] for c in sections], *sections)
        .agg(F.count(F.lit(1)).alias("value"))
        .select(section.alias("section"), label.alias("label"), "value")
        .where("section IS NOT NULL")
        .withColumn("rank", F.row_number().over(Window.partitionBy("section").orderBy(F.desc("value"), "label")))
        .where((F.col("section") != "city") | (F.col("rank") <= cities))
        .select("section", "rank", "label", "value", F.lit(None).cast("double").alias("pct"))
    )
    counts = postings.agg(F.count(F.lit(1)).alias("kept"), F.count("salary_avg").alias("paid"))
    loaded = raw.agg(F.count(F.lit(1))).scalar()

    def row(section: str, rank: int, label: str, value: Column, pct: Column | None = None) -> Column:
        return F.struct(
            F.lit(section).alias("section"),
            F.lit(rank).alias("rank"),
            F.lit(label).alias("label"),
            value.cast("long").alias("value"),
            (F.lit(None) if pct is None else pct).cast("double").alias("pct"),
        )

    kept, paid = F.col("kept"), F.col("paid")
    totals = counts.withColumn("loaded", loaded).select(
        F.inline(
            F.array(
                row("rows", 1, "loaded", F.col("loaded")),
                row("rows", 2, "duplicates_removed", F.col("loaded") - kept),
                row("rows", 3, "remaining", kept),
                row("salary", 1, "with_salary", paid, pct_half_up(paid, kept, 0)),
            )
        )
    )
    return totals.unionByName(spread)


def _sql_string_list(values: Sequence[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _sql_chars(chars: str) -> str:
    return " || ".join(f"chr({ord(c)})" for c in chars)


def _sql_null_token(col: str) -> str:
    return f"CASE WHEN {col} IN ({_sql_string_list(NULL_TOKENS)}) THEN NULL ELSE {col} END AS {col}"


def _sql_strip(col: str) -> str:
    return f"nullif(trim({col}, {_sql_chars(WHITE_SPACE)}), 'nan') AS {col}"


_RAW_TEXT = ("job_title", "company", "location", "salary_text", "seniority", "description", "date_posted", "url", "source")

def clean_postings_ctes(source: str = "raw_postings", date_is_text: bool = True) -> str:
    """Reference SQL (DuckDB, tables as views by name) for the cleaned
    postings of ``source``: common table expressions ending in ``postings``."""
    text_cols = _RAW_TEXT if date_is_text else tuple(c for c in _RAW_TEXT if c != "date_posted")
    date_pass = "" if date_is_text else ", date_posted"
    date_expr = (
        """CASE WHEN regexp_full_match(n.date_posted, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(n.date_posted, '%Y-%m-%d') AS DATE) END"""
        if date_is_text
        else "n.date_posted"
    )
    return f"""
raw_tokens AS (
  SELECT src_seq, {", ".join(_sql_null_token(c) for c in text_cols)}, salary_min, salary_max{date_pass}
  FROM {source}
),
raw_stripped AS (
  SELECT src_seq, {", ".join(_sql_strip(c) for c in STRIPPED)},
         salary_text, seniority, date_posted, url, source, salary_min, salary_max
  FROM raw_tokens
),
survivors AS (
  SELECT min(src_seq) AS src_seq FROM raw_stripped GROUP BY job_title, company, location
),
numbered AS (
  SELECT r.*, row_number() OVER (ORDER BY r.src_seq) AS job_id
  FROM raw_stripped r JOIN survivors s ON r.src_seq = s.src_seq
),
rule_hits AS (
  SELECT n.job_id, m.rule_kind, arg_min(m.label, m.rule_pos * 100000000 + m.rule_id) AS label
  FROM numbered n JOIN match_rules m
    ON (m.rule_kind IN ('category', 'seniority') AND contains(lower(n.job_title), m.keyword))
    OR (m.rule_kind = 'city' AND contains(lower(n.location), m.keyword))
  GROUP BY n.job_id, m.rule_kind
),
postings AS (
  SELECT
    CAST(n.job_id AS BIGINT) AS job_id,
    nullif(n.job_title, '') AS job_title,
    coalesce(cat.label, 'Other') AS job_category,
    nullif(n.company, '') AS company,
    nullif(n.location, '') AS location,
    CASE WHEN n.location IS NULL THEN 'Unknown' ELSE coalesce(city.label, 'Other') END AS city,
    CASE WHEN contains(lower(coalesce(n.location, '')), 'remote') THEN 'Remote'
         WHEN contains(lower(coalesce(n.location, '')), 'hybrid') THEN 'Hybrid'
         ELSE 'On-site' END AS work_model,
    nullif(CASE WHEN n.seniority IS NULL OR n.seniority = '' THEN coalesce(sen.label, 'Not Specified')
                ELSE n.seniority END, '') AS seniority,
    CAST(n.salary_min AS DOUBLE) AS salary_min,
    CAST(n.salary_max AS DOUBLE) AS salary_max,
    CAST(coalesce((n.salary_min + n.salary_max) / 2, n.salary_min, n.salary_max) AS DOUBLE) AS salary_avg,
    nullif(n.salary_text, '') AS salary_text,
    nullif(n.description, '') AS description,
    {date_expr} AS date_posted,
    nullif(n.url, '') AS url,
    nullif(n.source, '') AS source
  FROM numbered n
  LEFT JOIN rule_hits cat ON cat.job_id = n.job_id AND cat.rule_kind = 'category'
  LEFT JOIN rule_hits city ON city.job_id = n.job_id AND city.rule_kind = 'city'
  LEFT JOIN rule_hits sen ON sen.job_id = n.job_id AND sen.rule_kind = 'seniority'
)"""


CLEAN_POSTINGS_CTES = clean_postings_ctes()

CLEAN_POSTINGS_SQL = "WITH " + CLEAN_POSTINGS_CTES + "\nSELECT * FROM postings"

CLEANING_REPORT_SQL = (
    "WITH "
    + CLEAN_POSTINGS_CTES
    + f""",
loaded AS (SELECT count(*) AS n FROM raw_postings),
kept AS (SELECT count(*) AS n, count(salary_avg) AS paid FROM postings),
labels AS (
  SELECT 'category' AS section, job_category AS label FROM postings
  UNION ALL SELECT 'city', city FROM postings
  UNION ALL SELECT 'seniority', seniority FROM postings
)
SELECT 'rows' AS section, 1 AS rank, 'loaded' AS label, n AS value, CAST(NULL AS DOUBLE) AS pct FROM loaded
UNION ALL SELECT 'rows', 2, 'duplicates_removed', loaded.n - kept.n, NULL FROM loaded, kept
UNION ALL SELECT 'rows', 3, 'remaining', n, NULL FROM kept
UNION ALL SELECT 'salary', 1, 'with_salary', paid, {pct_half_up_sql("paid", "n", 0)} FROM kept
UNION ALL SELECT section, rank, label, value, NULL FROM (
  SELECT section, CAST(row_number() OVER (PARTITION BY section ORDER BY count(*) DESC, label) AS INTEGER) AS rank,
         label, count(*) AS value
  FROM labels WHERE label IS NOT NULL GROUP BY section, label
) WHERE section <> 'city' OR rank <= 10"""
)


def star_sql(select: str, *ctes: str, before: str = "", source_ctes: str | None = None) -> str:
    """Reference SQL over the cleaned postings and tagged skills CTEs, plus
    further named ``ctes``; ``before`` CTEs come first (for another source)."""
    from hirelens.operators.skills import TAG_SKILLS_CTES

    extra = "".join(",\n" + c.strip() for c in ctes)
    lead = before.strip() + ",\n" if before else ""
    return "WITH " + lead + (source_ctes or CLEAN_POSTINGS_CTES) + "," + TAG_SKILLS_CTES + extra + "\n" + select
