"""Ingest jobs: feed, side table and survey to a raw postings table.

Outputs are written below the session's shared checkpoint folder, keyed by the
input folder, each run into a new version folder that is published (marked
complete) after writing; the newest published version replaces earlier ones
for readers, and nothing is deleted. Results are read back, so each job's
result is a table on shared storage rather than a lineage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions import rules as R
from hirelens.functions.numbers import pct_half_up
from hirelens.functions.sampling import sample_exact
from hirelens.session import path_fingerprint, work_path
from hirelens.sources import feed as feed_ops
from hirelens.sources import storage, tables

log = logging.getLogger("hirelens.ingest")


def output_path(spark: SparkSession, data_dir: str, job: str) -> str:
    return work_path(spark, "out", path_fingerprint(data_dir), job)


def numbered_sources(spark: SparkSession, data_dir: str, with_survey: bool = True) -> DataFrame:
    """All ingested rows with their ordering keys (``_part``, ``_seq``, ``_sub``)."""
    rules = R.load_rules(tables.match_rules(spark, data_dir))
    feed_part = feed_ops.feed_rows(
        tables.feed_postings(spark, data_dir), tables.salary_records(spark, data_dir), rules
    )
    survey_part = feed_ops.adapt_survey(tables.survey_responses(spark, data_dir)) if with_survey else None
    return feed_ops.union_sources(feed_part, survey_part, keep_keys=True)


def write_raw_postings(df: DataFrame, base: str) -> DataFrame:
    """Write raw postings as a new published version below ``base`` (which
    replaces earlier output for readers) and read them back."""
    with storage.output(df.sparkSession, base) as path:
        df.select(*feed_ops.RAW_COLUMNS).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def coverage(raw: DataFrame) -> DataFrame:
    """Rows per source with the counts and whole-number shares that have pay
    and a description."""
    return raw.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("salary_min").alias("with_salary"),
        F.count("description").alias("with_description"),
    ).select(
        "source",
        "rows",
        "with_salary",
        "with_description",
        pct_half_up(F.col("with_salary"), F.col("rows"), 0).alias("pct_with_salary"),
        pct_half_up(F.col("with_description"), F.col("rows"), 0).alias("pct_with_description"),
    )


def _log_coverage(raw: DataFrame) -> None:
    for r in coverage(raw).orderBy("source").collect():
        log.info(
            "source %s: %d rows, %s%% with pay, %s%% with description",
            r["source"],
            r["rows"],
            r["pct_with_salary"],
            r["pct_with_description"],
        )


def ingest_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed and survey as raw postings, written as a table."""
    out = write_raw_postings(numbered_sources(spark, data_dir), output_path(spark, data_dir, "ingest_sources"))
    _log_coverage(out)
    return out


def ingest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage per source over the ingested raw postings."""
    return coverage(ingest_sources(spark, data_dir))


def ingest_feed_limited(spark: SparkSession, data_dir: str, n: int = 2000, seed: int = 42) -> DataFrame:
    """A seeded sample of n feed rows, drawn over the whole filtered and
    salary-joined feed, before deduplication."""
    feed_only = numbered_sources(spark, data_dir, with_survey=False)
    sample = sample_exact(feed_only, n, seed, ["_seq", "_sub"])
    return write_raw_postings(sample, output_path(spark, data_dir, "ingest_feed_limited"))


# Reference SQL (DuckDB) for the ingest jobs.
def _nan_null(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


_FACTOR = (
    "CAST(CASE "
    + " ".join(
        f"WHEN contains(upper(coalesce(pay_period, '')), '{k}') THEN {v}" for k, v in feed_ops.PERIOD_FACTORS
    )
    + " ELSE 1 END AS DOUBLE)"
)


def _shown_sql(col: str) -> str:
    return f"coalesce(CAST({col} AS VARCHAR), 'nan')"


INGEST_CTES = f"""
kept AS (
  SELECT * FROM feed_postings f
  WHERE EXISTS (SELECT 1 FROM match_rules r WHERE r.rule_kind = 'role' AND contains(lower(f.title), r.keyword))
),
base AS (
  SELECT job_id, src_seq AS side_seq, {_nan_null("min_salary")} AS side_min, {_nan_null("max_salary")} AS side_max,
         pay_period AS side_period
  FROM salary_records WHERE compensation_type = '{feed_ops.BASE_SALARY}'
),
joined AS (
  SELECT k.src_seq AS feed_seq, b.side_seq, k.job_id, k.title, k.company_name, k.location, k.description,
         coalesce({_nan_null("k.min_salary")}, b.side_min) AS min_salary,
         coalesce({_nan_null("k.max_salary")}, b.side_max) AS max_salary,
         coalesce(k.pay_period, b.side_period) AS pay_period, k.listed_time
  FROM kept k LEFT JOIN base b ON b.job_id = k.job_id
),
annual AS (
  SELECT *, min_salary * {_FACTOR} AS lo, max_salary * {_FACTOR} AS hi FROM joined
),
feed_part AS (
  SELECT 0 AS part, feed_seq AS seq, side_seq AS sub, title AS job_title, company_name AS company, location,
         CASE WHEN lo IS NOT NULL AND hi IS NOT NULL
              THEN '$' || format('{{:,.0f}}', lo) || ' - $' || format('{{:,.0f}}', hi) || '/year' END AS salary_text,
         lo AS salary_min, hi AS salary_max, CAST(NULL AS VARCHAR) AS seniority,
         substring(description, 1, {feed_ops.DESCRIPTION_CHARS}) AS description,
         CAST(epoch_ms(listed_time) AS DATE) AS date_posted,
         '{feed_ops.FEED_URL_PREFIX}' || job_id AS url, '{feed_ops.FEED_SOURCE}' AS source
  FROM annual
),
survey_part AS (
  SELECT 1 AS part, src_seq AS seq, CAST(NULL AS BIGINT) AS sub, job_title, CAST(NULL AS VARCHAR) AS company,
         company_location AS location, '$' || format('{{:,}}', salary_in_usd) || '/year (USD)' AS salary_text,
         CAST(salary_in_usd AS DOUBLE) * {feed_ops.SURVEY_LOW} AS salary_min,
         CAST(salary_in_usd AS DOUBLE) * {feed_ops.SURVEY_HIGH} AS salary_max,
         experience_level AS seniority,
         {_shown_sql("job_title")} || ' position. Category: ' || {_shown_sql("job_category")} || '. '
           || {_shown_sql("employment_type")} || ' role, ' || {_shown_sql("work_setting")}
           || ' setting. Company size: ' || {_shown_sql("company_size")} || '.' AS description,
         make_date(work_year, {feed_ops.SURVEY_MONTH}, {feed_ops.SURVEY_DAY}) AS date_posted,
         CAST(NULL AS VARCHAR) AS url, '{feed_ops.SURVEY_SOURCE}' AS source
  FROM survey_responses
),
ingested AS (
  SELECT CAST(row_number() OVER (ORDER BY part, seq, sub NULLS FIRST) AS BIGINT) AS src_seq, *
  FROM (SELECT * FROM feed_part UNION ALL SELECT * FROM survey_part)
)"""

_RAW_SELECT = ", ".join(feed_ops.RAW_COLUMNS)

INGEST_SOURCES_SQL = f"WITH {INGEST_CTES}\nSELECT {_RAW_SELECT} FROM ingested"

INGEST_COVERAGE_SQL = f"""WITH {INGEST_CTES}
SELECT source, count(*) AS rows, count(salary_min) AS with_salary, count(description) AS with_description,
       CAST((count(salary_min) * 200 + count(*)) // (2 * count(*)) AS DOUBLE) AS pct_with_salary,
       CAST((count(description) * 200 + count(*)) // (2 * count(*)) AS DOUBLE) AS pct_with_description
FROM ingested GROUP BY source"""

INGEST_FEED_LIMITED_SQL = f"""WITH {INGEST_CTES}
SELECT {_RAW_SELECT} FROM ingested WHERE part = 0
ORDER BY md5('42:' || CAST(seq AS VARCHAR) || ':' || coalesce(CAST(sub AS VARCHAR), '')), seq, sub NULLS FIRST
LIMIT 2000"""


def extract_job_cards(spark: SparkSession, data_dir: str, source: str = "cards") -> DataFrame:
    """Cards of the stored result pages as raw-posting rows, written as a table."""
    from hirelens.sources.pages import extract_job_cards as cards_of

    cards = cards_of(tables.result_pages(spark, data_dir), source)
    with storage.output(spark, output_path(spark, data_dir, "job_cards")) as path:
        cards.write.parquet(path)
    return spark.read.parquet(path)

STREAM_FEED_INGEST_SQL = f"WITH {INGEST_CTES}\nSELECT {_RAW_SELECT} FROM ingested WHERE part = 0"
