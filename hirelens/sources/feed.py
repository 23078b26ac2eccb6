"""Ingest: a postings feed with its salary side table, and a salary survey,
mapped to raw postings of one shape.

The feed is filtered by role keywords first (pushed to the scan's output
before any shuffle), then joined to the base-salary rows of the side table on
``job_id``; every matching side row yields one row. Pay is annualized by the
period, dates come from epoch milliseconds in UTC, and the pay label is built
only when both bounds are present. Survey rows get a pay range around the USD
amount and a one-line description.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.functions import rules as R
from hirelens.functions.ids import number_rows
from hirelens.functions.pay import PERIOD_FACTORS, dollar_range_label, period_factor, survey_pay_label
from hirelens.functions.text import nan_to_null

# Values the published extracts carry for these sources.
FEED_SOURCE = "linkedin"
SURVEY_SOURCE = "kaggle_salary_survey"
FEED_URL_PREFIX = "https://linkedin.com/jobs/view/"
BASE_SALARY = "BASE_SALARY"
DESCRIPTION_CHARS = 2000
SURVEY_LOW, SURVEY_HIGH = 0.9, 1.1
SURVEY_MONTH, SURVEY_DAY = 6, 15
# Epoch milliseconds of 0001-01-01 and 9999-12-31T23:59:59.999 (UTC).
_MIN_MS, _MAX_MS = -62135596800000, 253402300799999

RAW_COLUMNS = [f.name for f in schemas.INGESTED_POSTINGS.fields]


def filter_roles(feed: DataFrame, role_rules: list[R.Rule]) -> DataFrame:
    """Keep feed rows whose lower-cased title contains a role keyword."""
    return feed.where(R.any_keyword(F.lower(F.col("title")), role_rules))


def backfill_salaries(feed: DataFrame, side: DataFrame) -> DataFrame:
    """Left-join base-salary side rows on ``job_id``; each of min, max and
    period takes the feed value, else the side value (NaN counts as missing).
    Keeps ``feed_seq`` and ``side_seq`` for ordering."""
    base = side.where(F.col("compensation_type") == BASE_SALARY).select(
        F.col("job_id").alias("side_job_id"),
        F.col("src_seq").alias("side_seq"),
        nan_to_null(F.col("min_salary")).alias("side_min"),
        nan_to_null(F.col("max_salary")).alias("side_max"),
        F.col("pay_period").alias("side_period"),
    )
    # Rows without an id match nothing; a key of their own keeps them from meeting in one task.
    key = F.coalesce(feed["job_id"], F.concat(F.lit("\0"), feed["src_seq"].cast("string")))
    joined = feed.join(base, key == base["side_job_id"], "left")
    return joined.select(
        F.col("src_seq").alias("feed_seq"),
        "side_seq",
        "job_id",
        "title",
        "company_name",
        "location",
        "description",
        F.coalesce(nan_to_null(F.col("min_salary")), F.col("side_min")).alias("min_salary"),
        F.coalesce(nan_to_null(F.col("max_salary")), F.col("side_max")).alias("max_salary"),
        F.coalesce(F.col("pay_period"), F.col("side_period")).alias("pay_period"),
        "listed_time",
    )


def adapt_feed(joined: DataFrame, url_prefix: str = FEED_URL_PREFIX) -> DataFrame:
    """Map joined feed rows to raw postings (plus ``feed_seq`` and ``side_seq``)."""
    factor = period_factor(F.col("pay_period"))
    lo = F.col("min_salary") * factor
    hi = F.col("max_salary") * factor
    ms = F.col("listed_time")
    # UTC day number by integer arithmetic, independent of the session time zone
    day = F.floor(ms / F.lit(86_400_000)).cast("int")
    date = F.when(ms.between(_MIN_MS, _MAX_MS), F.date_from_unix_date(day))
    return joined.select(
        "feed_seq",
        "side_seq",
        F.col("title").alias("job_title"),
        F.col("company_name").alias("company"),
        "location",
        dollar_range_label(lo, hi).alias("salary_text"),
        lo.alias("salary_min"),
        hi.alias("salary_max"),
        F.lit(None).cast("string").alias("seniority"),
        F.substring(F.col("description"), 1, DESCRIPTION_CHARS).alias("description"),
        date.alias("date_posted"),
        F.when(F.col("job_id").isNotNull(), F.concat(F.lit(url_prefix), F.col("job_id"))).alias("url"),
        F.lit(FEED_SOURCE).alias("source"),
    )


def _shown(col: str) -> F.Column:
    # Missing survey fields read as 'nan' in the one-line description.
    return F.coalesce(F.col(col).cast("string"), F.lit("nan"))


def adapt_survey(survey: DataFrame) -> DataFrame:
    """Map survey responses to raw postings (plus ``survey_seq``)."""
    usd = F.col("salary_in_usd").cast("double")
    description = F.concat(
        _shown("job_title"),
        F.lit(" position. Category: "),
        _shown("job_category"),
        F.lit(". "),
        _shown("employment_type"),
        F.lit(" role, "),
        _shown("work_setting"),
        F.lit(" setting. Company size: "),
        _shown("company_size"),
        F.lit("."),
    )
    return survey.select(
        F.col("src_seq").alias("survey_seq"),
        "job_title",
        F.lit(None).cast("string").alias("company"),
        F.col("company_location").alias("location"),
        survey_pay_label(F.col("salary_in_usd")).alias("salary_text"),
        (usd * SURVEY_LOW).alias("salary_min"),
        (usd * SURVEY_HIGH).alias("salary_max"),
        F.col("experience_level").alias("seniority"),
        description.alias("description"),
        F.make_date(F.col("work_year"), F.lit(SURVEY_MONTH), F.lit(SURVEY_DAY)).alias("date_posted"),
        F.lit(None).cast("string").alias("url"),
        F.lit(SURVEY_SOURCE).alias("source"),
    )


def feed_rows(feed: DataFrame, side: DataFrame, rules: dict[str, list[R.Rule]]) -> DataFrame:
    """Role-filtered, pay-backfilled, adapted feed rows with their sequence keys."""
    return adapt_feed(backfill_salaries(filter_roles(feed, rules.get("role", [])), side))


def union_sources(
    feed_part: DataFrame | None, survey_part: DataFrame | None, keep_keys: bool = False
) -> DataFrame:
    """Append sources by name, feed before survey, and number all rows 1..N in
    (source, feed src_seq, side src_seq) order as the new ``src_seq``.
    ``keep_keys`` keeps the ordering keys ``_part``, ``_seq`` and ``_sub``."""
    parts: list[DataFrame] = []
    if feed_part is not None:
        parts.append(
            feed_part.select(
                F.lit(0).alias("_part"), F.col("feed_seq").alias("_seq"), F.col("side_seq").alias("_sub"), *RAW_COLUMNS[1:]
            )
        )
    if survey_part is not None:
        parts.append(
            survey_part.select(
                F.lit(1).alias("_part"), F.col("survey_seq").alias("_seq"), F.lit(None).cast("long").alias("_sub"), *RAW_COLUMNS[1:]
            )
        )
    if not parts:
        raise ValueError("no source to ingest")
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    numbered = number_rows(rows, ["_part", "_seq", "_sub"], "src_seq")
    return numbered.select(*RAW_COLUMNS, *(["_part", "_seq", "_sub"] if keep_keys else []))


def ingest_sources(
    feed: DataFrame,
    side: DataFrame,
    survey: DataFrame | None,
    rules: dict[str, list[R.Rule]],
) -> DataFrame:
    """Feed (and optionally survey) rows as raw postings with a fresh ``src_seq``."""
    feed_part = feed_rows(feed, side, rules)
    survey_part = adapt_survey(survey) if survey is not None else None
    return union_sources(feed_part, survey_part)


