"""Declared schemas at every boundary of the pipeline.

Inputs are read by column name with these types; a column the source lacks
becomes a typed NULL (see ``sources.tables.conform``).
"""

from __future__ import annotations

from pyspark.sql import types as T

FEED_POSTINGS = T.StructType(
    [
        T.StructField("src_seq", T.LongType(), False),
        T.StructField("job_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("max_salary", T.DoubleType()),
        T.StructField("min_salary", T.DoubleType()),
        T.StructField("med_salary", T.DoubleType()),
        T.StructField("pay_period", T.StringType()),
        T.StructField("formatted_work_type", T.StringType()),
        T.StructField("listed_time", T.LongType()),
    ]
)

SALARY_RECORDS = T.StructType(
    [
        T.StructField("src_seq", T.LongType(), False),
        T.StructField("job_id", T.StringType()),
        T.StructField("max_salary", T.DoubleType()),
        T.StructField("med_salary", T.DoubleType()),
        T.StructField("min_salary", T.DoubleType()),
        T.StructField("pay_period", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("compensation_type", T.StringType()),
    ]
)

SURVEY_RESPONSES = T.StructType(
    [
        T.StructField("src_seq", T.LongType(), False),
        T.StructField("work_year", T.IntegerType()),
        T.StructField("job_title", T.StringType()),
        T.StructField("job_category", T.StringType()),
        T.StructField("salary_currency", T.StringType()),
        T.StructField("salary", T.LongType()),
        T.StructField("salary_in_usd", T.LongType()),
        T.StructField("experience_level", T.StringType()),
        T.StructField("employment_type", T.StringType()),
        T.StructField("work_setting", T.StringType()),
        T.StructField("company_location", T.StringType()),
        T.StructField("company_size", T.StringType()),
    ]
)

RESULT_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType(), False),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

# Raw postings as the cleaning stage receives them (date still text).
RAW_POSTINGS = T.StructType(
    [
        T.StructField("src_seq", T.LongType(), False),
        T.StructField("job_title", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("salary_text", T.StringType()),
        T.StructField("salary_min", T.DoubleType()),
        T.StructField("salary_max", T.DoubleType()),
        T.StructField("seniority", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("date_posted", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

# Raw postings as ingest writes them (date already parsed).
INGESTED_POSTINGS = T.StructType(
    [
        f if f.name != "date_posted" else T.StructField("date_posted", T.DateType())
        for f in RAW_POSTINGS.fields
    ]
)

SKILL_DICTIONARY = T.StructType(
    [
        T.StructField("cat_pos", T.LongType(), False),
        T.StructField("category", T.StringType()),
        T.StructField("terms", T.ArrayType(T.StringType())),
    ]
)

CANDIDATE_PROFILES = T.StructType(
    [
        T.StructField("profile_id", T.LongType(), False),
        T.StructField("skill_name", T.StringType()),
    ]
)

MATCH_RULES = T.StructType(
    [
        T.StructField("rule_id", T.LongType(), False),
        T.StructField("rule_kind", T.StringType()),
        T.StructField("rule_pos", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("keyword", T.StringType()),
    ]
)

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType(), False),
        T.StructField("text", T.StringType()),
    ]
)

# Cleaned postings: one row per distinct posting.
CLEAN_POSTINGS = T.StructType(
    [
        T.StructField("job_id", T.LongType(), False),
        T.StructField("job_title", T.StringType()),
        T.StructField("job_category", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("work_model", T.StringType()),
        T.StructField("seniority", T.StringType()),
        T.StructField("salary_min", T.DoubleType()),
        T.StructField("salary_max", T.DoubleType()),
        T.StructField("salary_avg", T.DoubleType()),
        T.StructField("salary_text", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("date_posted", T.DateType()),
        T.StructField("url", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

CLEAN_COLUMNS = [f.name for f in CLEAN_POSTINGS.fields]

# The star's fact table stores money as decimal(18,3).
MONEY = T.DecimalType(18, 3)
FACT_JOBS = T.StructType(
    [
        T.StructField(f.name, MONEY) if f.name in ("salary_min", "salary_max", "salary_avg") else f
        for f in CLEAN_POSTINGS.fields
    ]
)

DIM_SKILLS = T.StructType(
    [
        T.StructField("skill_id", T.IntegerType(), False),
        T.StructField("skill_name", T.StringType()),
        T.StructField("skill_category", T.StringType()),
    ]
)

JOB_SKILLS = T.StructType(
    [
        T.StructField("job_id", T.LongType(), False),
        T.StructField("skill_id", T.IntegerType(), False),
    ]
)
