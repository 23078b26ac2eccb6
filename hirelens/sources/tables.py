"""Reading input tables by name with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens import schemas


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, cast to its types; a column the
    input lacks becomes a typed NULL. Extra input columns are dropped."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[src].dataType == field.dataType:
            cols.append(F.col(src).alias(field.name))
        else:
            cols.append(F.col(src).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and conform it to ``schema``."""
    return conform(spark.read.parquet(table_path(data_dir, name)), schema)


def raw_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_postings", schemas.RAW_POSTINGS)


def feed_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_postings", schemas.FEED_POSTINGS)


def salary_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "salary_records", schemas.SALARY_RECORDS)


def survey_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_responses", schemas.SURVEY_RESPONSES)


def result_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "result_pages", schemas.RESULT_PAGES)


def skill_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "skill_dictionary", schemas.SKILL_DICTIONARY)


def candidate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candidate_profiles", schemas.CANDIDATE_PROFILES)


def candidate_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candidate_pool", schemas.CANDIDATE_PROFILES)


def match_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_rules", schemas.MATCH_RULES)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", schemas.DOCUMENTS)
