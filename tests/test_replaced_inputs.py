"""Results follow their input files when these are replaced between two runs."""

import logging
import os

import pytest
from pyspark.sql import functions as F

from hirelens.plans import reports, warehouse
from hirelens.plans.star import star_for
from hirelens.streaming import clean_stream, feed_stream

NAMES = ("raw_postings", "match_rules", "skill_dictionary", "feed_postings", "salary_records")


@pytest.fixture()
def data_dir(spark, sf001, scratch_dir):
    """A copy of the tables whose postings and feed are folders that can gain files."""
    for name in NAMES:
        df = spark.read.parquet(f"{sf001}/{name}.parquet")
        df.coalesce(1).write.parquet(f"{scratch_dir}/{name}.parquet")
    return scratch_dir


def replace(spark, data_dir, name, rows):
    """Put ``rows`` in place of the table, under a new file name."""
    spark.createDataFrame(rows.collect(), rows.schema).coalesce(1).write.mode("overwrite").parquet(
        f"{data_dir}/{name}.parquet"
    )


def counts(df):
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def test_star_and_reports_follow_postings(spark, data_dir, caplog):
    before = star_for(spark, data_dir)
    assert star_for(spark, data_dir).root == before.root
    assert before.dim.columns == ["skill_id", "skill_name", "skill_category"]
    raw = spark.read.parquet(f"{data_dir}/raw_postings.parquet")
    few = raw.dropDuplicates(["job_title", "company", "location"]).orderBy("src_seq").limit(20)
    again = few.limit(1).withColumn("src_seq", F.lit(1_000_000).cast(few.schema["src_seq"].dataType))
    with caplog.at_level(logging.INFO, "hirelens.star"):
        replace(spark, data_dir, "raw_postings", few.unionByName(again))
        assert counts(warehouse.load_star_schema(spark, data_dir))["fact_jobs"] == 20
    for line in ("rows: loaded 21", "rows: duplicates_removed 1", "rows: remaining 20", "salary: with_salary 10 (50%)"):
        assert line in caplog.text
    assert sum(r["job_count"] for r in reports.category_share(spark, data_dir).collect()) == 20


def test_clean_stream_resumes_or_starts_afresh(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/raw_postings.parquet")
    distinct = raw.dropDuplicates(["job_title", "company", "location"]).orderBy("src_seq")
    rows = distinct.limit(30).collect()
    replace(spark, data_dir, "raw_postings", spark.createDataFrame(rows[:20], raw.schema))
    first = {r["job_id"]: r["job_title"] for r in clean_stream.stream_clean_postings(spark, data_dir).collect()}
    assert len(first) == 20
    spark.createDataFrame(rows[20:], raw.schema).coalesce(1).write.mode("append").parquet(f"{data_dir}/raw_postings.parquet")
    more = clean_stream.stream_clean_postings(spark, data_dir)
    assert more.count() == 30
    assert len({os.path.dirname(f) for f in more.inputFiles()}) == 2  # the first batch was not run again
    replace(spark, data_dir, "raw_postings", spark.createDataFrame(rows[25:], raw.schema))
    assert clean_stream.stream_clean_postings(spark, data_dir).count() == 5


def test_feed_stream_follows_salary_records(spark, data_dir):
    paid = feed_stream.stream_feed_ingest(spark, data_dir).where("salary_min is not null").count()
    side = spark.read.parquet(f"{data_dir}/salary_records.parquet")
    replace(spark, data_dir, "salary_records", side.limit(0))
    assert paid > 0
    assert feed_stream.stream_feed_ingest(spark, data_dir).where("salary_min is not null").count() < paid
