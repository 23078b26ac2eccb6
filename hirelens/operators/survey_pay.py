"""Pay that postings advertise beside the pay that survey respondents report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions import rules as R
from hirelens.functions.quantiles import exact_quantiles
from hirelens.operators.clean import classify_titles, prepare_raw


def posted_vs_survey_pay(postings: DataFrame, survey: DataFrame, category_rules: list[R.Rule]) -> DataFrame:
    """Number and median of posted and of surveyed amounts per job category, and
    the ratio of the medians.

    ``postings`` are cleaned; those without pay don't count. Survey answers get the
    category that cleaning would give their title, and repeated answers all count.
    """
    answers = classify_titles(prepare_raw(survey.select("job_title", "salary_in_usd")), category_rules)
    posted = postings.select("job_category", F.col("salary_avg").alias("pay"), F.lit("posted").alias("kind"))
    surveyed = answers.select("job_category", F.col("salary_in_usd").cast("double").alias("pay"), F.lit("survey").alias("kind"))
    medians = exact_quantiles(posted.unionByName(surveyed), ["job_category", "kind"], "pay", [0.5], names=["median"])

    def of(kind: str, column: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.col(column)))

    none = F.lit(0).cast("long")
    return (
        medians.groupBy("job_category")
        .agg(
            F.coalesce(of("posted", "n"), none).alias("posted_count"),
            of("posted", "median").alias("posted_median"),
            F.coalesce(of("survey", "n"), none).alias("survey_count"),
            of("survey", "median").alias("survey_median"),
        )
        .withColumn("pay_ratio", F.try_divide("posted_median", "survey_median"))
    )
