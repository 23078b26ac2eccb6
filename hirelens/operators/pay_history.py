"""How a posting's stated pay changed over its repeated arrivals.

A posting may arrive any number of times, so its arrivals are first followed within
stretches of the feed (``STRETCH`` numbers wide), where runs of equal pay shrink to
one row. Stretches are then put together from one row each: their first and last
pay and how many changes lie between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.text import nan_to_null

STRETCH = 1 << 20
PAY = ["min_salary", "max_salary", "med_salary", "pay_period"]


def pay_history(feed: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """One row per version of a posting's pay, from its first arrival on.

    A version ends when a bound, the median or the period differs from the arrival
    before (NULL and NaN are equal), so an amount that returns is a new version.
    Rows without a ``job_id`` are left out.
    """
    pay = F.struct(*[nan_to_null(F.col(c)).alias(c) for c in PAY[:3]], F.col("pay_period"))
    arrivals = feed.where("job_id IS NOT NULL").select(
        "job_id", "src_seq", F.floor(F.col("src_seq") / stretch).alias("part"), pay.alias("pay")
    )
    in_part = Window.partitionBy("job_id", "part").orderBy("src_seq")
    changed = F.lag("src_seq").over(in_part).isNotNull() & ~F.lag("pay").over(in_part).eqNullSafe(F.col("pay"))
    runs = (
        arrivals.withColumn("changed", changed.cast("int"))
        .withColumn("run", F.sum("changed").over(in_part))
        .groupBy("job_id", "part", "run")
        .agg(
            F.min("src_seq").alias("first_seq"),
            F.max("src_seq").alias("last_seq"),
            F.count(F.lit(1)).alias("arrivals"),
            F.first("pay").alias("pay"),
        )
    )
    parts = runs.groupBy("job_id", "part").agg(
        F.max("run").alias("changes"), F.min_by("pay", "run").alias("opens"), F.max_by("pay", "run").alias("closes")
    )
    by_part = Window.partitionBy("job_id").orderBy("part")
    new = F.lag("part").over(by_part).isNull() | ~F.lag("closes").over(by_part).eqNullSafe(F.col("opens"))
    starts = (
        parts.withColumn("new", new.cast("int"))
        .withColumn("start", F.sum(F.col("new") + F.col("changes")).over(by_part) - F.col("changes"))
        .withColumn("latest", F.sum(F.col("new") + F.col("changes")).over(Window.partitionBy("job_id")))
        .select("job_id", "part", "start", "latest")
    )
    return (
        runs.join(starts, ["job_id", "part"])
        .groupBy("job_id", (F.col("start") + F.col("run")).cast("int").alias("version"))
        .agg(
            F.min("first_seq").alias("first_seq"),
            F.max("last_seq").alias("last_seq"),
            F.sum("arrivals").alias("arrivals"),
            F.first("pay").alias("pay"),
            F.first("latest").alias("latest"),
        )
        .select("job_id", "version", "first_seq", "last_seq", "arrivals", "pay.*", (F.col("version") == F.col("latest")).alias("is_current"))
    )


FEED_PAY_HISTORY_SQL = """WITH arrivals AS (
  SELECT job_id, src_seq, pay_period, CASE WHEN NOT isnan(min_salary) THEN min_salary END AS min_salary,
         CASE WHEN NOT isnan(max_salary) THEN max_salary END AS max_salary,
         CASE WHEN NOT isnan(med_salary) THEN med_salary END AS med_salary
  FROM feed_postings WHERE job_id IS NOT NULL
),
marked AS (
  SELECT *, CASE WHEN lag(src_seq) OVER w IS NULL OR lag(min_salary) OVER w IS DISTINCT FROM min_salary
                   OR lag(max_salary) OVER w IS DISTINCT FROM max_salary OR lag(med_salary) OVER w IS DISTINCT FROM med_salary
                   OR lag(pay_period) OVER w IS DISTINCT FROM pay_period THEN 1 ELSE 0 END AS starts
  FROM arrivals WINDOW w AS (PARTITION BY job_id ORDER BY src_seq)
),
numbered AS (SELECT *, CAST(sum(starts) OVER (PARTITION BY job_id ORDER BY src_seq) AS INTEGER) AS version FROM marked)
SELECT job_id, version, min(src_seq) AS first_seq, max(src_seq) AS last_seq, count(*) AS arrivals,
       any_value(min_salary) AS min_salary, any_value(max_salary) AS max_salary, any_value(med_salary) AS med_salary,
       any_value(pay_period) AS pay_period, version = max(version) OVER (PARTITION BY job_id) AS is_current
FROM numbered GROUP BY job_id, version"""
