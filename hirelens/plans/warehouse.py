"""Load the star schema, check it, publish it, and report from it.

A load writes all three tables into a new version folder, audits the keys of
what was written, and only then marks the version published. Readers take the
newest published version, so a load that stops half-way, or fails its audit,
never replaces the published copy and leaves no partial rows behind it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.functions import rules as R
from hirelens.functions.ids import number_rows
from hirelens.functions.numbers import pct_half_up_sql
from hirelens.operators import survey_pay
from hirelens.operators.clean import CLEAN_POSTINGS_SQL, DEFAULT_CATEGORY, clean_postings, clean_postings_ctes, star_sql
from hirelens.operators import demand, fit, market, pay
from hirelens.operators import star as star_ops
from hirelens.plans import ingest
from hirelens.plans.star import Star, build_from_raw, load_config, star_for, star_inputs
from hirelens.session import path_fingerprint, work_path
from hirelens.sources import csv as csv_io
from hirelens.sources import feed as feed_ops
from hirelens.sources import storage, tables
from hirelens.sources.pages import timed_job_cards

log = logging.getLogger("hirelens.warehouse")

PUBLISHED = storage.PUBLISHED
TABLES = ("fact_jobs", "dim_skills", "job_skills")
# Views registered with the published star (see register_views).
VIEWS = ("v_skill_demand", "v_salary_by_category", "v_jobs_by_city")


class IntegrityError(RuntimeError):
    """The star's keys are inconsistent; nothing was published."""


@dataclass
class LoadedStar:
    root: str
    version: str
    fact: DataFrame
    dim: DataFrame
    bridge: DataFrame

    def postings(self) -> DataFrame:
        """Fact rows with money as double, for reports over the loaded star."""
        return self.fact.select(
            *[
                F.col(c).cast("double").alias(c) if c in ("salary_min", "salary_max", "salary_avg") else F.col(c)
                for c in self.fact.columns
            ]
        )

    def tags(self) -> DataFrame:
        return self.bridge.join(F.broadcast(self.dim), "skill_id").select(
            "job_id", "skill_id", "skill_name", "skill_category"
        )


def built_from(inputs: str) -> str:
    """The name of the marker that tells which files a published star was built from."""
    return f"_BUILT_FROM_{inputs}"


def publish_star(
    spark: SparkSession, postings: DataFrame, dim: DataFrame, bridge: DataFrame, root: str, inputs: str = ""
) -> LoadedStar:
    """Write, audit and publish one full copy of the star under ``root``.
    ``inputs`` is a token for the files it was built from."""
    with storage.output(spark, root) as vdir:
        version = vdir.rsplit("/", 1)[1]
        star_ops.fact_rows(postings).write.parquet(f"{vdir}/fact_jobs")
        dim.select("skill_id", "skill_name", "skill_category").write.parquet(f"{vdir}/dim_skills")
        bridge.select("job_id", "skill_id").write.parquet(f"{vdir}/job_skills")
        loaded = open_version(spark, root, version)
        problems = [
            (r["check"], r["violations"])
            for r in star_ops.star_integrity_audit(loaded.fact, loaded.dim, loaded.bridge).collect()
            if r["violations"]
        ]
        if problems:
            raise IntegrityError(f"star not published, key checks failed: {problems}")
        storage.touch(spark, f"{vdir}/{built_from(inputs)}")
    log.info("published star version %s", version)
    return loaded


def open_version(spark: SparkSession, root: str, version: str) -> LoadedStar:
    vdir = f"{root}/{version}"
    return LoadedStar(
        root,
        version,
        spark.read.parquet(f"{vdir}/fact_jobs"),
        spark.read.parquet(f"{vdir}/dim_skills"),
        spark.read.parquet(f"{vdir}/job_skills"),
    )


def latest_star(spark: SparkSession, root: str) -> LoadedStar | None:
    """The newest published version under ``root``, if any."""
    for version in reversed(storage.child_dirs(spark, root)):
        if storage.exists(spark, f"{root}/{version}/{PUBLISHED}"):
            return open_version(spark, root, version)
    return None


def register_views(loaded: LoadedStar) -> None:
    """Make the tables and the three standard views queryable by name."""
    loaded.fact.createOrReplaceTempView("fact_jobs")
    loaded.dim.createOrReplaceTempView("dim_skills")
    loaded.bridge.createOrReplaceTempView("job_skills")
    postings = loaded.postings()
    demand.skill_demand(loaded.tags()).createOrReplaceTempView("v_skill_demand")
    pay.salary_by_category(postings).createOrReplaceTempView("v_salary_by_category")
    market.jobs_by_city(postings).createOrReplaceTempView("v_jobs_by_city")


def table_counts(loaded: LoadedStar) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in zip(TABLES, (loaded.fact, loaded.dim, loaded.bridge))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def star_root(spark: SparkSession, data_dir: str, job: str = "warehouse") -> str:
    return work_path(spark, "out", path_fingerprint(data_dir), job)


def load_star(spark: SparkSession, data_dir: str) -> LoadedStar:
    """Build the star of ``data_dir``'s raw postings anew, publish and register it."""
    inputs = star_inputs(spark, data_dir)
    s = star_for(spark, data_dir, rebuild=True)
    loaded = publish_star(spark, s.postings, s.dim, s.bridge, star_root(spark, data_dir), inputs)
    register_views(loaded)
    return loaded


def published_star(spark: SparkSession, data_dir: str) -> LoadedStar:
    """The star that the last load published, from this session or an earlier one.
    It is loaded first if there is none or if its inputs have changed since."""
    root = star_root(spark, data_dir)
    loaded = latest_star(spark, root)
    if loaded and storage.exists(spark, f"{root}/{loaded.version}/{built_from(star_inputs(spark, data_dir))}"):
        return loaded
    return load_star(spark, data_dir)


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of the three star tables; row count per table."""
    return table_counts(load_star(spark, data_dir))


def load_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checks shown after a load, as ``(section, rank, label, value, pct)``."""
    loaded = load_star(spark, data_dir)
    postings = loaded.postings()

    def section(df: DataFrame, name: str, label: str, value: str, order: list, k: int | None = None, pct=None):
        return demand.ranked(df, k, order).select(
            F.lit(name).alias("section"),
            F.col("rank"),
            F.col(label).cast("string").alias("label"),
            F.col(value).cast("double").alias("value"),
            (F.col(pct) if pct else F.lit(None)).cast("double").alias("pct"),
        )

    counts = table_counts(loaded).withColumn(
        "pos", F.when(F.col("table_name") == "fact_jobs", 1).when(F.col("table_name") == "dim_skills", 2).otherwise(3)
    )
    parts = [
        section(counts, "table_rows", "table_name", "row_count", [F.col("pos")]),
        section(
            postings.groupBy("job_category").agg(F.count(F.lit(1)).alias("n")),
            "category",
            "job_category",
            "n",
            [F.col("n").desc(), F.col("job_category").asc()],
        ),
        section(demand.skill_demand(loaded.tags()), "top_skill", "skill_name", "job_count", demand.demand_order(), 10, "pct_of_jobs"),
        section(
            pay.salary_by_category(postings),
            "category_salary",
            "job_category",
            "avg_salary",
            [F.col("avg_salary").desc(), F.col("job_category").asc()],
        ),
        section(market.jobs_by_city(postings), "top_city", "city", "job_count", [F.col("job_count").desc(), F.col("city").asc()], 8),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Extracts a BI dashboard imports, in the order they are written.
EXTRACTS = ("fact_jobs", "dim_skills", "job_skills", "summary_stats", "skill_fit")


def export_bi_tables(spark: SparkSession, data_dir: str, profile_id: int = 9001, out_dir: str | None = None) -> DataFrame:
    """Write the five CSV extracts into a new version folder below ``out_dir``
    (default: below the shared folder), publish it, and report the data rows
    each extract holds."""
    s = star_for(spark, data_dir)
    stats = demand.skill_stats(s.dim, s.bridge, s.postings)
    frames = {
        "fact_jobs": star_ops.enrich_postings(s.postings, s.bridge),
        "dim_skills": stats,
        "job_skills": s.bridge.select("job_id", "skill_id"),
        "summary_stats": market.summary_stats(s.postings),
        "skill_fit": fit.skill_fit(stats, tables.candidate_profiles(spark, data_dir), profile_id),
    }
    counted = []
    with storage.output(spark, out_dir or work_path(spark, "out", path_fingerprint(data_dir), "bi_extracts")) as out:
        for name in EXTRACTS:
            df = frames[name]
            csv_io.write_csv(df, f"{out}/{name}")
            back = csv_io.read_csv(spark, f"{out}/{name}", df.schema)
            counted.append(
                back.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("extract"), "row_count")
            )
    result = counted[0]
    for c in counted[1:]:
        result = result.unionByName(c)
    return result


def read_extract(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read an extract back with the schema of the frame it was written from."""
    return csv_io.read_csv(spark, path, like.schema)


def postings_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned postings written as CSV and read back with the declared schema."""
    s = star_for(spark, data_dir)
    with storage.output(spark, work_path(spark, "out", path_fingerprint(data_dir), "postings_csv")) as path:
        csv_io.write_csv(s.postings, path)
    return csv_io.read_csv(spark, path, schemas.CLEAN_POSTINGS)


def refreshed_star(spark: SparkSession, data_dir: str, raw: DataFrame, job: str) -> tuple[Star, LoadedStar]:
    """Clean, tag and load stored raw postings below the folder of ``job``."""
    rules, terms = load_config(spark, data_dir)
    root = work_path(spark, "out", path_fingerprint(data_dir), job)
    with storage.output(spark, f"{root}/stages") as stages:
        star = build_from_raw(spark, raw, rules, terms, stages)
    loaded = publish_star(spark, star.postings, star.dim, star.bridge, f"{root}/warehouse")
    register_views(loaded)
    return star, loaded


def full_market_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, clean, tag and load in one run; one row of stage counts.

    Every stage writes a new version folder and publishes it when complete;
    earlier versions are kept, never partly overwritten, so a rerun after a
    stop at any stage rebuilds the same tables from the same inputs.
    """
    raw = ingest.ingest_sources(spark, data_dir)
    _, loaded = refreshed_star(spark, data_dir, raw, "refresh")
    raw_rows = raw.agg(F.count(F.lit(1))).scalar()
    skills = loaded.dim.agg(F.count(F.lit(1))).scalar()
    pairs = loaded.bridge.agg(F.count(F.lit(1))).scalar()
    return loaded.fact.agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count("salary_avg").alias("salaried"),
        F.count("description").alias("with_description"),
    ).withColumn("raw_rows", raw_rows).select(
        "raw_rows",
        "clean_rows",
        (F.col("raw_rows") - F.col("clean_rows")).alias("duplicates_removed"),
        skills.alias("skills"),
        pairs.alias("pairs"),
        "salaried",
        "with_description",
    )


def pages_market_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cards of stored result pages, clean, tag and load them; the
    loaded postings with the number of skills each asks for.

    Cards count in the order their pages were fetched, so of equal cards the
    first one seen stays. Pages without cards add nothing.
    """
    order = ["fetched", "page_id", "card_pos"]
    cards = storage.stored(timed_job_cards(tables.result_pages(spark, data_dir)), "page_cards")
    numbered = number_rows(cards.withColumn("fetched", F.unix_micros("fetched_at")), order, "src_seq", bucket_col="fetched")
    unknown = {"seniority": F.lit(None).cast("string"), "date_posted": F.lit(None).cast("date")}
    raw = ingest.write_raw_postings(numbered.withColumns(unknown), ingest.output_path(spark, data_dir, "page_postings"))
    star, loaded = refreshed_star(spark, data_dir, raw, "page_refresh")
    skills = loaded.bridge.groupBy("job_id").agg(F.count(F.lit(1)).alias("skill_count"))
    return star.postings.join(skills, "job_id", "left").fillna(0, ["skill_count"])


def posted_vs_survey_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay that the feed's postings advertise beside surveyed pay, per job category."""
    rules = R.load_rules(tables.match_rules(spark, data_dir))
    postings = clean_postings(ingest.ingest_sources(spark, data_dir), rules).where(F.col("source") == feed_ops.FEED_SOURCE)
    return survey_pay.posted_vs_survey_pay(postings, tables.survey_responses(spark, data_dir), rules.get("category", []))


# Reference SQL (DuckDB) for the warehouse jobs' results.
LOAD_STAR_SCHEMA_SQL = star_sql(
    """SELECT 'fact_jobs' AS table_name, count(*) AS row_count FROM postings
UNION ALL SELECT 'dim_skills', count(*) FROM dim
UNION ALL SELECT 'job_skills', count(*) FROM tags"""
)

EXPORT_BI_TABLES_SQL = star_sql(
    """SELECT 'fact_jobs' AS extract, count(*) AS row_count FROM postings
UNION ALL SELECT 'dim_skills', count(*) FROM dim
UNION ALL SELECT 'job_skills', count(*) FROM tags
UNION ALL SELECT 'summary_stats', 1
UNION ALL SELECT 'skill_fit', count(*) FROM dim"""
)

POSTINGS_CSV_ROUND_TRIP_SQL = CLEAN_POSTINGS_SQL


def _section_sql(name: str, label: str, value: str, source: str, order: str, k: int | None = None, pct: str = "NULL") -> str:
    limit = f" QUALIFY rank <= {k}" if k else ""
    return (
        f"SELECT * FROM (SELECT '{name}' AS section, CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, "
        f"CAST({label} AS VARCHAR) AS label, CAST({value} AS DOUBLE) AS value, CAST({pct} AS DOUBLE) AS pct "
        f"FROM {source}{limit})"
    )


LOAD_VALIDATION_REPORT_SQL = star_sql(
    "\nUNION ALL\n".join(
        [
            _section_sql(
                "table_rows",
                "table_name",
                "row_count",
                "(SELECT 1 AS pos, 'fact_jobs' AS table_name, count(*) AS row_count FROM postings "
                "UNION ALL SELECT 2, 'dim_skills', count(*) FROM dim UNION ALL SELECT 3, 'job_skills', count(*) FROM tags)",
                "pos",
            ),
            _section_sql(
                "category",
                "job_category",
                "n",
                "(SELECT job_category, count(*) AS n FROM postings GROUP BY job_category)",
                "n DESC, job_category",
            ),
            _section_sql("top_skill", "skill_name", "job_count", "view_demand", "job_count DESC, skill_name", 10, "pct_of_jobs"),
            _section_sql(
                "category_salary",
                "job_category",
                "avg_salary",
                "(SELECT job_category, round(avg(salary_avg)) AS avg_salary FROM postings "
                "WHERE salary_avg IS NOT NULL GROUP BY job_category)",
                "avg_salary DESC, job_category",
            ),
            _section_sql(
                "top_city",
                "city",
                "job_count",
                "(SELECT city, count(*) AS job_count FROM postings GROUP BY city)",
                "job_count DESC, city",
                8,
            ),
        ]
    ),
    f"""view_demand AS (
  SELECT skill_name, count(*) AS job_count,
         {pct_half_up_sql("count(*)", "(SELECT count(DISTINCT job_id) FROM tags)")} AS pct_of_jobs
  FROM tags GROUP BY skill_name
)""",
)

FULL_MARKET_REFRESH_SQL = star_sql(
    """SELECT (SELECT count(*) FROM ingested) AS raw_rows, count(*) AS clean_rows,
       (SELECT count(*) FROM ingested) - count(*) AS duplicates_removed,
       (SELECT count(*) FROM dim) AS skills, (SELECT count(*) FROM tags) AS pairs,
       count(salary_avg) AS salaried, count(description) AS with_description
FROM postings""",
    before=ingest.INGEST_CTES,
    source_ctes=clean_postings_ctes("ingested", date_is_text=False),
)

POSTED_VS_SURVEY_PAY_SQL = f"""WITH {ingest.INGEST_CTES.strip()},{clean_postings_ctes("ingested", date_is_text=False)},
posted AS (
  SELECT job_category, count(*) AS n, quantile_cont(salary_avg, 0.5) AS median FROM postings
  WHERE source = '{feed_ops.FEED_SOURCE}' AND salary_avg IS NOT NULL GROUP BY job_category
),
answers AS (
  SELECT coalesce((SELECT arg_min(m.label, m.rule_pos * 100000000 + m.rule_id) FROM match_rules m
                   WHERE m.rule_kind = 'category' AND contains(lower(s.job_title), m.keyword)), '{DEFAULT_CATEGORY}') AS job_category,
         CAST(s.salary_in_usd AS DOUBLE) AS pay
  FROM survey_responses s WHERE s.salary_in_usd IS NOT NULL
),
surveyed AS (SELECT job_category, count(*) AS n, quantile_cont(pay, 0.5) AS median FROM answers GROUP BY job_category)
SELECT coalesce(p.job_category, s.job_category) AS job_category, coalesce(p.n, 0) AS posted_count, p.median AS posted_median,
       coalesce(s.n, 0) AS survey_count, s.median AS survey_median, p.median / nullif(s.median, 0) AS pay_ratio
FROM posted p FULL JOIN surveyed s ON p.job_category = s.job_category"""
