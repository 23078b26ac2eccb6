"""Build the cleaned, tagged star once and report from it.

The star is the base of every report: cleaned postings, the skill dimension
and the posting-skill bridge. Building it runs the dedup shuffle and the text
matching, so it is written once as Parquet below the session's shared
checkpoint folder and read back; reports then scan columnar files with
pruning and pushdown instead of repeating the pipeline. Written tables also
cut the lineage, so a lost executor costs a re-read, not a rebuild.

A star belongs to the files it was built from: postings, rules and dictionary.
While these files stay the same, later requests and later sessions read the
written tables; once one of them is replaced, the next request builds anew.
"""

from __future__ import annotations

import logging
import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions import rules as R
from hirelens.operators import clean, skills
from hirelens.session import path_fingerprint, work_path
from hirelens.sources import storage, tables
from hirelens.sources.dictionary import Term, load_terms

log = logging.getLogger("hirelens.star")

# Raise this when cleaning or tagging stores other rows or columns than before;
# stars of another version are then no longer read.
STORED_VERSION = 2

_LOCK = threading.Lock()
_OPEN: dict[tuple[str, str], "Star"] = {}


@dataclass
class Star:
    postings: DataFrame
    dim: DataFrame
    bridge: DataFrame
    terms: list[Term]
    rules: dict[str, list[R.Rule]]
    root: str
    raw: DataFrame | None = None

    def tags(self) -> DataFrame:
        """tag_skills rows: (job_id, skill_id, skill_name, skill_category)."""
        return skills.tag_rows(self.bridge, self.dim)

    def salaried(self) -> DataFrame:
        return self.postings.where("salary_avg IS NOT NULL")


def load_config(spark: SparkSession, data_dir: str) -> tuple[dict[str, list[R.Rule]], list[Term]]:
    rules = R.load_rules(tables.match_rules(spark, data_dir))
    terms = load_terms(tables.skill_dictionary(spark, data_dir))
    return rules, terms


def open_star(
    spark: SparkSession, raw: DataFrame, rules: dict[str, list[R.Rule]], terms: list[Term], root: str
) -> Star:
    """The star that was written under ``root``."""
    postings, dim, bridge = (spark.read.parquet(f"{root}/{name}") for name in ("postings", "dim_skills", "job_skills"))
    return Star(postings, dim, bridge, terms, rules, root, raw=raw)


def build_from_raw(
    spark: SparkSession,
    raw: DataFrame,
    rules: dict[str, list[R.Rule]],
    terms: list[Term],
    root: str,
) -> Star:
    """Clean ``raw``, tag it, write the three tables under ``root``."""
    clean.clean_postings(raw, rules).write.parquet(f"{root}/postings")
    postings = spark.read.parquet(f"{root}/postings")
    clean.cleaning_report(raw, postings).write.parquet(f"{root}/cleaning_report")
    log_cleaning(spark.read.parquet(f"{root}/cleaning_report"))

    skills.match_skills(postings, terms).write.parquet(f"{root}/pairs")
    pairs = spark.read.parquet(f"{root}/pairs")

    # The dimension with each skill's place in the dictionary, by which pairs name it.
    skills.build_skill_dimension(pairs, skills.terms_frame(spark, terms)).write.parquet(f"{root}/placed_skills")
    placed = spark.read.parquet(f"{root}/placed_skills")
    placed.select("skill_id", "skill_name", "skill_category").write.parquet(f"{root}/dim_skills")

    skills.build_job_skills(pairs, placed).write.parquet(f"{root}/job_skills")
    return open_star(spark, raw, rules, terms, root)


def log_cleaning(report: DataFrame, most: int = 20) -> None:
    """Log the figures of a cleaning run, at most ``most`` labels a section."""
    for r in report.where(F.col("rank") <= most).orderBy("section", "rank").collect():
        log.info("%s: %s %d%s", r["section"], r["label"], r["value"], "" if r["pct"] is None else f" ({r['pct']:.0f}%)")


def star_inputs(spark: SparkSession, data_dir: str) -> str:
    """A token for the files that a star of ``data_dir`` is built from."""
    names = ("raw_postings", "match_rules", "skill_dictionary")
    return storage.input_identity(spark, *(tables.table_path(data_dir, name) for name in names))


def star_for(spark: SparkSession, data_dir: str, rebuild: bool = False) -> Star:
    """The star of ``data_dir``'s raw postings as they are now. A stored one is
    read if it was built from the same files, unless ``rebuild`` is set."""
    base = work_path(spark, f"star.{STORED_VERSION}", path_fingerprint(data_dir), star_inputs(spark, data_dir))
    key = (spark.sparkContext.applicationId, base)
    with _LOCK:
        if rebuild or key not in _OPEN:
            rules, terms = load_config(spark, data_dir)
            raw = tables.raw_postings(spark, data_dir)
            stored = None if rebuild else storage.latest_published(spark, base)
            if stored:
                _OPEN[key] = open_star(spark, raw, rules, terms, stored)
            else:
                with storage.output(spark, base) as root:
                    _OPEN[key] = build_from_raw(spark, raw, rules, terms, root)
        return _OPEN[key]
