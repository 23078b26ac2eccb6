"""Jobs over single input tables: the flattened dictionary, pay labels parsed
to numbers, and the skill-matching rule applied to a document corpus.

Each function takes ``(spark, data_dir)`` with the input tables as Parquet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.pay import TEXT_FACTORS, TEXT_NOISE, parse_pay_text as pay_columns
from hirelens.operators import skills
from hirelens.operators.pay_history import pay_history
from hirelens.sources import tables
from hirelens.sources.dictionary import dictionary_terms

# Terms matched against the document corpus by default.
DOCUMENT_TERMS = ("the", "and", "que", "tion", "ther")


def skill_dictionary_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct dictionary term with its first position and category."""
    return dictionary_terms(tables.skill_dictionary(spark, data_dir))


def parse_pay_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual minimum and maximum read from every raw posting's pay label."""
    raw = tables.raw_postings(spark, data_dir)
    lo, hi = pay_columns(F.col("salary_text"))
    return raw.select("src_seq", "salary_text", lo.alias("pay_min"), hi.alias("pay_max"))


def feed_pay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed posting's stated pay over its repeated arrivals, one row per version."""
    return pay_history(tables.feed_postings(spark, data_dir))


def document_term_matches(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = DOCUMENT_TERMS
) -> DataFrame:
    """``(doc_id, term)`` for each term a document's lower-cased text matches."""
    docs = tables.documents(spark, data_dir)
    return skills.match_terms(docs, list(terms))


# Reference SQL (DuckDB) for the jobs above.
def _values(terms: Sequence[str]) -> str:
    return ", ".join("('" + t.replace("'", "''") + "')" for t in terms)


DOCUMENT_TERM_MATCHES_SQL = f"""SELECT d.doc_id, w.term
FROM documents d JOIN (VALUES {_values(DOCUMENT_TERMS)}) w(term)
  ON {skills.sql_match("lower(d.text)", "w.term")}"""


def _noise_sql(col: str) -> str:
    out = f"lower({col})"
    for n in TEXT_NOISE:
        out = f"replace({out}, '{n}', '')"
    return out


_FACTOR_SQL = "CASE " + " ".join(f"WHEN contains(x, '{k}') THEN {v}" for k, v in TEXT_FACTORS) + " ELSE 1 END"

PARSE_PAY_TEXT_SQL = f"""WITH cleaned AS (
  SELECT src_seq, salary_text, {_noise_sql("salary_text")} AS x FROM raw_postings
),
numbers AS (
  SELECT src_seq, salary_text, CAST({_FACTOR_SQL} AS DOUBLE) AS f,
         list_transform(
           list_filter(regexp_extract_all(x, '[0-9.]+'), lambda r: regexp_full_match(r, '([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')),
           lambda r: CAST(r AS DOUBLE)) AS nums
  FROM cleaned
)
SELECT src_seq, salary_text, nums[1] * f AS pay_min, coalesce(nums[2], nums[1]) * f AS pay_max FROM numbers"""
