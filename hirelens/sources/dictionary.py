"""The ordered skill dictionary.

A dictionary is a list of categories in order, each with an ordered list of
terms. Flattened, every listing gets a position (category order, then term
order, from 1); a term listed more than once keeps its first position and
category. Terms are used as written: no case folding, no trimming.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Term:
    position: int
    name: str
    category: str


def dictionary_terms(dictionary: DataFrame) -> DataFrame:
    """One row per distinct term: ``term_pos``, ``skill_name``, ``skill_category``.

    Runs as a DataFrame job (``posexplode`` then a first-listing aggregate), so
    it works for a dictionary of any size.
    """
    listed = dictionary.select(
        "cat_pos", F.col("category").alias("skill_category"), F.posexplode("terms").alias("i", "skill_name")
    ).where(F.col("skill_name").isNotNull())
    numbered = listed.withColumn(
        "term_pos", F.row_number().over(Window.orderBy("cat_pos", "i")).cast("int")
    )
    first = numbered.groupBy("skill_name").agg(
        F.min_by(F.struct("term_pos", "skill_category"), "term_pos").alias("f")
    )
    return first.select(
        F.col("f.term_pos").alias("term_pos"), "skill_name", F.col("f.skill_category").alias("skill_category")
    )


def load_terms(dictionary: DataFrame) -> list[Term]:
    """Distinct terms in position order, for compiling the match expression.

    The dictionary is configuration that people keep, so it is read whole.
    """
    rows = dictionary.select("cat_pos", "category", "terms").collect()
    listed = [
        (r["category"], t) for r in sorted(rows, key=lambda r: r["cat_pos"]) for t in (r["terms"] or [])
    ]
    out: dict[str, Term] = {}
    for pos, (category, name) in enumerate(listed, start=1):
        if name is not None and name not in out:
            out[name] = Term(pos, name, category)
    return list(out.values())


def read_dictionary_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON object of category -> [terms] into ``(cat_pos, category, terms)``,
    keeping the file's key order."""
    text = spark.read.text(path, wholetext=True)
    # The JSON reader builds maps in document order, so the entry position is
    # the category order.
    parsed = text.select(
        F.from_json("value", T.MapType(T.StringType(), T.ArrayType(T.StringType()))).alias("m")
    )
    entries = parsed.select(F.posexplode("m").alias("i", "category", "terms"))
    return entries.select((F.col("i") + 1).cast("long").alias("cat_pos"), "category", "terms")


def dictionary_from_mapping(spark: SparkSession, mapping: dict[str, list[str]]) -> DataFrame:
    """Build a dictionary table from a Python mapping (for tests and small configs)."""
    rows = [(i + 1, k, list(v)) for i, (k, v) in enumerate(mapping.items())]
    from hirelens import schemas

    return spark.createDataFrame(rows, schemas.SKILL_DICTIONARY)


def json_text(mapping: dict[str, list[str]]) -> str:
    return json.dumps(mapping, ensure_ascii=False)
