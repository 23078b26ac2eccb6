"""CSV sources and sinks.

Writes are UTF-8 with a header; fields holding the separator, quotes or line
breaks are quoted with inner quotes doubled, NULL is an empty field, and
leading or trailing blanks are kept (Spark's writer trims them by default).
Reads bind columns by header name, allow quoted line breaks and cast to a
declared schema. A multi-line CSV file cannot be split, so large inputs should
be converted to Parquet once after reading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.functions.text import NULL_TOKENS, null_if_token
from hirelens.sources.tables import conform

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header into the new folder ``path`` (jobs
    give each run its own version folder, see ``storage.new_version``)."""
    df.write.options(**_COMMON).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by ``write_csv``: columns by header name, cast to
    ``schema``; only empty fields are NULL."""
    raw = spark.read.options(**_COMMON).option("multiLine", "true").option("mode", "FAILFAST").csv(path)
    return conform(raw, schema)


def read_postings_csv(
    spark: SparkSession, path: str, schema: T.StructType, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Read a postings CSV from another tool: like ``read_csv``, and every
    field equal to a missing-value token (``NA``, ``nan``, ...) is NULL."""
    raw = spark.read.options(**_COMMON).option("multiLine", "true").csv(path)
    cleaned = raw.select(*[null_if_token(F.col(c), null_tokens).alias(c) for c in raw.columns])
    return conform(cleaned, schema)
