"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.session import fresh_run_id, work_path
from hirelens.sources.tables import table_path

# White space that separates words: blank, tab, line feed, vertical tab, form feed, return.
BLANKS = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared working folder and read it back: later steps
    survive lost executors and do not repeat the work behind it."""
    spark = df.sparkSession
    path = work_path(spark, "llm", name, fresh_run_id())
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def apart(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a step that drops rows or changes texts to ``doc_id`` and ``text``, with
    all other columns kept aside in one, so that no name the step uses meets theirs."""
    rest = F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")] or [F.lit(0)])
    done = step(docs.select("doc_id", "text", rest.alias("other_columns")))
    return done.select(*[c if c in ("doc_id", "text") else F.col("other_columns")[c].alias(c) for c in docs.columns])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def in_fold(doc_id: Column, folds: int) -> Column:
    """True for documents of fold 0 of ``folds``, by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def numbered(df: DataFrame, groups: list[str], order: list[str], name: str, rows_per_task: int = 100_000) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in column ``name``.

    Groups may hold any share of all rows: rows are dealt by a hash of the
    ``order`` columns to slices of about ``rows_per_task`` rows, numbered inside
    their slice, and shifted by the sizes of the group's earlier slices. Rows
    that agree in every ``order`` column are numbered in any order.
    ``df`` is worked out three times, twice without the columns that neither
    ``groups`` nor ``order`` names, so it should rest on stored rows.
    """
    slices = max(1, -(-df.count() // rows_per_task))
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int"))
    sizes = sliced.groupBy(*groups, "_slice").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        *[F.col(g).alias(f"_of_{g}") for g in groups],
        F.col("_slice").alias("_of_slice"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
    )
    inside = F.row_number().over(Window.partitionBy(*groups, "_slice").orderBy(*order))
    same = F.col("_slice") == F.col("_of_slice")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    return (
        sliced.withColumn("_inside", inside)
        .join(starts, same)
        .withColumn(name, F.col("_start") + F.col("_inside") - 1)
        .select(*df.columns, name)
    )


class HashFilter:
    """A set of 64-bit hashes that never denies a member and sometimes claims
    another value. It holds one bit for each value of the last ``BITS`` bits,
    16 MB however many hashes there are, so it can always be broadcast. With few
    members it spares most rows of a large table the shuffle of a join.
    The last bits also tell apart hashes that are the smallest of many, whose
    leading bits are mostly zero."""

    BITS = 27

    def __init__(self, hashes: DataFrame) -> None:
        """``hashes``: one column of longs."""
        place = F.col(hashes.columns[0]).bitwiseAND((1 << self.BITS) - 1)
        slices = (
            hashes.select(place.alias("place"))
            .groupBy(F.shiftright("place", 15).alias("slice"))
            .agg(F.expr("bitmap_construct_agg(place & 32767)").alias("bits"))
        )
        bits = np.zeros((1 << (self.BITS - 15), 4096), np.uint8)
        for row in slices.collect():  # at most 4096 rows of 4 KB
            bits[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
        self.shared = hashes.sparkSession.sparkContext.broadcast(bits.ravel())

    def has(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each unsigned hash may be a member."""
        at = hashes & np.uint64((1 << self.BITS) - 1)
        return (self.shared.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0

    def split(self, rows: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """The rows whose ``key`` may be a member, and those whose key is none."""
        may = F.arrow_udf(lambda keys: pa.array(self.has(keys.to_numpy(zero_copy_only=False).view(np.uint64))), "boolean")
        marked = rows.withColumn("_may", may(key))
        return marked.filter("_may").drop("_may"), marked.filter("not _may").drop("_may")
