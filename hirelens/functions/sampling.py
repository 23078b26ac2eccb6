"""Seeded, repeatable samples of exactly n rows.

Rows are ranked by the MD5 of a text built from the seed and the row's key,
then by the key. Ranking by a hash of the key (not by position or by a random
number generator) makes the sample independent of partitioning and of how
the input was split into files. The rows are counted per 16-bit prefix of the
hash (65,536 buckets, uniform because the hash is): buckets wholly inside the
first n are taken as they are, and only the one bucket holding the n-th row is
sorted, so no task gathers the sample.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hash_rank_key(seed: int, parts: Sequence[Column]) -> Column:
    """Lower-case hex MD5 of '<seed>:<part1>:<part2>...' (NULL parts empty)."""
    pieces = [F.lit(str(seed))] + [F.coalesce(p.cast("string"), F.lit("")) for p in parts]
    return F.md5(F.concat_ws(":", *pieces))


def sample_exact(
    df: DataFrame,
    n: int,
    seed: int,
    key_cols: Sequence[str],
    tie_cols: Sequence[str] | None = None,
) -> DataFrame:
    """The first ``min(n, rows)`` rows by hash rank; ``key_cols`` build the hash
    text and, with ``tie_cols``, break ties."""
    if n < 0:
        raise ValueError("n must be non-negative")
    rank = hash_rank_key(seed, [F.col(c) for c in key_cols])
    ties = [F.col(c).asc_nulls_first() for c in (tie_cols or key_cols)]
    ranked = df.withColumn("__rank", rank).withColumn(
        "__bucket", F.conv(F.substring("__rank", 1, 4), 16, 10).cast("int")
    )
    sizes = ranked.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    cumulative = sizes.select(
        "__bucket",
        F.sum("__n").over(Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, 0)).alias("__cum"),
        "__n",
    )
    edge = cumulative.where(F.col("__cum") >= n).orderBy("__bucket").limit(1).collect()
    if not edge:
        return df
    bucket, cum, size = edge[0]["__bucket"], edge[0]["__cum"], edge[0]["__n"]
    whole = ranked.where(F.col("__bucket") < bucket)
    part = ranked.where(F.col("__bucket") == bucket).orderBy("__rank", *ties).limit(int(n - (cum - size)))
    return whole.unionByName(part).drop("__rank", "__bucket")
