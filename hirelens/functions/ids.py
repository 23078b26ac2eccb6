"""Gap-free row numbers in a unique sort order, without a global sort into
one partition.

A plain ``row_number().over(Window.orderBy(key))`` moves every row to a single
task. Instead one numeric order column is cut into ``BUCKETS`` ranges with about
equally many rows each, whose borders are approximate quantiles of that column.
Each bucket is numbered by itself, and a running sum over the bucket sizes, one row
per bucket, gives each its offset. Any spread of the keys gives the same numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def number_rows(
    df: DataFrame,
    order: str | Sequence[str],
    out_col: str,
    buckets: int = BUCKETS,
    bucket_col: str | None = None,
) -> DataFrame:
    """Add ``out_col`` = 1..N following ascending ``order`` (NULLs first).

    ``order`` must be unique per row. ``bucket_col`` (a long column of ``order``;
    by default the first for one column, the second for several) is the one that
    is cut into ranges; rows equal in it are numbered in one task.
    """
    cols = [order] if isinstance(order, str) else list(order)
    if bucket_col is None:
        bucket_col = cols[0] if len(cols) == 1 else cols[1]
    prefix = cols[: cols.index(bucket_col)]
    shares = [i / buckets for i in range(1, buckets)]
    borders = df.agg(F.percentile_approx(bucket_col, shares, 10 * buckets)).scalar() if shares else F.array().cast("array<long>")

    # How many borders lie at or below the key, by halving steps.
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(buckets.bit_length()))])
    key = F.col(bucket_col)
    at = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get("__borders", at + step - 1) <= key, at + step).otherwise(at))
    keyed = df.withColumn("__borders", borders).withColumn("__bucket", at).drop("__borders")

    keys = [*prefix, "__bucket"]
    sizes = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(*[F.col(c).asc_nulls_first() for c in keys]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    order_cols = [F.col(c).asc_nulls_first() for c in cols]
    return (
        keyed.withColumn("__local", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols)))
        .join(offsets, keys)
        .withColumn(out_col, (F.col("__offset") + F.col("__local")).cast("long"))
        .drop("__bucket", "__local", "__offset")
    )
