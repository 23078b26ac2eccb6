"""Exact, linearly interpolated quantiles without holding a group in one task.

Values are counted where they lie, so that only distinct values with their counts
are shuffled. A histogram over bins of nearly equal ratio, a few ten thousand at
most for amounts of money, then tells which bin holds each rank that a quantile
needs, and how many values lie before it. Only the values of these bins are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BINS_PER_E = 4096  # bins among values that differ by the factor e


def exact_quantiles(
    values: DataFrame,
    group: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    bins_per_e: float = BINS_PER_E,
) -> DataFrame:
    """One row per group: ``group`` columns, ``n`` (non-NULL values) and one
    column per probability (named by ``names``, default ``q0, q1, ...``).

    A group whose columns are NULL is a group of its own. NaN is the greatest value.
    """
    names = list(names or [f"q{i}" for i in range(len(probs))])
    key = F.struct(*group) if group else F.lit(0)
    v = F.col("v")
    place = F.floor(F.signum(v) * F.log1p(F.abs(v)) * bins_per_e)
    counts = (
        values.select(key.alias("g"), F.col(value).cast("double").alias("v"))
        .where("v IS NOT NULL")
        .groupBy("g", "v")
        .agg(F.count(F.lit(1)).alias("c"))
        .withColumn("bin", F.when(F.isnan(v), F.lit(2**63 - 1)).otherwise(place))
    )

    by_bin = Window.partitionBy("g").orderBy("bin")
    bins = (
        counts.groupBy("g", "bin")
        .agg(F.sum("c").alias("m"))
        .withColumn("before", F.sum("m").over(by_bin) - F.col("m"))
        .withColumn("n", F.sum("m").over(Window.partitionBy("g")))
    )
    # The ranks on both sides of each quantile's position.
    ranks = F.array(
        *[
            F.struct(F.lit(2 * i + side).alias("i"), step(F.lit(float(p)) * (F.col("n") - 1)).cast("long").alias("rank"))
            for i, p in enumerate(probs)
            for side, step in enumerate((F.floor, F.ceil))
        ]
    )
    wanted = (
        bins.select("g", "n", "bin", "before", "m", F.explode(ranks).alias("r"))
        .where((F.col("r.rank") >= F.col("before")) & (F.col("r.rank") < F.col("before") + F.col("m")))
        .select("g", "n", "bin", "r.i", (F.col("r.rank") - F.col("before")).alias("rank"))
    )
    by_value = Window.partitionBy("g", "i").orderBy("v")
    found = (
        counts.join(wanted, ["g", "bin"])
        .withColumn("upto", F.sum("c").over(by_value))
        .where((F.col("rank") < F.col("upto")) & (F.col("rank") >= F.col("upto") - F.col("c")))
    )
    sides = [F.max(F.when(F.col("i") == i, v)).alias(f"v{i}") for i in range(2 * len(probs))]
    out = found.groupBy("g").agg(F.first("n").alias("n"), *sides)

    def between(i: int, p: float) -> F.Column:
        low, high, at = F.col(f"v{2 * i}"), F.col(f"v{2 * i + 1}"), F.lit(float(p)) * (F.col("n") - 1)
        mixed = (F.ceil(at) - at) * low + (at - F.floor(at)) * high
        return F.when(low == high, low).otherwise(mixed)

    keys = [F.col(f"g.{c}") for c in group]
    return out.select(*keys, "n", *[between(i, p).alias(name) for i, (p, name) in enumerate(zip(probs, names))])
