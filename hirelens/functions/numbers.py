"""Exact rounding and ratios.

Percentages are computed with integer arithmetic so that the one-decimal
half-up result is exact for any count, independent of floating-point error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _exact_div(a: Column, b: Column) -> Column:
    """Floor of a / b for non-negative longs, exactly."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def pct_half_up(num: Column, den: Column, places: int = 1) -> Column:
    """100 * num / den rounded half up to ``places`` decimals; NULL when den is 0."""
    scale = 10**places
    n = num.cast("long")
    d = den.cast("long")
    q = _exact_div(n * (200 * scale) + d, d * 2)
    return F.when(d > 0, q.cast("double") / scale)


def pct(num: Column, den: Column) -> Column:
    """100 * num / den unrounded; NULL when den is 0."""
    return F.try_divide(num.cast("double") * 100.0, den.cast("double"))


def money(col: Column) -> Column:
    """Round money half up to a whole number."""
    return F.round(col, 0)


def pct_half_up_sql(num: str, den: str, places: int = 1) -> str:
    """DuckDB text of ``pct_half_up`` (exact integer arithmetic)."""
    scale = 10**places
    return (
        f"CASE WHEN ({den}) > 0 THEN CAST((CAST({num} AS BIGINT) * {200 * scale} + ({den})) // (2 * ({den})) AS DOUBLE)"
        f" / {scale} END"
    )


def pct_sql(num: str, den: str) -> str:
    """DuckDB text of ``pct`` (unrounded, NULL for a zero denominator)."""
    return f"CASE WHEN ({den}) > 0 THEN CAST({num} AS DOUBLE) * 100.0 / ({den}) END"
