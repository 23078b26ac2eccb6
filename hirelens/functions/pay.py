"""Pay expressions: period factors, free-text pay labels, pay labels.

Constants here fix the annualization the published analyses use:
hours are 40 a week for 52 weeks (2080), working days 5 a week (260).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Structured pay periods: (substring of upper-cased period, factor to a year),
# tried in this order; anything else counts as yearly.
PERIOD_FACTORS = (("HOUR", 2080), ("MONTH", 12), ("WEEK", 52))

# Free-text pay labels: (substring of lower-cased text, factor), in this order.
TEXT_FACTORS = (("hour", 2080), ("day", 260), ("month", 12), ("week", 52))

# Removed from free-text pay before reading numbers.
TEXT_NOISE = (",", "€", "eur")

# A run of digits and dots that reads as a decimal number.
DECIMAL_RUN = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def period_factor(period: Column, factors=PERIOD_FACTORS) -> Column:
    """Yearly multiplier for a structured pay period (NULL period is yearly)."""
    up = F.upper(F.coalesce(period, F.lit("")))
    expr = None
    for key, factor in factors:
        cond = up.contains(key)
        expr = F.when(cond, F.lit(factor)) if expr is None else expr.when(cond, F.lit(factor))
    return expr.otherwise(F.lit(1)).cast("double")


def parse_pay_text(text: Column) -> tuple[Column, Column]:
    """Annual (minimum, maximum) from a free-text pay label.

    The first two numbers found are minimum and maximum as written (not
    sorted); a single number is both. Runs like "." that are not numbers are
    skipped, so a label such as "35,000 p.a." still yields 35000.
    """
    t = F.lower(text)
    for noise in TEXT_NOISE:
        t = F.replace(t, F.lit(noise), F.lit(""))
    factor = None
    for key, value in TEXT_FACTORS:
        cond = t.contains(key)
        factor = F.when(cond, F.lit(value)) if factor is None else factor.when(cond, F.lit(value))
    factor = factor.otherwise(F.lit(1)).cast("double")
    runs = F.regexp_extract_all(t, F.lit(r"[0-9.]+"), 0)
    numbers = F.transform(
        F.filter(runs, lambda r: r.rlike(DECIMAL_RUN)), lambda r: r.cast("double")
    )
    first = F.get(numbers, 0)
    second = F.coalesce(F.get(numbers, 1), first)
    return first * factor, second * factor


def dollar_range_label(lo: Column, hi: Column) -> Column:
    """'$41,600 - $62,400/year' when both bounds are present, else NULL."""
    return F.when(
        lo.isNotNull() & hi.isNotNull(),
        F.concat(
            F.lit("$"), F.format_number(lo, 0), F.lit(" - $"), F.format_number(hi, 0), F.lit("/year")
        ),
    )


def survey_pay_label(usd: Column) -> Column:
    """'$90,000/year (USD)'."""
    return F.concat(F.lit("$"), F.format_number(usd, 0), F.lit("/year (USD)"))
