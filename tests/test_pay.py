"""Free-text and structured pay."""

import pytest
from pyspark.sql import functions as F

from hirelens.functions.pay import dollar_range_label, parse_pay_text, period_factor

TEXT_CASES = [
    ("€35,000 - €45,000 a year", 35000.0, 45000.0),
    ("€20 an hour", 41600.0, 41600.0),
    ("€400 - €500 a day", 104000.0, 130000.0),
    ("€3,000 a month", 36000.0, 36000.0),
    ("€700 a week", 36400.0, 36400.0),
    ("€400 daily", 400.0, 400.0),
    ("€35k", 35.0, 35.0),
    ("Competitive", None, None),
    ("", None, None),
    (None, None, None),
    ("€35,000 p.a.", 35000.0, 35000.0),
    ("EUR 50 - 40 per hour", 104000.0, 83200.0),
]


@pytest.mark.parametrize("text,lo,hi", TEXT_CASES)
def test_parse_pay_text(spark, text, lo, hi):
    df = spark.createDataFrame([(text,)], "t string")
    a, b = parse_pay_text(F.col("t"))
    row = df.select(a.alias("a"), b.alias("b")).collect()[0]
    assert (row["a"], row["b"]) == (lo, hi)


@pytest.mark.parametrize(
    "period,factor",
    [("HOURLY", 2080), ("hourly", 2080), ("MONTHLY", 12), ("BIWEEKLY", 52), ("WEEKLY", 52), ("YEARLY", 1), (None, 1), ("Yearly ", 1)],
)
def test_period_factor(spark, period, factor):
    df = spark.createDataFrame([(period,)], "p string")
    assert df.select(period_factor(F.col("p"))).collect()[0][0] == factor


def test_dollar_label_rounds_half_even(spark):
    df = spark.createDataFrame([(41600.0, 62400.5), (2.5, None)], "a double, b double")
    got = [r[0] for r in df.select(dollar_range_label(F.col("a"), F.col("b"))).collect()]
    assert got == ["$41,600 - $62,400/year", None]
