"""Dictionary-term matching edge cases."""

import pytest
from pyspark.sql import functions as F

from hirelens.functions.matching import matched_positions

TERMS = ["scala", "rust", "excel", "spark", "pyspark", "mysql", "sql", "sql server", "github",
         "github actions", "c++", "go", "nifi"]

CASES = [
    ("Excellent, scalable and trusted", {"scala", "rust", "excel"}),
    ("PySpark on MySQL", {"spark", "pyspark", "mysql"}),
    ("SQL Server and GitHub Actions", {"sql", "sql server", "github", "github actions"}),
    ("C++ developer", set()),
    ("C++17", {"c++"}),
    ("go-to person", {"go"}),
    ("significant problem-solving", {"nifi"}),
    ("ésql", set()),
    ("sql_server", set()),
    ("SQL", {"sql"}),
    ("", set()),
    (None, set()),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_term_matching(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    arr = matched_positions(F.lower(F.col("t")), list(enumerate(TERMS)))
    got = df.select(arr.alias("m")).collect()[0]["m"]
    assert {TERMS[i] for i in got} == expected
