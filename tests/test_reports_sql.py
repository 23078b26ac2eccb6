"""Every report equals its DuckDB reference SQL over the same tables."""

import pytest
from compare import diff, duck_connection
from report_sql import REPORT_SQL


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_report_matches_sql_sf001(spark, sf001, name):
    fn, sql = REPORT_SQL[name]
    assert diff(fn(spark, sf001), duck_connection(sf001), sql) is None


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_report_matches_sql_odd_rows(spark, odd_dir, name):
    fn, sql = REPORT_SQL[name]
    assert diff(fn(spark, odd_dir), duck_connection(odd_dir), sql) is None
