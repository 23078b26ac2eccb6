"""Analysis tables written from the published star, in this and in later sessions."""

import logging
import shutil
import subprocess
import sys
import textwrap
from pathlib import Path

import pytest

from hirelens.plans import  star, warehouse

ROOT = str(Path(__file__).parent.parent)


@pytest.fixture(scope="module")
def data_dir(sf001, tmp_path_factory):
    folder = tmp_path_factory.mktemp("data")
    for name in ("raw_postings", "match_rules", "skill_dictionary", "candidate_profiles"):
        shutil.copy(f"{sf001}/{name}.parquet", folder)
    return str(folder)


def published(spark, data_dir):
    return warehouse.latest_star(spark, warehouse.star_root(spark, data_dir)).version


def test_cleaning_run_logs_its_report(spark, sf001, caplog):
    with caplog.at_level(logging.INFO, "hirelens.star"):
        s = star.star_for(spark, sf001, rebuild=True)
    rows = spark.read.parquet(f"{s.root}/cleaning_report").where("rank <= 20").collect()
    lines = [record.getMessage() for record in caplog.records]
    assert len(lines) == len(rows) > 10
    assert all(any(line.startswith(f"{r.section}: {r.label} {r.value}") for line in lines) for r in rows)
