"""Career moves, posted against surveyed pay, and the star of stored result pages, on rows worked by hand."""

import datetime

from hirelens.functions.rules import Rule
from hirelens.operators.moves import career_moves
from hirelens.operators.survey_pay import posted_vs_survey_pay
from hirelens.plans.warehouse import pages_market_refresh


def test_career_moves(spark):
    postings = spark.createDataFrame(
        [(1, "A", 100.0), (2, "A", None), (3, "A", None), (4, "B", 120.0), (5, "B", 140.0), (6, "Other", 500.0),
         (7, "C", 90.0), (8, "D", None)],
        "job_id long, job_category string, salary_avg double",
    )
    tags = spark.createDataFrame(
        [(1, "sql"), (2, "sql"), (3, "sql"), (1, "python"), (4, "sql"), (4, "python"), (5, "python"), (5, "spark"),
         (6, "r"), (8, "r")],
        "job_id long, skill_name string",
    )
    found = {(r.from_category, r.to_category): (r.pay_change, r.skills_to_add) for r in career_moves(postings, tags).collect()}
    assert found == {
        ("A", "B"): (30.0, ["python", "spark"]),
        ("B", "A"): (-30.0, ["sql"]),
        ("A", "C"): (-10.0, []),
        ("C", "A"): (10.0, ["sql", "python"]),
        ("B", "C"): (-40.0, []),
        ("C", "B"): (40.0, ["python", "spark", "sql"]),
    }
    assert career_moves(postings.limit(0), tags.limit(0)).count() == 0


def test_posted_vs_survey_pay(spark):
    postings = spark.createDataFrame(
        [("Analyst", 10.0), ("Analyst", 40.0), ("Analyst", None), ("Engineer", 70.0), ("Writer", None)],
        "job_category string, salary_avg double",
    )
    survey = spark.createDataFrame(
        [(" Data ANALYST", 20), (" Data ANALYST", 20), ("Analyst", 50), ("Chef", 0)], "job_title string, salary_in_usd long"
    )
    rules = [Rule(1, "Analyst", ("analyst",))]
    found = sorted(tuple(r) for r in posted_vs_survey_pay(postings, survey, rules).collect())
    assert found == [
        ("Analyst", 2, 25.0, 3, 20.0, 1.25),
        ("Engineer", 1, 70.0, 0, None, None),
        ("Other", 0, None, 1, 0.0, None),
    ]


def card(title: str, company: str, text: str) -> str:
    return (
        f'<div class="job_seen_beacon"><h2 class="jobTitle"><a href="/job">{title}</a></h2>'
        f'<span class="css-63koeb">{company}</span><div class="css-1p0sjhy">Dublin</div>'
        f'<div class="css-9446fg">{text}</div></div>'
    )


def test_pages_market_refresh(spark, sf001, scratch_dir):
    """The earliest fetched page's copy of a card stays, whatever the page's number."""
    for name in ("match_rules", "skill_dictionary"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{scratch_dir}/{name}.parquet")
    day = datetime.datetime(2026, 1, 1)
    later, url = day + datetime.timedelta(days=1), "https://jobs.example/search"
    pages = [  # made up for this test
        (1, url, later, card("Data Analyst", "Acme", "later copy") + card("Data Engineer", "Acme", "python and sql")),
        (2, url, day, card("DATA", "Acme", "no skill here") + card("Data Analyst ", "Acme", "sql")),
        (3, url, day, None),
        (4, url, day, "<html>no cards</html>"),
    ]
    spark.createDataFrame(pages, "page_id long, url string, fetched_at timestamp, html string").write.parquet(
        f"{scratch_dir}/result_pages.parquet"
    )
    for _ in range(2):  # a rerun gives the same rows
        rows = pages_market_refresh(spark, scratch_dir).orderBy("job_id").collect()
        assert [(r.job_id, r.job_title, r.description, r.skill_count) for r in rows] == [
            (1, "DATA", "no skill here", 0),
            (2, "Data Analyst", "sql", 1),
            (3, "Data Engineer", "python and sql", 2),
        ]
        assert {(r.source, r.date_posted) for r in rows} == {("cards", None)}
