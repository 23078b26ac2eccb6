"""Card extraction from stored result pages."""

from hirelens import schemas
from hirelens.sources.html_cards import extract_cards, parse_selector, select
from hirelens.sources.pages import extract_job_cards

# Made-up result pages for the test: one with primary card markup, a script
# holding card markup, an unclosed <p>, entities and both link forms.
PRIMARY = """<html><head><script>var t='<div class="job_seen_beacon"><h2 class="jobTitle"><a>Fake</a></h2></div>';</script>
<style>.x{}</style></head><body>
<div class="job_seen_beacon cardOutline"><p><h2 class="jobTitle css-1"><a href="/rc/clk?jk=1"><span> Data  Analyst </span></a></h2>
<span class="css-63koeb x">Acme &amp; Co</span><div class="css-1p0sjhy">Dublin</div>
<div class="salary-snippet-container"><div>€35,000 p.a.</div></div><div class="css-9446fg"><ul><li>SQL</li><li>Python</li></ul></div></div>
<div class="job_seen_beacon"><span class="css-63koeb">No Title Ltd</span></div>
<div class="job_seen_beacon"><h2 class="jobTitle"><a href="https://elsewhere.test/job/9">ML Engineer</a></h2>
<div class="salary-snippet-container">Competitive</div></div>
<footer>unclosed
</body></html>"""

FALLBACK = """<html><body><div class="jobsearch-ResultsList">
<div class="result"><a data-jk="abc" href="/view/abc"><span>BI Developer</span></a>
<span data-testid="company-name">Beta</span><div data-testid="text-location">Cork</div>
<div data-testid="attribute_snippet_testid">€20 an hour</div><ul><li>Tableau</li></ul></div>
<section><div class="result"><a data-jk="no">Nested, not a child</a></div></section>
</div></body></html>"""

NONE = """<html><body><ul class="jobsearch-ResultsList"><li><div class="result"><a data-jk="x">X</a></div></li></ul></body></html>"""


def test_selector_forms():
    assert parse_selector("div.a > div") == [("div", ("a",), ()), ">", ("div", (), ())]
    assert parse_selector("[data-testid='company-name']") == [(None, (), (("data-testid", "company-name"),))]
    assert parse_selector("a[data-jk]") == [("a", (), (("data-jk", None),))]


def test_primary_cards():
    cards = extract_cards(PRIMARY, "https://jobs.example.test/jobs?q=x")
    assert [c["card_pos"] for c in cards] == [1, 2, 3]
    first, untitled, third = cards
    assert first["job_title"] == "Data  Analyst"
    assert first["company"] == "Acme & Co"
    assert first["location"] == "Dublin"
    assert first["salary_text"] == "€35,000 p.a."
    assert first["description"] == "SQLPython"
    assert first["url"] == "https://jobs.example.test/rc/clk?jk=1"
    assert untitled["job_title"] is None and untitled["company"] == "No Title Ltd"
    assert third["url"] == "https://elsewhere.test/job/9"
    assert third["company"] is None and third["salary_text"] == "Competitive"


def test_fallback_cards_are_direct_children_only():
    cards = extract_cards(FALLBACK, "https://jobs.example.test/x")
    assert len(cards) == 1
    c = cards[0]
    assert (c["job_title"], c["company"], c["location"], c["salary_text"], c["description"], c["url"]) == (
        "BI Developer", "Beta", "Cork", "€20 an hour", "Tableau", "https://jobs.example.test/view/abc")


def test_no_cards_and_null_page():
    assert extract_cards(NONE, "https://a.test/") == []
    assert extract_cards(None, "https://a.test/") == []
    assert select(extract_cards.__globals__["parse_html"]("<div><p>a<div>b</div></div>"), "p div")


def test_spark_job(spark):
    pages = spark.createDataFrame(
        [(1, "https://jobs.example.test/jobs", None, PRIMARY), (2, "https://jobs.example.test/j", None, FALLBACK),
         (3, "https://jobs.example.test/k", None, None)],
        schemas.RESULT_PAGES,
    )
    rows = sorted(tuple(r) for r in extract_job_cards(pages).select(
        "page_id", "card_pos", "salary_min", "salary_max", "source").collect())
    assert rows == [(1, 1, 35000.0, 35000.0, "cards"), (1, 3, None, None, "cards"), (2, 1, 41600.0, 41600.0, "cards")]


def test_text_keeps_blanks_around_a_stray_bracket():
    from hirelens.sources.html_cards import parse_html

    assert parse_html("<p> 3 < 5 years </p>").text() == "3 < 5 years"
    assert parse_html("<p>one <!-- x --> two</p>").text() == "onetwo"
