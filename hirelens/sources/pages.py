"""Stored search-result pages to raw-posting card rows.

Pages are spread over all cores (each page is parsed independently), parsed
in Arrow batches by ``mapInArrow`` with the standard HTML parser, and the
card rows get their annual pay from the same column expression the rest of
the library uses. Pages whose html is NULL yield no cards; a card without a
non-empty title is dropped but still counts in ``card_pos``.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.pay import parse_pay_text
from hirelens.operators.skills import spread
from hirelens.sources import html_cards

CARD_SCHEMA = (
    "page_id bigint, fetched_at timestamp, card_pos int, job_title string, company string, location string, "
    "salary_text string, description string, url string"
)
CARD_FIELDS = ("card_pos", "job_title", "company", "location", "salary_text", "description", "url")

DEFAULT_SOURCE = "cards"


def _cards_mapper():
    """The per-partition parser. The helper module travels with the task
    (pickled by value), so executors need no copy of this package."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(html_cards)
    extract = html_cards.extract_cards

    def cards_of_batches(batches: Iterator) -> Iterator:
        import pyarrow as pa

        schema = pa.schema(
            [
                ("page_id", pa.int64()),
                ("fetched_at", pa.timestamp("us", "UTC")),
                ("card_pos", pa.int32()),
                ("job_title", pa.string()),
                ("company", pa.string()),
                ("location", pa.string()),
                ("salary_text", pa.string()),
                ("description", pa.string()),
                ("url", pa.string()),
            ]
        )
        for batch in batches:
            cols: dict[str, list] = {name: [] for name in schema.names}
            ids = batch.column("page_id").to_pylist()
            times = batch.column("fetched_at").to_pylist()
            urls = batch.column("url").to_pylist()
            pages = batch.column("html").to_pylist()
            for page_id, fetched_at, url, html in zip(ids, times, urls, pages):
                for card in extract(html, url):
                    cols["page_id"].append(page_id)
                    cols["fetched_at"].append(fetched_at)
                    for name in CARD_FIELDS:
                        cols[name].append(card[name])
            yield pa.RecordBatch.from_pydict(cols, schema=schema)

    return cards_of_batches


def extract_job_cards(pages: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """One row per titled card with parsed annual pay."""
    return timed_job_cards(pages.withColumn("fetched_at", F.lit(None).cast("timestamp")), source).drop("fetched_at")


def timed_job_cards(pages: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """The rows of ``extract_job_cards``, each with the time its page was fetched."""
    cards = spread(pages.select("page_id", "fetched_at", "url", "html")).mapInArrow(_cards_mapper(), CARD_SCHEMA)
    titled = cards.where(F.col("job_title").isNotNull() & (F.col("job_title") != ""))
    lo, hi = parse_pay_text(F.col("salary_text"))
    return titled.select(
        "page_id",
        "fetched_at",
        "card_pos",
        "job_title",
        "company",
        "location",
        "salary_text",
        lo.alias("salary_min"),
        hi.alias("salary_max"),
        "description",
        "url",
        F.lit(source).alias("source"),
    )
