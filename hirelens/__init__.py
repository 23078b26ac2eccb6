"""hirelens: job-market analytics on Apache Spark.

The library turns raw job postings (a postings feed with a salary side table,
a salary survey, stored search-result pages, or an already unified raw file)
into a cleaned, skill-tagged star schema, and answers questions about skill
demand, pay, employers and how well a candidate's skills fit the market.

Every operator is a lazy ``DataFrame -> DataFrame`` function; nothing is
collected to the driver except small configuration tables (rules, the skill
dictionary) that are compiled into column expressions.

Subpackages:

- ``functions``: column-expression helpers (text, rules, pay, matching, ids).
- ``sources``: readers and writers (tables, CSV, dictionary, feed, pages).
- ``operators``: cleaning, skill tagging, star-schema and analytics operators.
- ``plans``: whole jobs wired from operators (star build, export, refresh).
- ``streaming``: Structured Streaming versions of ingest and cleaning.
"""

__version__ = "0.1.0"
