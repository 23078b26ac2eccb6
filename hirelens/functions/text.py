"""Text cleanup expressions: missing-value tokens and Unicode white space."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: the ASCII controls TAB, LF, VT, FF, CR,
# then NEL, and every space separator (Zs), line separator (Zl) and paragraph
# separator (Zp). Trimmed from both ends of text fields.
WHITE_SPACE = (
    "\t\n\u000b\u000c\r\u0085"
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Field values that mean "missing" in postings files.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")


def null_if_token(col: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """NULL when the whole field equals one of ``tokens``, else the field."""
    return F.when(col.isin(list(tokens)), F.lit(None).cast("string")).otherwise(col)


def strip_space(col: Column) -> Column:
    """Remove Unicode white space from both ends (JVM-side, no regex)."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def empty_to_null(col: Column) -> Column:
    """NULL for the empty string."""
    return F.nullif(col, F.lit(""))


def nan_to_null(col: Column) -> Column:
    """NULL for a floating-point NaN (ANSI casts keep NaN as a value)."""
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)
