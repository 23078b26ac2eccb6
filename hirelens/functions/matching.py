"""Dictionary-term matching against lower-cased text.

Rule: a term of three characters or fewer must sit on a word boundary at both
ends; a longer term is a plain substring (so ``excel`` is found in
"excellent"). A word character is a Unicode letter, a decimal digit or the
underscore. A boundary is a change between a word character and anything else
(including the start or end of the text), so ``c++`` matches only when a word
character follows it.

The match is one map-side expression per row: an array of ``CASE WHEN`` tests,
one per term, each a JVM substring search, with the boundary regex evaluated
only after the cheap substring test has passed. No Python runs per row.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Terms longer than this match as plain substrings.
SHORT_TERM_MAX = 3

# Word characters for boundary tests: letters, decimal digits, underscore.
WORD_CLASS = r"[\p{L}\p{Nd}_]"

# Terms per array expression; keeps generated methods small for big dictionaries.
CHUNK = 64


def is_word_char(ch: str) -> bool:
    cat = unicodedata.category(ch)
    return ch == "_" or cat.startswith("L") or cat == "Nd"


def boundary_pattern(term: str) -> str:
    """Java regex that finds ``term`` with a word boundary at both ends."""
    before = f"(?<!{WORD_CLASS})" if is_word_char(term[0]) else f"(?<={WORD_CLASS})"
    after = f"(?!{WORD_CLASS})" if is_word_char(term[-1]) else f"(?={WORD_CLASS})"
    return before + re.sub(r"([\\.^$|?*+()\[\]{}])", r"\\\1", term) + after


def term_test(text: Column, term: str) -> Column:
    """Boolean column: does lower-cased ``text`` match ``term``?"""
    found = text.contains(term)
    if len(term) <= SHORT_TERM_MAX:
        return found & text.rlike(boundary_pattern(term))
    return found


def matched_positions(text: Column, terms: Sequence[tuple[int, str]]) -> Column:
    """Array of the positions of all terms that ``text`` matches, in term order.

    ``terms`` is a sequence of ``(position, term)``; NULL text gives an empty
    array. Every overlapping term fires on its own.
    """
    safe = F.coalesce(text, F.lit(""))
    chunks = []
    for i in range(0, len(terms), CHUNK):
        part = terms[i : i + CHUNK]
        chunks.append(
            F.array_compact(
                F.array(*[F.when(term_test(safe, t), F.lit(p)) for p, t in part])
            )
        )
    if not chunks:
        return F.array().cast("array<int>")
    return chunks[0] if len(chunks) == 1 else F.concat(*chunks)


def posting_text(title: Column, description: Column) -> Column:
    """The text a posting is matched on: title, one space, description."""
    return F.lower(
        F.concat(F.coalesce(title, F.lit("")), F.lit(" "), F.coalesce(description, F.lit("")))
    )
