"""Column expressions for text: stripping, normalising, splitting and tokenising.

All of them stay inside the JVM (no Python per row) so they compile into
whole-stage code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace sees it: ASCII controls, separators of
# category Z, the information separators 0x1c-0x1f and NEL.
WS_CLASS = r"[\s\p{Z}\x{1c}-\x{1f}\x{85}]"
# A word character: Unicode letter, number or underscore.
WORD_CLASS = r"[\p{L}\p{N}_]"
TOKEN_REGEX = WORD_CLASS + "+"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip(col) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_c(col), f"^{WS_CLASS}+|{WS_CLASS}+$", "")


def normalise_query(col) -> Column:
    """Strip, collapse inner white space to one space and lower-case; null becomes ''."""
    s = F.coalesce(_c(col), F.lit(""))
    return F.lower(F.regexp_replace(strip(s), f"{WS_CLASS}+", " "))


def split_words(col) -> Column:
    """Split on runs of white space, like Python's ``str.split()``; '' gives []."""
    s = strip(F.coalesce(_c(col), F.lit("")))
    return F.when(s == "", F.array().cast("array<string>")).otherwise(F.split(s, f"{WS_CLASS}+"))


def tokens(col) -> Column:
    """Maximal runs of letters, digits and '_' in the lower-cased text."""
    return F.regexp_extract_all(F.lower(F.coalesce(_c(col), F.lit(""))), F.lit(TOKEN_REGEX), 0)


def is_operator(col) -> Column:
    """Boolean query operators: AND, OR, NOT in all upper or all lower case."""
    return _c(col).isin("AND", "OR", "NOT", "and", "or", "not")


def wildcard_regex(word) -> Column:
    """Anchored regex for a lower-cased wildcard word: '*' matches word characters.

    Every other character is literal; ``\\Q..\\E`` quoting keeps the pattern
    in the JVM without a Python escape function.
    """
    w = F.lower(_c(word))
    w = F.replace(w, F.lit("\\E"), F.lit("\\E\\\\E\\Q"))
    w = F.replace(w, F.lit("*"), F.lit("\\E" + WORD_CLASS + "*\\Q"))
    return F.concat(F.lit("^\\Q"), w, F.lit("\\E$"))


def code_points(col) -> Column:
    """Length in Unicode code points."""
    return F.length(_c(col))
