"""Column expressions for cleaning and tokenizing text (all JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words dropped from document and query token lists.
DOCUMENT_STOP_WORDS = ["a", "an", "and", "the", "of", "to", "in", "is"]

# Maximal runs of Unicode letters and digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squish(c) -> Column:
    """Collapse runs of white space to one space and trim the ends; null stays null."""
    return F.trim(F.regexp_replace(col_of(c), r"\s+", " "))


def strip_space(c) -> Column:
    """Trim white space of any script from both ends; the rest stays as written."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


def slugify(c) -> Column:
    """Lowercase; every run of characters other than a-z and 0-9 becomes '-'."""
    return F.regexp_replace(F.lower(col_of(c)), r"[^a-z0-9]+", "-")


def word_tokens(c, stop_words: list[str] | None = None) -> Column:
    """Lowercased word tokens in order, repeats kept; null text gives an empty list."""
    stops = DOCUMENT_STOP_WORDS if stop_words is None else stop_words
    words = F.regexp_extract_all(F.lower(F.coalesce(col_of(c), F.lit(""))),
                                 F.lit(WORD_PATTERN), 0)
    if not stops:
        return words
    stop_array = F.array(*[F.lit(w) for w in stops])
    return F.filter(words, lambda w: ~F.array_contains(stop_array, w))


def ascii_words(c, stop_words: list[str]) -> Column:
    """Lowercase runs of ASCII letters and digits without the given stop words."""
    words = F.regexp_extract_all(F.lower(F.coalesce(col_of(c), F.lit(""))),
                                 F.lit(r"[a-z0-9]+"), 0)
    stop_array = F.array(*[F.lit(w) for w in stop_words])
    return F.filter(words, lambda w: ~F.array_contains(stop_array, w))
