"""Column expressions for review text: cleaning, tokens, n-grams and complaint words.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen (or, for the higher-order array functions, as interpreted JVM code)
with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that end a URL: every Unicode whitespace character a Python regex
# treats as ``\s`` -- tab to carriage return, the four information separators,
# next-line, and all space, line and paragraph separators (category Z).
_URL_END = r"\t-\r\x{1c}-\x{1f}\x{85}\p{Z}"
URL_PATTERN = rf"(?:http|www)[^{_URL_END}]+"
NON_ALNUM_RUN = r"[^a-z0-9]+"
# The interactive cleaner: a backslash followed by s's, or any single character
# other than a-z, 0-9 and backslash.
LOOSE_PATTERN = r"\\s+|[^a-z0-9\\]"

# A sentence ends after a full stop, exclamation or question mark before white space, and at every line end.
SENTENCE_END = rf"(?<=[.!?])(?=[{_URL_END}])|[\n\r]"

MISSING_TEXT = "nan"


def coerce_text(col: Column) -> Column:
    """A missing text becomes the string 'nan', as a text conversion of a missing value does."""
    return F.coalesce(col.cast("string"), F.lit(MISSING_TEXT))


def clean_text(col: Column) -> Column:
    """Batch cleaning: lower case, URLs dropped, only ASCII letters and digits, single spaces."""
    lowered = F.lower(coerce_text(col))
    no_urls = F.regexp_replace(lowered, URL_PATTERN, " ")
    return F.trim(F.regexp_replace(no_urls, NON_ALNUM_RUN, " "))


def clean_text_loose(col: Column) -> Column:
    """Interactive cleaning as written: each odd character becomes its own space."""
    lowered = F.lower(coerce_text(col))
    return F.trim(F.regexp_replace(lowered, LOOSE_PATTERN, " "))


def clean_sentences(col: Column) -> Column:
    """The sentences of a text in order, each cleaned like a whole text, without empty ones; null for a null text.

    White space ends a URL as well as a sentence, so joined by spaces they give the cleaned text again.
    """
    return F.filter(F.transform(F.split(col, SENTENCE_END), clean_text), lambda s: s != "")


def alnum_runs(col: Column, min_len: int = 2) -> Column:
    """Maximal runs of at least ``min_len`` characters from a-z and 0-9, in text order."""
    return F.regexp_extract_all(col, F.lit(f"[a-z0-9]{{{min_len},}}"), 0)


def space_tokens(col: Column) -> Column:
    """Tokens of a cleaned text split on single spaces (an empty text gives one empty token)."""
    return F.split(col, " ")


def neighbour_pairs(tokens: Column) -> Column:
    """Structs (a, b) of every token and the token after it, in order.

    Built by zipping the array with itself shifted by one, so no lambda refers
    back to the array (which would re-evaluate it per element once inlined).
    """
    zipped = F.arrays_zip(tokens.alias("a"), F.slice(tokens, 2, F.greatest(F.size(tokens), F.lit(0))).alias("b"))
    return F.filter(zipped, lambda p: p["b"].isNotNull())


def adjacent_pairs(tokens: Column) -> Column:
    """Every pair of neighbouring tokens joined by one space, in order."""
    return F.transform(neighbour_pairs(tokens), lambda p: F.concat(p["a"], F.lit(" "), p["b"]))


def unigrams_and_bigrams(tokens: Column) -> Column:
    """All tokens in order, followed by all adjacent pairs in order."""
    return F.concat(tokens, adjacent_pairs(tokens))


def is_digits(col: Column) -> Column:
    return col.rlike("^[0-9]+$")
