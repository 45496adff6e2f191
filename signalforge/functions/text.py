"""Text helpers that follow Python's string semantics with built-in Spark expressions."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=1)
def python_whitespace() -> str:
    """The characters Python's ``str.strip()`` removes (29 of them), derived from ``str.isspace``."""
    return "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def py_strip(col: Column | str) -> Column:
    """``str.strip()``: Spark's ``trim`` only removes spaces, so strip the full Python set."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(python_whitespace()))


def has_visible_text(col: Column | str) -> Column:
    """True when the text is non-null and holds a character that is not Python white space."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (py_strip(c) != F.lit(""))


# The cashtag rule: a dollar sign and one to five upper-case letters, first match, no word boundary.
CASHTAG_PATTERN = r"\$([A-Z]{1,5})"


def first_cashtag(text: Column | str) -> Column:
    """The first cashtag's symbol, or null when the text has none (or is null): one regex pass, as
    ``regexp_substr`` is null without a match."""
    c = F.col(text) if isinstance(text, str) else text
    return F.substring(F.regexp_substr(c, F.lit(CASHTAG_PATTERN)), 2, 5)


# Default token counter: maximal runs of characters other than space, tab, newline, carriage return.
TOKEN_PATTERN = r"[^ \t\n\r]+"


def whitespace_token_count(text: Column | str) -> Column:
    """Number of maximal runs of non-separator characters; 0 for an empty text."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_count(c, F.lit(TOKEN_PATTERN)).cast("bigint")
