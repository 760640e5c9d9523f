"""Text column expressions for headline scoring (built-in functions only)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.split() treats as white space: the Unicode
# White_Space set plus the ASCII file, group, record and unit separators.
WHITESPACE_RUN = (r"[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                  r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+")

# Leading or trailing ASCII punctuation (the POSIX punctuation class).
EDGE_PUNCTUATION = r"^\p{Punct}+|\p{Punct}+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edge_punctuation(tok: Column) -> Column:
    """Strip edge ASCII punctuation unless fewer than three characters would remain."""
    stripped = F.regexp_replace(tok, EDGE_PUNCTUATION, "")
    return F.when(F.length(stripped) < 3, tok).otherwise(stripped)


def headline_tokens(text) -> Column:
    """Tokens of a headline: split on white space, edge punctuation stripped,
    one-character tokens dropped. Null text gives an empty array."""
    parts = F.split(F.coalesce(_col(text), F.lit("")), WHITESPACE_RUN)
    cleaned = F.transform(parts, strip_edge_punctuation)
    return F.filter(cleaned, lambda t: F.length(t) > 1)


def is_upper(tok: Column) -> Column:
    """True when the token has a cased letter and no lower-case letter."""
    return (tok == F.upper(tok)) & (tok != F.lower(tok))


def char_count(text, ch: str) -> Column:
    t = F.coalesce(_col(text), F.lit(""))
    return F.length(t) - F.length(F.replace(t, F.lit(ch), F.lit("")))
