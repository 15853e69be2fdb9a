"""Regex and tokenising expressions.

Spark's ``rlike`` finds a match anywhere; the jobs here need whole-text
matches, so patterns are anchored with ``\\A`` and ``\\z``. The ``(?d)`` flag
(UNIX_LINES) makes ``.`` stop only at ``\\n``, as in most regex dialects, so a
carriage return inside a line is an ordinary character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as most tools define it: ASCII blanks plus the Unicode spaces.
WHITESPACE_CLASS = r"[\s\x1c-\x1f\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def anchored(regex: str) -> str:
    """A Java pattern that matches only when ``regex`` covers the whole text."""
    return r"(?d)\A(?:" + regex + r")\z"


def full_match(col: Column, regex: str) -> Column:
    """True when ``regex`` matches ``col`` from its first to its last character."""
    return col.rlike(anchored(regex))


def literal_regex(text: str) -> str:
    """A Java regex matching ``text`` literally."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def split_literal(col: Column, sep: str, limit: int = -1) -> Column:
    """Split on a literal separator (``split`` itself takes a regex)."""
    return F.split(col, literal_regex(sep), limit)


def whitespace_tokens(col: Column) -> Column:
    """Tokens between runs of white space; no empty tokens."""
    return F.filter(F.split(col, WHITESPACE_CLASS + "+"), lambda t: t != F.lit(""))


def comma_tokens(col: Column) -> Column:
    """Comma-separated tokens with trailing empty tokens removed.

    ``a,,b,,`` gives ``a``, the empty token and ``b``; an empty text (or one of
    only commas) gives no tokens.
    """
    trimmed = F.regexp_replace(col, r",+\z", "")
    return F.when(trimmed == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, ",", -1))

