"""Word tokens, n-grams and text predicates as Spark column expressions.

Tokens follow a word-boundary rule close to Unicode's: a token is a maximal
run of pieces, where a piece is letters and combining marks (optionally joined
by a single ``'``, ``’`` or ``.`` between letters), digits (optionally joined
by a single ``'``, ``’``, ``.`` or ``,`` between digits), or ``_``. Everything
else separates tokens and is dropped. Text is lower-cased first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The loops are possessive: Java's regex engine would otherwise keep a
# backtracking frame per repeat and overflow the stack on very long tokens.
TOKEN_PATTERN = (
    r"(?:[\p{L}\p{M}]+(?:['’.][\p{L}\p{M}]+)*+"
    r"|\p{Nd}+(?:['’.,]\p{Nd}+)*+"
    r"|_)++"
)

# The same rule for engines without possessive quantifiers (RE2, used by DuckDB).
TOKEN_PATTERN_RE2 = TOKEN_PATTERN.replace("*+", "*").replace("++", "+")

DIGIT_PATTERN = r"\p{Nd}"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_tokens(text: str | Column) -> Column:
    """Array of lower-cased word tokens of ``text``; empty for null or empty text."""
    tokens = F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)
    return F.coalesce(tokens, F.array().cast("array<string>"))


def ngram_structs(tokens: str | Column, n: int) -> Column:
    """Array of ``struct(position, ngram)`` for every window of ``n`` tokens.

    ``position`` is the 1-based position of the window's first token; a row of
    ``t`` tokens gives ``max(0, t - n + 1)`` windows.
    """
    t = _col(tokens)
    windows = F.transform(
        F.sequence(F.lit(1), F.size(t) - F.lit(n - 1)),
        lambda i: F.struct(i.alias("position"),
                           F.array_join(F.slice(t, i, n), " ").alias("ngram")),
    )
    # sequence(1, 0) counts down to [1, 0], so short rows need a guard.
    empty = F.array().cast("array<struct<position:int,ngram:string>>")
    return F.when(F.size(t) >= n, windows).otherwise(empty)


def has_digit(term: str | Column) -> Column:
    """True when the term contains any Unicode decimal digit."""
    return _col(term).rlike(DIGIT_PATTERN)


def mentions(text: str | Column, phrase: str) -> Column:
    """Case-insensitive (Unicode) substring test with no word boundary."""
    quoted = phrase.replace("\\E", "\\E\\\\E\\Q")
    return F.coalesce(_col(text).rlike("(?iu)\\Q" + quoted + "\\E"), F.lit(False))
