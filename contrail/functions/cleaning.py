"""Cleaning rules that turn raw review field texts into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Verification markers, checked in this order; the first match wins.
NOT_VERIFIED_MARKERS = ("Not Verified", "Unverified")
VERIFIED_MARKERS = ("Trip Verified", "Verified Review")

# A decimal number with nothing else but white space around it.
DECIMAL_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"

# English month names and their three-letter forms, lower case, January first.
MONTHS = ("january", "february", "march", "april", "may", "june", "july",
          "august", "september", "october", "november", "december")
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul",
                       "aug", "sep", "oct", "nov", "dec")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_quotes(c: str | Column) -> Column:
    """Removes every ASCII double quote."""
    return F.regexp_replace(_col(c), '"', "")


def parse_number(c: str | Column) -> Column:
    """Text to double; text that is not a plain decimal number (empty, 'x', 'NaN', '5d') gives null."""
    plain = F.regexp_substr(_col(c), F.lit(DECIMAL_NUMBER))
    return plain.try_cast("double")


def trim_unicode(c: str | Column) -> Column:
    """Trims Unicode white space (tabs, newlines, no-break spaces) at both ends."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def status_part(body: str | Column) -> Column:
    """Raw text before the first '|'; null when the body has no '|'."""
    b = _col(body)
    return F.when(b.contains("|"), F.substring_index(b, "|", 1))


def text_part(body: str | Column) -> Column:
    """Text between the first and any second '|', or the whole body without '|', trimmed.

    Text after a second '|' is dropped.
    """
    b = _col(body)
    parts = F.split(b, r"\|", -1)
    middle = F.when(F.size(parts) >= 2, F.get(parts, 1)).otherwise(b)
    return trim_unicode(middle)


def normalize_status(raw_status: str | Column) -> Column:
    """Maps the raw status text to 'unknown', 'not Verified', 'verified' or itself."""
    s = _col(raw_status)
    not_verified = F.lit(False)
    for m in NOT_VERIFIED_MARKERS:
        not_verified = not_verified | s.contains(m)
    verified = F.lit(False)
    for m in VERIFIED_MARKERS:
        verified = verified | s.contains(m)
    return (F.when(s.isNull(), F.lit("unknown"))
            .when(not_verified, F.lit("not Verified"))
            .when(verified, F.lit("verified"))
            .otherwise(s))


def _month_map() -> Column:
    pairs = []
    for i, (full, short) in enumerate(zip(MONTHS, MONTH_ABBREVIATIONS), start=1):
        pairs += [F.lit(full), F.lit(i)]
        if short != full:
            pairs += [F.lit(short), F.lit(i)]
    return F.create_map(*pairs)


def parse_review_date(c: str | Column) -> Column:
    """Date from text such as '3rd March 2021' or '3rd Mar 2021'.

    Day is the leading digits, month the first space-enclosed word (full or
    three-letter English name, any case), year the trailing digits. Anything
    else, including impossible dates like 31st February, gives null.
    """
    s = _col(c)
    day = F.regexp_extract(s, r"^([0-9]+)", 1)
    month_word = F.lower(F.regexp_extract(s, r" ([a-zA-Z]+) ", 1))
    year = F.regexp_extract(s, r"([0-9]+)$", 1)
    month = F.try_element_at(_month_map(), month_word)
    text = F.concat_ws("-", F.lpad(year, 4, "0"), F.lpad(month.cast("string"), 2, "0"),
                       F.lpad(day, 2, "0"))
    ok = (F.length(day).between(1, 2) & F.length(year).between(1, 4) & month.isNotNull())
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))
