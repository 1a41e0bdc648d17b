"""Numeric column expressions with IEEE semantics for logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_offset(c: str | Column, offset: float = 0.0) -> Column:
    """Natural log of ``c + offset`` as a double.

    Spark's ``ln`` returns null for zero and negative input; this returns
    ``-Infinity`` for zero and ``NaN`` below zero so that such rows stay visible
    to non-finite checks. Null input stays null.
    """
    x = (F.col(c) if isinstance(c, str) else c).cast("double") + F.lit(float(offset))
    return (F.when(x > 0, F.ln(x))
            .when(x == 0, F.lit(float("-inf")))
            .when(x < 0, F.lit(float("nan")))
            .when(F.isnan(x), F.lit(float("nan"))))


def is_finite(c: str | Column) -> Column:
    """True for a finite double, false for +-Infinity and NaN, null for null."""
    x = F.col(c) if isinstance(c, str) else c
    return ~(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))


def is_nonfinite(c: str | Column) -> Column:
    """True for +-Infinity or NaN; null input gives false."""
    x = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(False))
