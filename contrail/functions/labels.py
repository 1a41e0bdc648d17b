"""Sentiment labels derived from a numeric rating."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEGATIVE = "negative"
POSITIVE = "positive"


def sentiment(rating: str | Column, threshold: float = 7.0, inclusive: bool = False) -> Column:
    """'negative' below ``threshold`` (at or below it when ``inclusive``), else 'positive'.

    A null rating gives a null label: there is deliberately no ``otherwise``
    branch, which would put unrated reviews in the positive class.
    """
    r = F.col(rating) if isinstance(rating, str) else rating
    neg = r <= threshold if inclusive else r < threshold
    pos = r > threshold if inclusive else r >= threshold
    return F.when(neg, F.lit(NEGATIVE)).when(pos, F.lit(POSITIVE))
