"""Top-k per group, with ties or exact, and ordered rank columns.

Both forms filter on a ranking window with a literal bound, which Spark plans
as a WindowGroupLimit: every map task keeps only its local top k (plus ties)
per group before the shuffle, so a group that holds most rows never reaches a
single task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _window(group: Sequence[str], order: Sequence[Column]):
    w = Window.partitionBy(*group) if group else Window.partitionBy()
    return w.orderBy(*order)


def top_k_with_ties(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str | None = None) -> DataFrame:
    """Rows whose rank (1 + rows strictly ahead in ``order``) is at most ``k``.

    May return more than ``k`` rows per group when there are ties at the cut.
    """
    name = rank_col or "_rank"
    out = df.withColumn(name, F.rank().over(_window(group, order))).filter(F.col(name) <= k)
    return out if rank_col else out.drop(name)


def top_k_exact(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                rank_col: str | None = None) -> DataFrame:
    """At most ``k`` rows per group; ``order`` must be a total order for repeatability."""
    name = rank_col or "_rank"
    out = df.withColumn(name, F.row_number().over(_window(group, order))).filter(F.col(name) <= k)
    return out if rank_col else out.drop(name)


def with_row_rank(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                  rank_col: str = "rank") -> DataFrame:
    """Adds a 1-based position within each group under a total ``order``."""
    return df.withColumn(rank_col, F.row_number().over(_window(group, order)))
