"""Positions and running totals within groups that are too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slices of each group, by the leading bits of its order.
SLICE_BITS = 10


def with_running_totals(rows: DataFrame, group: str, order: str, totals: dict[str, Column]) -> DataFrame:
    """``rows`` with, for each name in ``totals``, the sum over earlier rows of the same group.

    ``order`` is a 64-bit hash column. A group is cut by its leading bits into
    1024 slices; slices are summed first, and each is then ordered in a task of
    its own. ``rows`` is read twice, so pass a scan or a saved table.
    """
    sliced = rows.withColumn("_slice", F.shiftrightunsigned(order, 64 - SLICE_BITS).cast("int"))
    sums = sliced.groupBy(group, "_slice").agg(*[F.sum(value).alias(f"_{name}") for name, value in totals.items()])
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("*", *[F.coalesce(F.sum(f"_{name}").over(before), F.lit(0)).alias(f"_{name}_before")
                                for name in totals])
    within = Window.partitionBy("_group", "_slice").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    placed = sliced.withColumn("_group", F.col(group)).join(
        starts.select(F.col(group).alias("_group"), "_slice", *[f"_{name}_before" for name in totals]),
        ["_group", "_slice"])
    return placed.select(*rows.columns, *[
        (F.coalesce(F.sum(value).over(within), F.lit(0)) + F.col(f"_{name}_before")).alias(name)
        for name, value in totals.items()])
