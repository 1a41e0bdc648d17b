"""Values of a group for each of its rows, where one group may hold much of the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A group with more than one row in so many is heavy; there are fewer such groups than this.
HEAVY = 1000


def with_group_values(rows: DataFrame, key: list[str], values: dict[str, Column]) -> DataFrame:
    """``rows`` with the aggregates ``values`` of all rows that share ``key``; nulls are equal.

    Groups are summed before the shuffle. Heavy ones, fewer than ``HEAVY``, are
    sent to the rows; only the others are joined by a shuffle, so no task gets a
    heavy group. ``rows`` is read three times: pass a scan or a saved table.
    """
    keyed = rows.withColumn("_key", F.struct(*key))
    groups = keyed.groupBy("_key").agg(F.count("*").alias("_rows"), *[v.alias(name) for name, v in values.items()])
    total = rows.count()
    heavy = F.col("_rows") * HEAVY > total
    few = F.broadcast(groups.where(heavy))
    rest = keyed.join(few.select("_key"), "_key", "left_anti").join(groups.where(~heavy), "_key")
    columns = [*rows.columns, *values]
    return keyed.join(few, "_key").select(*columns).unionByName(rest.select(*columns))
