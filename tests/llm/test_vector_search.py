"""How blocks of queries meet the trees of a vector search."""

from __future__ import annotations

from pyspark.sql import functions as F


def test_query_blocks_are_never_gathered_for_a_broadcast(spark):
    from contrail.llm.vector_search import top_k

    rows = spark.range(60).select(F.col("id").alias("vec_id"), F.array(*[
        (F.col("id") * i % 7 / 7).cast("float") for i in (1, 2, 3)]).alias("embedding"))
    found = top_k(rows, F.col("vec_id") % 20 == 0, k=5)
    assert found.count() == 15
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
