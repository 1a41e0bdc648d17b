"""Splits and folds on made-up rows."""

from __future__ import annotations


def test_rows_move_to_their_bucket_without_their_digest(spark):
    from contrail.operators.resample import stratified_split

    rows = spark.range(400).selectExpr("id", "cast(id % 3 = 0 as int) as y")
    found = stratified_split(rows, "y", "id")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("AS _key") < plan.index("RepartitionByExpression")  # operators above come first
    assert {(r.y, r["count"]) for r in found.where("split = 'train'").groupBy("y").count().collect()} == {(0, 199), (1, 100)}
