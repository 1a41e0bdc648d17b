"""A forest cut back at a node size, and what cross-validation does with it."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from contrail.operators.forest import Forest, leaf_scores, score_cut_forests

NODE = ("treeID int, nodeData struct<id: int, impurityStats: array<double>, rawCount: bigint, "
        "leftChild: int, rightChild: int>")


def test_nodes_with_fewer_rows_than_the_bound_become_leaves(spark):
    # 100 rows split into 10 and 90; the 90 into 30 and 60.
    tree = [(0, (0, [50.0, 50.0], 100, 1, 2)), (0, (1, [10.0, 0.0], 10, -1, -1)), (0, (2, [40.0, 50.0], 90, 3, 4)),
            (0, (3, [30.0, 0.0], 30, -1, -1)), (0, (4, [10.0, 50.0], 60, -1, -1))]
    cut = leaf_scores(spark.createDataFrame(tree, NODE), [2, 91, 101]).first()
    assert cut["cut_2"] == [[0.0, 0.0, pytest.approx(5 / 6)]]
    assert cut["cut_91"] == [[0.0, pytest.approx(5 / 9), pytest.approx(5 / 9)]]
    assert cut["cut_101"] == [[0.5, 0.5, 0.5]]


def test_an_uncut_forest_gives_the_models_own_scores(spark, scratch_dir):
    rows = spark.range(300).select("id", (F.col("id") % 17).alias("a"), (F.col("id") % 5).alias("b"),
                                   ((F.col("id") % 17 > 8) | (F.col("id") % 11 == 0)).cast("double").alias("y"))
    data = VectorAssembler(inputCols=["a", "b"], outputCol="x").transform(rows)
    model = Forest(numTrees=7, maxDepth=9, featuresCol="x", labelCol="y", seed=3).fit(data)
    own = {r["id"]: r["p"] for r in model.transform(data).select("id", vector_to_array("probability")[1].alias("p")).collect()}
    scored = score_cut_forests(model, data.select("id", "x"), {"whole": 2, "root": 10_000}, f"{scratch_dir}/model")
    found = {(r["candidate"], r["id"]): r["p_complete"] for r in scored.collect()}
    assert len(found) == 600 and all(found["whole", i] == pytest.approx(p) for i, p in own.items())
    assert len({round(found["root", i], 9) for i in own}) == 1
    assert len(model.trees) == 7
