"""Forests grown from counts of binned predictors. All rows are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F


def test_one_tree_by_hand():
    from contrail.operators.binned_forest import UNIT, grow_tree, leaf_shares

    # Class 1 lies in bins 2 and 3 of the first predictor; the second says nothing.
    bins = np.array([[0, 1, 2, 3], [0, 1, 0, 1]], np.uint8)
    zeros, ones = np.array([900, 900, 0, 0]), np.array([0, 0, 900, 900])
    tree = grow_tree(bins, zeros, ones, 2, 10, np.random.default_rng(1))
    assert (tree["feature"][0], tree["cut"][0], len(tree["cut"])) == (0, 1, 3)
    parts = [tree[name] for name in ("feature", "cut", "child", "share")]
    assert leaf_shares(bins, *parts).tolist() == [0, 0, UNIT, UNIT]
    assert tree["gains"][0] > 0 and tree["gains"][1] == 0


def test_a_forest_needs_cells_and_not_rows(spark, scratch_dir):
    """300,000 rows in 300 cells: scores are close to the cells' own shares, also after reading back."""
    from contrail.operators.binned_forest import BinnedForest, BinnedForestModel

    rows = spark.range(300_000).select("id", (F.col("id") % 30).cast("double").alias("a"), (F.col("id") % 10).cast("double").alias("b"),
                                       ((F.col("id") % 30 > 17) & (F.xxhash64("id") % 4 != 0)).cast("double").alias("label"))
    data = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(rows)
    model = BinnedForest(40, 1, 10, 5).fit(data)
    model.save(f"{scratch_dir}/forest")
    few = data.where("id < 60")
    scores = [{r.id: r.p for r in m.transform(few).select("id", vector_to_array("probability")[1].alias("p")).collect()}
              for m in (model, BinnedForestModel.load(f"{scratch_dir}/forest"))]
    assert scores[0] == scores[1] and len(scores[0]) == 60
    assert all(scores[0][i] == scores[0][i + 30] == pytest.approx(0.75 if i > 17 else 0.0, abs=0.15) for i in range(30))
    assert model.featureImportances[0] > model.featureImportances[1]


def test_tasks_receive_the_functions_they_run():
    """Executors may have no copy of the package."""
    from pyspark import cloudpickle

    from contrail.operators import binned_forest

    assert b"drawn_ones" in cloudpickle.dumps(binned_forest._grow)


def test_cuts_of_several_folds_equal_quantiles_of_a_plain_sort(spark):
    from contrail.operators.binned_forest import BINS, quantile_cuts

    rows = [(i % 2, [float(i * 37 % 101), float(i % 3)]) for i in range(500)]
    table = spark.createDataFrame(rows, "fold int, v array<double>")
    for k, found in enumerate(quantile_cuts(table, "v", [F.col("fold") != 0, F.col("fold") != 1])):
        for i, cuts in enumerate(found):
            own = sorted(v[i] for fold, v in rows if fold != k)
            assert cuts == sorted({own[max(1, -(-q * len(own) // BINS)) - 1] for q in range(BINS - 1)})


def test_one_walk_serves_every_smallest_node():
    """Where cells end in a cut-back tree equals a walk that stops at its small nodes."""
    from contrail.operators.binned_forest import cut_back, grow_tree, leaf_shares, leaves

    rng = np.random.default_rng(4)
    bins = rng.integers(0, 12, (3, 400)).astype(np.uint8)
    tree = grow_tree(bins, rng.integers(0, 9, 400), rng.integers(0, 9, 400), 2, 1, rng)
    leaf = leaves(bins, tree["feature"], tree["cut"], tree["child"])
    for bound in (2, 21, 40, 10**9):
        child = np.where(tree["size"] < bound, -1, tree["child"])
        walked = leaf_shares(bins, tree["feature"], tree["cut"], child, tree["share"])
        assert (tree["share"][cut_back(tree["child"], tree["size"], bound)][leaf] == walked).all()
