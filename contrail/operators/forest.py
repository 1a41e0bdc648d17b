"""One fitted forest in place of several: its trees cut back at larger node sizes.

A tree that may split nodes of 2 rows holds every tree that stops earlier: a
node with fewer rows than the bound becomes a leaf, and what lies below it is
not used. So a sweep over the smallest node that may split needs one fit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class ForestModel(RandomForestClassificationModel):
    """A fitted forest that doesn't copy its trees into Python.

    Building a model in PySpark reads every attribute but properties, and the
    trees of a forest are a cached attribute: with 1000 trees that takes longer
    than the fit, and holds up all fits that run beside it.
    """

    @property
    def trees(self):
        return RandomForestClassificationModel.trees.func(self)


class Forest(RandomForestClassifier):
    """Spark's random forest classifier, fitted as a ``ForestModel``."""

    def _create_model(self, java_model) -> ForestModel:
        return ForestModel(java_model)


def leaf_scores(nodes: DataFrame, min_nodes: Sequence[int]) -> DataFrame:
    """One row with, for each bound, the probability of class 1 by tree and leaf.

    ``nodes`` is the node table of a saved forest. Column ``cut_<bound>`` is an
    array of trees, each an array over the tree's leaves from left to right. A
    leaf below a node with fewer than ``bound`` rows takes that node's share of
    class 1. The row grows with the forest, not with the table that is scored.
    """
    node = nodes.select("treeID", "nodeData.*")
    parents = node.where("leftChild >= 0").select(
        "treeID", F.explode(F.array("leftChild", "rightChild")).alias("id"), F.col("rawCount").alias("above"))
    share = F.get("impurityStats", F.lit(1)) / F.aggregate("impurityStats", F.lit(0.0), lambda a, b: a + b)
    so_far = Window.partitionBy("treeID").orderBy("id")  # a parent comes before its children, left before right
    leaf = F.col("leftChild") < 0
    cuts = {}
    for bound in min_nodes:
        ends = (leaf | (F.col("rawCount") < bound)) & (F.col("above").isNull() | (F.col("above") >= bound))
        cuts[f"cut_{bound}"] = F.last(F.when(ends, share), ignorenulls=True).over(so_far)
    leaves = node.join(parents, ["treeID", "id"], "left").select("treeID", "id", leaf.alias("leaf"), *[
        c.alias(name) for name, c in cuts.items()]).where("leaf")
    trees = leaves.groupBy("treeID").agg(F.sort_array(F.collect_list(F.struct("id", *cuts))).alias("leaves"))
    forest = trees.agg(F.sort_array(F.collect_list(F.struct("treeID", "leaves"))).alias("trees"))
    return forest.select(*[F.transform("trees", _tree_column(name)).alias(name) for name in cuts])


def _tree_column(name: str):
    return lambda tree: tree["leaves"][name]


def score_cut_forests(model: RandomForestClassificationModel, rows: DataFrame, candidates: dict[str, int],
                      path: str) -> DataFrame:
    """``rows`` once for each candidate, with ``p_complete`` from the forest cut at its node size.

    The model is saved at ``path`` to read its nodes. Scoring is one projection:
    the leaf of each tree, looked up in the one row of ``leaf_scores``.
    """
    model.write().save(path)
    bounds = sorted(set(candidates.values()))
    scores = leaf_scores(rows.sparkSession.read.parquet(f"{path}/data"), bounds).withColumn("_one", F.lit(1))
    reached = model.setLeafCol("_leaf").transform(rows).withColumn("_leaf", vector_to_array("_leaf"))
    found = reached.withColumn("_one", F.lit(1)).join(F.broadcast(scores), "_one")
    scored = found.select(*rows.columns, *[_mean_over_trees(f"cut_{b}").alias(f"cut_{b}") for b in bounds])
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("candidate"), F.col(f"cut_{b}").alias("p_complete"))
                               for name, b in candidates.items()])).alias("_scored")
    return scored.select(*rows.columns, each).select(*rows.columns, "_scored.*")


def _mean_over_trees(cut: str) -> Column:
    """The mean over trees of the value that ``cut`` holds for the leaf reached."""
    chosen = F.zip_with("_leaf", cut, lambda leaf, tree: F.get(tree, leaf.cast("int")))
    return F.aggregate(chosen, F.lit(0.0), lambda a, b: a + b) / F.size("_leaf")
