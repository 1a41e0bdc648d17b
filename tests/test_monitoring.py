"""Calibration, saved forests and drift. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F


def test_a_forest_read_back_scores_rows_without_an_outcome(spark, scratch_dir):
    from pyspark.ml.feature import VectorAssembler

    from contrail.operators.forest import Forest
    from contrail.operators.recipe import Recipe, encode, fit_recipe
    from contrail.operators.scoring import load_forest, save_forest, score_rows

    rows = [(i, i % 2, "x" if i % 2 else "y", float(i % 7)) for i in range(80)]
    train = spark.createDataFrame(rows, "id long, done int, `a level` string, n double")
    recipe = fit_recipe(train, Recipe("done", ("id",)))
    data = VectorAssembler(inputCols=recipe.features, outputCol="f").transform(encode(train, recipe)).withColumn("y", F.col("done").cast("double"))
    model = Forest(numTrees=5, featuresCol="f", labelCol="y", seed=1).fit(data)
    # The model reads the column that scoring makes.
    model = model.copy().setFeaturesCol("_features")
    save_forest(model, recipe, f"{scratch_dir}/forest")
    new = spark.createDataFrame([(1, "x", 3.0), (2, "y", 3.0), (3, "unseen", 3.0), (4, None, 3.0), (5, "x", float("nan"))],
                                "id long, `a level` string, n double")
    first = {r.id: (r.p_complete, r.predicted) for r in score_rows(new, model, recipe, ("id",)).collect()}
    again = {r.id: (r.p_complete, r.predicted) for r in score_rows(new, *load_forest(spark, f"{scratch_dir}/forest"), ("id",)).collect()}
    assert first == again and first[4] == first[5] == (None, None)
    assert first[1][0] != first[2][0] and first[3] == first[1]  # x is the base level
