"""Forests saved together with the recipe that made their features, for scoring new rows."""

from __future__ import annotations

import dataclasses
import json

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.binned_forest import BinnedForestModel
from contrail.operators.recipe import FittedRecipe, Recipe, encode, is_complete

ForestLike = RandomForestClassificationModel | BinnedForestModel


def save_forest(model: ForestLike, recipe: FittedRecipe, path: str) -> None:
    """Write ``model`` and its fitted recipe below ``path``, which must be free."""
    model.save(f"{path}/model")
    text = json.dumps(dataclasses.asdict(recipe) | {"binned": isinstance(model, BinnedForestModel)})
    spark = SparkSession.builder.getOrCreate()
    spark.createDataFrame([(text,)], "recipe string").coalesce(1).write.text(f"{path}/recipe")


def load_forest(spark: SparkSession, path: str) -> tuple[ForestLike, FittedRecipe]:
    """A model and recipe written by ``save_forest``."""
    saved = json.loads(spark.read.text(f"{path}/recipe").first()[0])
    kind = BinnedForestModel if saved.pop("binned") else RandomForestClassificationModel
    plain = {k: tuple(v) if isinstance(v, list) else v for k, v in saved.pop("recipe").items()}
    return kind.load(f"{path}/model"), FittedRecipe(Recipe(**plain), **saved)


def score_rows(rows: DataFrame, model: ForestLike, recipe: FittedRecipe,
               keep: tuple[str, ...]) -> DataFrame:
    """``keep`` columns, ``p_complete`` and ``predicted`` for every row.

    Both are null where a predictor is null or not finite. A category level that
    the recipe didn't learn counts as its column's base level. The outcome isn't
    read, so rows need none.
    """
    encoded = encode(rows.drop(recipe.recipe.outcome), recipe, keep)
    known = encoded.withColumn("_known", is_complete(encoded, recipe.features))
    vectors = VectorAssembler(inputCols=recipe.features, outputCol="_features", handleInvalid="keep").transform(known)
    scored = model.transform(vectors).withColumn(
        "p_complete", F.when(F.col("_known"), vector_to_array("probability")[1]))
    return scored.select(*keep, "p_complete", (F.col("p_complete") >= 0.5).cast("int").alias("predicted"))
