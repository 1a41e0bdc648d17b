"""Feature recipes: column roles, category indicators and log steps.

A recipe names the outcome and the id columns; every other column is a
predictor. Fitting a recipe learns the levels of each string predictor from
the training rows (a small aggregate; only the level lists reach the driver).
Encoding is then a single projection: each non-base level becomes a named
0/1 column ``<column>_<level>``, so later steps can drop single indicators by
name, and a level never seen in training encodes as the base level.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.numeric import is_finite, log_offset


@dataclass(frozen=True)
class Recipe:
    outcome: str
    ids: tuple[str, ...]
    log_columns: tuple[str, ...] = ()
    log_offset: float = 0.5
    drop_features: tuple[str, ...] = ()
    double_columns: tuple[str, ...] = ()


@dataclass
class FittedRecipe:
    recipe: Recipe
    predictor_order: list[str]
    levels: dict[str, list[str]] = field(default_factory=dict)

    @property
    def features(self) -> list[str]:
        """Encoded predictor names: other predictors in table order, then indicators."""
        plain = [c for c in self.predictor_order if c not in self.levels]
        dummies = [f"{c}_{lv}" for c in self.predictor_order if c in self.levels
                   for lv in self.levels[c][1:]]
        return [f for f in plain + dummies if f not in self.recipe.drop_features]


def predictors(df: DataFrame, recipe: Recipe) -> list[str]:
    return [c for c in df.columns if c != recipe.outcome and c not in recipe.ids]


def fit_recipe(train: DataFrame, recipe: Recipe) -> FittedRecipe:
    """Learns category levels (sorted by code point; the first is the base)."""
    preds = predictors(train, recipe)
    strings = [c for c in preds if isinstance(train.schema[c].dataType, T.StringType)]
    levels: dict[str, list[str]] = {c: [] for c in strings}
    if strings:
        long = train.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in strings])).alias("_cv"))
        distinct = long.select("_cv.c", "_cv.v").where(F.col("v").isNotNull()).distinct()
        for r in distinct.collect():
            levels[r["c"]].append(r["v"])
        for c in levels:
            levels[c].sort()
    return FittedRecipe(recipe, preds, levels)


def fit_outside_folds(data: DataFrame, recipe: Recipe, fold: str, folds: Sequence[int]) -> dict[int, FittedRecipe]:
    """For each fold, the recipe fitted on all rows outside it; one pass over ``data`` serves all."""
    preds = predictors(data.drop(fold), recipe)
    strings = [c for c in preds if isinstance(data.schema[c].dataType, T.StringType)]
    seen: list[tuple] = []
    if strings:
        seen = data.select(fold, F.explode(F.array(*[
            F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in strings])).alias("_cv")).where(
            F.col("_cv.v").isNotNull()).select("_cv.c", "_cv.v", fold).distinct().collect()
    return {k: FittedRecipe(recipe, preds, {c: sorted({v for own, v, at in seen if own == c and at != k}) for c in strings})
            for k in folds}


def encode(df: DataFrame, fitted: FittedRecipe, keep: tuple[str, ...] = ()) -> DataFrame:
    """Projects ``keep`` columns, the outcome (where the rows have one) and the encoded predictors."""
    r = fitted.recipe
    exprs = {}
    for c in fitted.predictor_order:
        if c in fitted.levels:
            for lv in fitted.levels[c][1:]:
                exprs[f"{c}_{lv}"] = (F.when(F.col(c).isNull(), F.lit(None).cast("int"))
                                      .when(F.col(c) == lv, F.lit(1)).otherwise(F.lit(0)))
        elif c in r.log_columns:
            exprs[c] = log_offset(c, r.log_offset)
        elif c in r.double_columns:
            exprs[c] = F.col(c).cast("double")
        else:
            exprs[c] = F.col(c)
    known = [F.col(r.outcome)] if r.outcome in df.columns else []
    return df.select(*[F.col(c) for c in keep], *known,
                     *[exprs[f].alias(f) for f in fitted.features])


def is_complete(encoded: DataFrame, features: list[str]) -> Column:
    """Whether a row's predictors are all non-null and finite."""
    cond = F.lit(True)
    for c in features:
        t = encoded.schema[c].dataType
        ok = F.col(c).isNotNull()
        if isinstance(t, (T.DoubleType, T.FloatType)):
            ok = ok & is_finite(c)
        cond = cond & ok
    return cond


def complete_rows(encoded: DataFrame, features: list[str]) -> DataFrame:
    """Rows whose predictors are all non-null and finite."""
    return encoded.where(is_complete(encoded, features))


def level_table(fitted: FittedRecipe, train: DataFrame) -> DataFrame:
    """(column, level, is_base, feature, n_train) for every learned level."""
    strings = list(fitted.levels)
    long = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("level")) for c in strings])).alias("_cv"))
    counts = long.select("_cv.column", "_cv.level").where(F.col("level").isNotNull()).groupBy(
        "column", "level").agg(F.count(F.lit(1)).alias("n_train"))
    base = F.col("level") == F.min("level").over(Window.partitionBy("column"))
    return counts.select("column", "level", base.alias("is_base"),
                         F.when(~base, F.concat_ws("_", "column", "level")).alias("feature"),
                         "n_train")
