"""Unpenalised logistic regression with a coefficient table.

Spark's ``GeneralizedLinearRegression`` fits by iteratively reweighted least
squares; each iteration is one distributed pass that aggregates the p x p
normal equations, so the cost grows with rows, not with the data held on one
machine. The coefficient table reports standard errors from the inverse
observed information and two-sided normal p-values. Predictors that are
constant over the fit rows cannot be estimated: they are left out of the fit
and reported with null values.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTERCEPT = "(Intercept)"
COEFFICIENT_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()), T.StructField("estimate", T.DoubleType()),
    T.StructField("std_error", T.DoubleType()), T.StructField("statistic", T.DoubleType()),
    T.StructField("p_value", T.DoubleType())])


def two_sided_p(z: float) -> float:
    """Two-sided standard-normal p-value, accurate in the far tail (erfc, not 1 - cdf)."""
    return math.erfc(abs(float(z)) / math.sqrt(2.0))


def constant_columns(df: DataFrame, features: list[str]) -> list[str]:
    """Features with a single value (or none) over ``df``."""
    if not features:
        return []
    row = df.agg(*[F.min(c).alias(f"_lo{i}") for i, c in enumerate(features)],
                 *[F.max(c).alias(f"_hi{i}") for i, c in enumerate(features)]).first()
    return [c for i, c in enumerate(features)
            if row[f"_lo{i}"] is None or row[f"_lo{i}"] == row[f"_hi{i}"]]


def fit_logistic(df: DataFrame, label: str, features: list[str], max_iter: int = 50):
    """Fits the GLM on the non-constant features; returns (model, used, constant)."""
    constant = constant_columns(df, features)
    used = [c for c in features if c not in constant]
    data = VectorAssembler(inputCols=used, outputCol="_features").transform(
        df.select(F.col(label).cast("double").alias("_label"), *used))
    glm = GeneralizedLinearRegression(family="binomial", link="logit", featuresCol="_features",
                                      labelCol="_label", maxIter=max_iter, tol=1e-10, regParam=0.0)
    return glm.fit(data), used, constant


def coefficient_table(df: DataFrame, label: str, features: list[str]) -> DataFrame:
    """(term, estimate, std_error, statistic, p_value), intercept first."""
    model, used, constant = fit_logistic(df, label, features)
    s = model.summary
    se, z = s.coefficientStandardErrors, s.tValues  # intercept comes last
    rows = [(INTERCEPT, float(model.intercept), float(se[-1]), float(z[-1]), two_sided_p(z[-1]))]
    by_name = {c: (float(model.coefficients[i]), float(se[i]), float(z[i]), two_sided_p(z[i]))
               for i, c in enumerate(used)}
    for c in features:
        rows.append((c, *by_name[c]) if c in by_name else (c, None, None, None, None))
    return df.sparkSession.createDataFrame(rows, COEFFICIENT_SCHEMA)
