"""The logistic coefficient table against a plain Newton solve in numpy."""

from __future__ import annotations

import math

import numpy as np

from contrail.operators import glm


def newton_logistic(x: np.ndarray, y: np.ndarray, iters: int = 100):
    xa = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(xa.shape[1])
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-xa @ beta))
        hess = xa.T @ (xa * (p * (1 - p))[:, None])
        step = np.linalg.solve(hess, xa.T @ (y - p))
        beta = beta + step
        if np.max(np.abs(step)) < 1e-12:
            break
    p = 1.0 / (1.0 + np.exp(-xa @ beta))
    se = np.sqrt(np.diag(np.linalg.inv(xa.T @ (xa * (p * (1 - p))[:, None]))))
    return beta, se


def _check(table, x, y, names):
    beta, se = newton_logistic(x, y)
    got = {r["term"]: r for r in table.collect()}
    for i, name in enumerate([glm.INTERCEPT, *names]):
        assert math.isclose(got[name]["estimate"], beta[i], rel_tol=1e-5, abs_tol=1e-7), name
        assert math.isclose(got[name]["std_error"], se[i], rel_tol=1e-4), name


def test_made_up_data(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, 3))
    y = (rng.random(400) < 1 / (1 + np.exp(-(0.3 + x @ [1.0, -2.0, 0.5])))).astype(float)
    rows = [(float(y[i]), *map(float, x[i]), 1.0) for i in range(400)]
    df = spark.createDataFrame(rows, "y double, a double, b double, c double, flat double")
    table = glm.coefficient_table(df, "y", ["a", "b", "c", "flat"])
    _check(table, x, y, ["a", "b", "c"])
    flat = table.where("term = 'flat'").first()
    assert flat["estimate"] is None


def test_passes_of_a_fit_read_saved_rows_and_shuffle_nothing(spark):
    from contrail.plans import conversion as cv

    rows = spark.range(80).selectExpr("id AS booking_id", "int(id % 2) AS booking_complete", "'r' AS route", "'o' AS booking_origin",
                                      "id % 7 AS purchase_lead", "id % 5 AS length_of_stay", "if(id % 3 = 0, 'a', 'b') AS channel")
    encoded, names = cv.encoded_training(rows.union(rows).dropDuplicates(), cv.BASIC)
    assert names == ["purchase_lead", "length_of_stay", "channel_b"] and encoded.count() == 60
    assert "Exchange" not in encoded._jdf.queryExecution().executedPlan().toString()
