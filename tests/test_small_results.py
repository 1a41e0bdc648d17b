"""Results of jobs on rows that are small enough to work out by hand. All rows are made up."""

from __future__ import annotations

import dataclasses
import datetime as dt

import pytest
from pyspark.sql import functions as F

COEFFICIENTS = "term string, estimate double, std_error double, statistic double, p_value double"


def coefficients(spark):
    return spark.createDataFrame(
        [("(Intercept)", 9.0, 1.0, 1.0, 0.5), ("a", -2.0, 1.0, 1.0, 0.05), ("b", 2.0, 1.0, 1.0, 0.2), ("c", 0.5, 1.0, 1.0, 0.06),
         ("flat", None, None, None, None)], COEFFICIENTS)


def test_headers_are_drawn_from_the_first_reviews_without_boilerplate(spark, scratch_dir):
    from contrail.plans import text_mining as tm

    rows = [(i, dt.date(2020, 1, 1), "t", "Airline customer review" if i % 3 == 0 else f"h{i}", 2.0 if i % 2 else 9.0, "s", "x")
            for i in range(60)] + [(99, None, "t", "unrated", None, "s", "x")]
    spark.createDataFrame(rows, "review_id long, date date, review_type string, header string, rating double, status string, "
                          "review_text string").write.parquet(f"{scratch_dir}/reviews.parquet")
    drawn = tm.header_samples(spark, scratch_dir, size=4, negative_pool=6, positive_pool=5).collect()
    again = tm.header_samples(spark, scratch_dir, size=4, negative_pool=6, positive_pool=5).collect()
    assert sorted(drawn) == sorted(again) and len(drawn) == 8
    pools = {"negative": [i for i in range(60) if i % 2 and i % 3][:6], "positive": [i for i in range(60) if not i % 2 and i % 3][:5]}
    assert all(r.review_id in pools[r.sentiment] and r.header == f"h{r.review_id}" for r in drawn)


def test_profile_of_a_table(spark):
    from contrail.operators.profile import table_profile

    table = spark.createDataFrame([(2, "b"), (1, None), (3, "a")], "n int, `s t` string")
    assert [tuple(r) for r in table_profile(table).orderBy("position").collect()] == [
        (1, "n", "int", 3, "1"), (2, "s t", "string", 3, "a")]


def test_cloud_sizes_follow_the_root_of_the_count(spark, sf001):
    from contrail.plans import text_mining as tm

    floors = {"positive_words": 100, "positive_phrases": 51, "negative_phrases": 70}
    for name, floor in floors.items():
        cloud = tm.word_cloud_weights(spark, sf001).where(F.col("cloud") == name).collect()
        most = max((r.n for r in cloud), default=0)
        assert all(r.n >= floor and r.size == pytest.approx(10 * (r.n / most) ** 0.5) for r in cloud)


def test_terms_that_are_not_significant(spark, monkeypatch):
    from contrail.plans import conversion as cv

    monkeypatch.setattr(cv, "_coefficients", lambda spark, data_dir, recipe: coefficients(spark))
    found = {(r.recipe, r.term): r["rank"] for r in cv.insignificant_terms(spark, "").collect()}
    assert found == {(recipe, term): rank for recipe in ("basic", "log") for term, rank in (("c", 1), ("b", 2), ("(Intercept)", 3))}


def test_drivers_by_the_size_of_their_coefficient(spark):
    from contrail.plans.conversion import ranking_from_coefficients

    found = [(r.term, r.magnitude, r.positive, r["rank"]) for r in ranking_from_coefficients(coefficients(spark)).orderBy("rank").collect()]
    assert found == [("a", 2.0, False, 1), ("b", 2.0, True, 2), ("c", 0.5, True, 3), ("flat", None, None, 4)]


def test_top_terms_of_topics(spark):
    from contrail.operators.topics import top_terms

    rows = [(1, "a", 0.5), (1, "b", 0.2), (1, "c", 0.2), (1, "d", 0.1), (2, "a", 1.0)]
    weights = spark.createDataFrame(rows, "topic int, term string, beta double")
    tied = {(r.topic, r.term): r["rank"] for r in top_terms(weights, 2, ties=True).collect()}
    assert tied == {(1, "a"): 1, (1, "b"): 2, (1, "c"): 2, (2, "a"): 1}
    exact = {(r.topic, r.term) for r in top_terms(weights, 2, ties=False).collect()}
    assert exact == {(1, "a"), (1, "b"), (2, "a")}
