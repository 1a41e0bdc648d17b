"""Versions, copies and trends of reviews. All reviews are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

DAY = dt.date(2024, 1, 1)


def test_versions_of_fetches_that_arrive_out_of_order(spark):
    from contrail.plans.review_history import versions_of

    at = lambda d: dt.datetime(2024, 2, d)
    rows = [  # page, place, key, fetched, rating, text
        (1, 1, 7, at(1), 5.0, "a"), (5, 1, 7, at(2), 5.0, "a"), (2, 1, 7, at(3), None, "a"), (3, 1, 7, at(4), None, "a"),
        (4, 1, 7, at(5), 5.0, "a"), (6, 1, 7, at(5), 8.0, "a"), (1, 2, 8, at(1), None, None), (1, 3, None, at(1), 1.0, "x")]
    table = spark.createDataFrame(
        [(p, i, k, t, DAY, "h", r, "s", x) for p, i, k, t, r, x in reversed(rows)],
        "page_id long, position int, review_key long, fetched_at timestamp_ntz, date date, header string, rating double, "
        "status string, review_text string")
    found = [(r.review_key, r.version, r.rating, r.valid_from, r.valid_to, r.rating_change)
             for r in versions_of(table).orderBy("review_key", "version").collect()]
    assert found == [(7, 1, 5.0, at(1), at(3), None), (7, 2, None, at(3), at(5), None), (7, 3, 5.0, at(5), at(5), None),
                     (7, 4, 8.0, at(5), None, 3.0), (8, 1, None, at(1), None, None)]


def test_last_versions_are_the_current_reviews(spark, odd):
    from contrail.plans import ingest, review_history as rh

    versions = rh.review_versions(spark, odd)
    last = versions.where("valid_to is null").select("review_key", *rh.VALUES)
    current = ingest.ingest_review_pages(spark, odd).select("review_key", *rh.VALUES)
    assert last.exceptAll(current).count() == 0 and current.exceptAll(last).count() == 0


def test_each_review_once(spark, odd):
    from contrail.plans import review_history as rh

    rows = [("pages", 1, DAY, "h", 5.0, "s", "text"), ("export", 9, DAY, '"h"', 5.0, "s", " text \n"),
            ("export", 3, DAY, "h", 5.0, "s ", "text"), ("pages", 4, None, "h", None, "s", None),
            ("pages", 2, None, "h", None, "s", None), ("export", 5, None, "h", None, "s", "")]
    table = spark.createDataFrame(rows, "source string, source_id long, date date, header string, rating double, status string, review_text string")
    found = {(r.source, r.source_id): r.n_copies for r in rh.one_of_each(table).collect()}
    assert found == {("export", 9): 2, ("export", 3): 1, ("pages", 2): 2, ("export", 5): 1}
    corpus = rh.review_corpus(spark, odd)
    from contrail.plans.ingest import ingest_review_pages
    from contrail.sources import tables
    assert corpus.agg(F.sum("n_copies")).first()[0] == tables.reviews(spark, odd).count() + ingest_review_pages(spark, odd).count()


def test_rising_phrases_rank_equal_fractions_alike(spark):
    from contrail.plans.text_trends import rising_phrases

    texts = {2020: ["late again", "late again", "seat broke", None], 2021: ["late again late again", "seat broke seat", "food cold", "the food", "gate b12", "x"],
             2023: ["late again"]}
    rows = [(dt.date(y, 5, 1), t) for y, ts in texts.items() for t in ts]
    stop = spark.createDataFrame([("the",)], "word string")
    found = {(r.year, r.phrase): r for r in rising_phrases(spark.createDataFrame(rows, "date date, review_text string"), stop).collect()}
    assert {k: (r.n, r.n_before, r["rank"]) for k, r in found.items()} == {
        (2021, p): (1, 0, 1) for p in ("food cold", "broke seat", "again late")}
    assert found[2021, "food cold"].rise == pytest.approx(1 / 6)


def test_terms_in_several_classes_have_one_place(spark):
    from contrail.plans.text_trends import in_chart_order

    rows = [("c", "neg", "both", 1.0), ("c", "pos", "both", 4.0), ("c", "neg", "b", 2.5), ("c", "neg", "low", 0.5), ("d", "neg", "b", 9.0)]
    found = {(r.chart, r["class"], r.term): (r.median_tf_idf, r.position)
             for r in in_chart_order(spark.createDataFrame(rows, "chart string, class string, term string, tf_idf double")).collect()}
    assert found == {("c", "neg", "low"): (0.5, 1), ("c", "neg", "b"): (2.5, 2), ("c", "neg", "both"): (2.5, 3),
                     ("c", "pos", "both"): (2.5, 3), ("d", "neg", "b"): (9.0, 1)}
