"""Phrases that hold a vocabulary word. All reviews are made up."""

from __future__ import annotations

import contextlib
import io


def made_up_reviews(spark):
    return spark.createDataFrame([
        ("negative", "The chair was broken, the crew rude"), ("negative", "the chair was old"), ("positive", "Nice crew! the chair was fine"),
        ("positive", "ok"), ("negative", None), ("positive", "no hit at all")], "sentiment string, review_text string").repartition(3)


def test_phrases_hold_a_vocabulary_word_as_a_substring(spark):
    from contrail.plans import text_mining as tm

    words = spark.createDataFrame([("air",), ("crew",), (None,), ("",)], "term string")
    found = {(r.sentiment, r.term, r.n, r.n_classes) for r in tm.class_term_counts(
        tm.phrases(made_up_reviews(spark), 3, words), "sentiment", ("negative", "positive")).collect()}
    assert found == {
        ("negative", "the chair was", 2, 2), ("positive", "the chair was", 1, 2), ("negative", "chair was broken", 1, 1),
        ("negative", "chair was old", 1, 1), ("positive", "chair was fine", 1, 1), ("negative", "the crew rude", 1, 1),
        ("negative", "broken the crew", 1, 1), ("positive", "nice crew the", 1, 1), ("positive", "crew the chair", 1, 1)}
    assert tm.phrases(made_up_reviews(spark), 3, words.limit(0)).count() == 0


def test_phrases_are_shuffled_once(spark):
    from contrail.plans import text_mining as tm

    words = spark.createDataFrame([("air",)], "term string")
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        tm.distinctive_phrases(made_up_reviews(spark), words, 2, 15).explain()
    plan = shown.getvalue()
    by_term = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line and "term#" in line.split("hashpartitioning(")[1].split("),")[0]]
    assert len({line.split("hashpartitioning(")[1].split("#")[0] for line in by_term}) == 1 and len(by_term) <= 2
