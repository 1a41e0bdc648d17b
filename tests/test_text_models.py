"""Sentiment from text alone, and topics over the years. Small rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest


def test_a_rating_does_not_sway_the_score_of_its_own_text(spark):
    from contrail.plans.text_sentiment import judge_texts

    rows = [(i, 2.0 if i % 2 else 9.0, f"{'awful rude' if i % 2 else 'lovely kind'} crew {i}") for i in range(40)]
    odd = [(90, 1.0, "lovely  crew "), (91, None, "\n lovely  crew"), (92, 9.0, ""), (93, 5.0, None)]

    def scores(changed):
        table = spark.createDataFrame(rows + changed, "review_id long, rating double, review_text string")
        return {r.review_id: r for r in judge_texts(table, folds=3).collect()}

    first, second = scores(odd), scores([(90, 10.0, "lovely  crew "), *odd[1:]])
    assert 93 not in first and len(first) == 43 and first[91].sentiment is None
    assert first[90].p_negative == first[91].p_negative == pytest.approx(second[90].p_negative, abs=1e-9)
    assert first[90].predicted == "positive" and first[90].sentiment == "negative"


def test_sentiment_without_two_classes_to_learn_from(spark):
    from contrail.plans.text_sentiment import judge_texts

    schema = "review_id long, rating double, review_text string"
    assert judge_texts(spark.createDataFrame([], schema)).count() == 0
    unrated = judge_texts(spark.createDataFrame([(1, None, "a"), (2, None, "b")], schema)).collect()
    assert {(r.p_negative, r.predicted) for r in unrated} == {(0.5, "negative")}


def test_topics_by_year(spark):
    from contrail.plans.topics import yearly_topics

    mix = spark.createDataFrame([(i, t, p if t == 1 else 1 - p) for i, p in ((1, 0.25), (2, 0.75), (3, 1.0), (4, 0.5)) for t in (1, 2)],
                                "review_id long, topic int, proportion double")
    days = {1: (dt.date(2020, 1, 1), 2.0), 2: (dt.date(2020, 12, 31), 6.0), 3: (dt.date(2021, 1, 1), 7.0), 4: (None, 1.0)}
    reviews = spark.createDataFrame([(i, *v) for i, v in days.items()], "review_id long, date date, rating double")
    found = {(r.year, r.topic): (r.n_reviews, r.share, r.mean_rating) for r in yearly_topics(mix, reviews).collect()}
    assert found == {(2020, 1): (2, 0.5, 5.0), (2020, 2): (2, 0.5, 3.0), (2021, 1): (1, 1.0, 7.0), (2021, 2): (1, 0.0, None)}


def test_every_year_has_every_topic(spark, sf0001):
    from contrail.plans.topics import topic_trends

    rows = topic_trends(spark, sf0001, k=2).collect()
    for year in {r.year for r in rows}:
        topics = [r for r in rows if r.year == year]
        assert len(topics) == 2 and sum(r.share for r in topics) == pytest.approx(1) and topics[0].n_reviews == topics[1].n_reviews
        assert all(len(r.top_terms.split()) == 20 for r in topics)


def test_drivers_within_markets(spark):
    """Two markets with an odds ratio of 1 each, which pooled bookings hide."""
    from contrail.plans.markets import market_effects

    cells = {"AB": (8, 2, 4, 1), "CD": (1, 4, 2, 8), "EF": (5, 0, 0, 0), None: (0, 0, 3, 3)}
    rows = [(route, None, x, y) for route, counts in cells.items()
            for (x, y), n in zip(((1, 1), (1, 0), (0, 1), (0, 0)), counts) for _ in range(n)] + [("AB", None, None, 1)]
    bookings = spark.createDataFrame(rows, "route string, booking_origin string, x int, booking_complete int")
    r = market_effects(bookings, {"x": "x"}).first()
    assert (r.n_bookings, r.n_markets) == (41, 2)
    assert r.crude_odds_ratio == pytest.approx(14 * 12 / (6 * 9)) and r.adjusted_odds_ratio == pytest.approx(1) and r.z == pytest.approx(0)
    alone = market_effects(bookings.where("route = 'EF'"), {"x": "x"}).first()
    assert tuple(alone)[1:] == (5, 0, None, None, None)
