"""Reading reviews one by one from pages whose field counts disagree. All pages are made up."""

from __future__ import annotations

import datetime as dt

from contrail.plans import recovery
from contrail.sources.html import whole_articles


def article(key, rating="<span itemprop='ratingValue'>7</span>", date="<time itemprop='datePublished'>3rd March 2021</time>",
            text="good", end="</article>"):
    return (f"<article itemprop='review' class='review-{key}'>{rating}<h2 class='text_header'>h{key}</h2>{date}"
            f"<div class='text_content'>Trip Verified | {text}</div>{end}")


def test_only_whole_articles_count():
    page = "<span itemprop='ratingValue'>4.5</span>" + "".join([
        article(1), article(2, rating=""), article(3, date=""), article("x"), article(4, rating="<span itemprop='ratingValue'>1</span>" * 2),
        article(5, end=""), article(6, rating="<br><span itemprop='ratingValue'/>"), "<div>", article(7, end="</div>"), article(8, end="")])
    assert [(key, rating, header) for key, rating, _, header, _ in whole_articles(page)] == [
        (1, "7", "h1"), (2, None, "h2"), (6, "", "h6")]
    assert whole_articles(None) == whole_articles("") == []


def test_the_latest_article_of_reviews_not_yet_known(spark):
    average = "<span itemprop='ratingValue'>4.5</span>"
    day = dt.datetime(2024, 1, 1)
    rows = [(1, day, average + article(1) + article(2, rating="", text="old")),
            (2, day, average + article(2, text="new") + article(3, rating="") + article(2, rating="", text="newest")),
            (3, day - dt.timedelta(1), article(2, text="older") + article(3, text="older")),
            (4, day, average + article(9))]
    pages = spark.createDataFrame([(i, "u", at, html) for i, at, html in rows], "page_id long, url string, fetched_at timestamp_ntz, html string")
    # The third page has as many ratings as reviews, so its average is missing; the fourth is well formed.
    known = spark.createDataFrame([(1,), (9,)], "review_key long")
    found = {r.review_key: (r.rating, r.review_text, r.page_id) for r in recovery.missing_reviews(pages, known).collect()}
    assert found == {2: (None, "newest", 2), 3: (None, "good", 2)}
    assert recovery.missing_reviews(pages.limit(0), known).count() == 0


def test_no_review_is_both_ingested_and_recovered(spark, sf001):
    from contrail.plans.ingest import ingest_review_pages

    found = recovery.recovered_reviews(spark, sf001)
    assert found.count() == found.select("review_key").distinct().count() > 0
    assert found.join(ingest_review_pages(spark, sf001), "review_key").count() == 0
