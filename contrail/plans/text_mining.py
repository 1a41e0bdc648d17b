"""Contrastive text mining over labelled reviews.

Which words and phrases separate negative reviews from positive ones? Reviews
are labelled by rating, tokenised, filtered (stop words, digit terms,
vocabulary), counted per class and scored by class-level tf-idf, where each
class is one document: with two classes a term scores only when it occurs in
one class alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.labels import NEGATIVE, POSITIVE, sentiment
from contrail.functions.text import mentions
from contrail.operators.distribution import equal_width_histogram
from contrail.operators.ranking import top_k_exact, top_k_with_ties, with_row_rank
from contrail.operators.text import (class_term_counts, class_tf_idf, drop_digit_terms, ngrams, phrases_with,
                                     remove_stop_words, term_counts, tokenize)
from contrail.sources import tables

BOILERPLATE_HEADER = "Airline customer review"
KEYWORDS = ("business class", "website")
SCORE_COLUMNS = ["sentiment", "term", "n", "tf", "idf", "tf_idf"]


# ---------------------------------------------------------------- building blocks

def label_reviews(reviews: DataFrame, threshold: float = 7.0, inclusive: bool = False,
                  rating_col: str = "rating") -> DataFrame:
    """Adds ``sentiment``; null ratings give a null label."""
    return reviews.withColumn("sentiment", sentiment(rating_col, threshold, inclusive))


def labelled_rows(reviews: DataFrame, threshold: float = 7.0, inclusive: bool = False) -> DataFrame:
    """Reviews with a non-null label, reduced to the columns text jobs need."""
    return (label_reviews(reviews.select("review_id", "rating", "review_text"), threshold, inclusive)
            .where(F.col("sentiment").isNotNull())
            .select("review_id", "sentiment", "review_text"))


def clean_word_counts(labelled: DataFrame, stop_words: DataFrame, group: str = "sentiment",
                      text_col: str = "review_text") -> DataFrame:
    """(group, term, n) over tokens with stop words and digit terms removed."""
    toks = tokenize(labelled, text_col, keep=[group], token_col="term", position_col=None)
    toks = drop_digit_terms(remove_stop_words(toks, stop_words, "term"), "term")
    return term_counts(toks, [group], "term")


def phrases(labelled: DataFrame, n: int, vocabulary: DataFrame, drop_digits: bool = True) -> DataFrame:
    """(sentiment, term) for every sliding ``n``-word phrase that holds a vocabulary word, stop words kept."""
    grams = phrases_with(labelled, "review_text", n, vocabulary, keep=["sentiment"])
    return drop_digit_terms(grams, "term") if drop_digits else grams


def scored_phrases(labelled: DataFrame, n: int, vocabulary: DataFrame, drop_digits: bool = True) -> DataFrame:
    """Class-level tf-idf of the phrases that hold a vocabulary word."""
    counts = class_term_counts(phrases(labelled, n, vocabulary, drop_digits), "sentiment", (NEGATIVE, POSITIVE))
    return class_tf_idf(counts, "sentiment", classes_col="n_classes")


def vocabulary_top_with_ties(word_counts: DataFrame, k: int = 800) -> DataFrame:
    """Terms whose count is at least that of the k-th most frequent term."""
    return top_k_with_ties(word_counts.select("term", "n"), [], [F.desc("n")], k)


def vocabulary_first_n(word_counts: DataFrame, k: int = 4000) -> DataFrame:
    """Exactly the first k terms by count descending, then term by code point."""
    order = [F.desc("n"), F.asc("term")]
    first = word_counts.select("term", "n").orderBy(*order).limit(k)
    return top_k_exact(first, [], order, k, rank_col="rank")


def class_vocabularies(labelled: DataFrame, stop_words: DataFrame,
                       positive_k: int = 800, negative_k: int = 4000):
    """(positive vocabulary with ties, negative vocabulary first-n) from one count."""
    counts = clean_word_counts(labelled, stop_words)
    pos = vocabulary_top_with_ties(counts.where(F.col("sentiment") == POSITIVE), positive_k)
    neg = vocabulary_first_n(counts.where(F.col("sentiment") == NEGATIVE), negative_k)
    return pos, neg


def union_vocabulary(positive: DataFrame, negative: DataFrame) -> DataFrame:
    """Distinct terms of both vocabularies with flags for where each comes from."""
    p = positive.select("term").distinct().withColumn("in_positive", F.lit(True))
    q = negative.select("term").distinct().withColumn("in_negative", F.lit(True))
    return (p.join(q, "term", "full")
             .select("term", F.coalesce("in_positive", F.lit(False)).alias("in_positive"),
                     F.coalesce("in_negative", F.lit(False)).alias("in_negative")))


def distinctive_terms(counts: DataFrame, k: int, group: str = "sentiment") -> DataFrame:
    """Class-level tf-idf and the top ``k`` terms per group, ties kept."""
    return most_distinctive(class_tf_idf(counts, group), k, group)


def most_distinctive(scored: DataFrame, k: int, group: str = "sentiment") -> DataFrame:
    return top_k_with_ties(scored, [group], [F.desc("tf_idf")], k).select(
        group, "term", "n", "tf", "idf", "tf_idf")


def distinctive_phrases(labelled: DataFrame, vocabulary: DataFrame, n: int, k: int,
                        drop_digits: bool = True) -> DataFrame:
    return most_distinctive(scored_phrases(labelled, n, vocabulary, drop_digits), k)


def keyword_drilldown(reviews: DataFrame, stop_words: DataFrame, keyword: str, k: int) -> DataFrame:
    """Distinctive bigrams among reviews mentioning ``keyword``; exactly k per class.

    The vocabulary comes from the whole table; counts and tf-idf come from the
    mentioning subset only. Zero scores are dropped before the cut.
    """
    labelled = labelled_rows(reviews)
    pos, neg = class_vocabularies(labelled, stop_words)
    vocab = union_vocabulary(pos, neg)
    subset = labelled.where(mentions("review_text", keyword))
    scored = scored_phrases(subset, 2, vocab).where(F.col("tf_idf") != 0)
    return top_k_exact(scored, ["sentiment"], [F.desc("tf_idf"), F.desc("n"), F.asc("term")], k,
                       rank_col="rank").select(*SCORE_COLUMNS, "rank")


def _inputs(spark: SparkSession, data_dir: str):
    return tables.reviews(spark, data_dir), tables.stop_words(spark, data_dir)


# ---------------------------------------------------------------- jobs

def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review's lower-cased word tokens, one row per occurrence."""
    reviews = tables.reviews(spark, data_dir)
    return tokenize(reviews, "review_text", keep=["review_id"]).select(
        "review_id", F.col("position").cast("int").alias("position"), "token")


def review_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """2-, 3- and 4-word sliding phrases of every review, stop words included."""
    reviews = tables.reviews(spark, data_dir).select("review_id", "review_text")
    parts = [ngrams(reviews, "review_text", n, keep=["review_id"]).select(
        "review_id", F.lit(n).alias("n"), F.col("position").cast("int").alias("position"), "ngram")
        for n in (2, 3, 4)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per sentiment class (null for unrated) and each class's share."""
    labelled = label_reviews(tables.reviews(spark, data_dir).select("rating"))
    counts = labelled.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("sentiment", "n", (F.col("n") / total).alias("share"))


def term_frequency_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned word counts per class, ranked largest first."""
    reviews, stop = _inputs(spark, data_dir)
    counts = clean_word_counts(labelled_rows(reviews), stop)
    return with_row_rank(counts, ["sentiment"], [F.desc("n"), F.asc("term")]).select(
        "sentiment", "term", "n", F.col("rank").cast("int").alias("rank"))


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 words per class by class-level tf-idf, ties kept."""
    reviews, stop = _inputs(spark, data_dir)
    return distinctive_terms(clean_word_counts(labelled_rows(reviews), stop), 20)


def _distinctive_ngrams(spark: SparkSession, data_dir: str, n: int, drop_digits: bool) -> DataFrame:
    reviews, stop = _inputs(spark, data_dir)
    labelled = labelled_rows(reviews)
    pos, neg = class_vocabularies(labelled, stop)
    return distinctive_phrases(labelled, union_vocabulary(pos, neg), n, 15, drop_digits)


def distinctive_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 15 two-word phrases per class by class-level tf-idf, ties kept."""
    return _distinctive_ngrams(spark, data_dir, 2, True)


def distinctive_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 15 three-word phrases per class by class-level tf-idf, ties kept."""
    return _distinctive_ngrams(spark, data_dir, 3, True)


def distinctive_fourgrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 15 four-word phrases per class, ties kept; phrases with digits stay in."""
    return _distinctive_ngrams(spark, data_dir, 4, False)


def positive_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 800 most frequent clean words of positive reviews, ties at the cut kept."""
    reviews, stop = _inputs(spark, data_dir)
    return class_vocabularies(labelled_rows(reviews), stop)[0]


def negative_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly the first 4000 clean words of negative reviews by count."""
    reviews, stop = _inputs(spark, data_dir)
    neg = class_vocabularies(labelled_rows(reviews), stop)[1]
    return neg.select("term", "n", F.col("rank").cast("int").alias("rank"))


def vocabulary_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct words of both vocabularies, flagged by origin."""
    reviews, stop = _inputs(spark, data_dir)
    return union_vocabulary(*class_vocabularies(labelled_rows(reviews), stop))


def _class_phrase_counts(spark: SparkSession, data_dir: str, cls: str) -> DataFrame:
    reviews, stop = _inputs(spark, data_dir)
    labelled = labelled_rows(reviews)
    pos, neg = class_vocabularies(labelled, stop)
    vocab = pos if cls == POSITIVE else neg
    return term_counts(phrases(labelled.where(F.col("sentiment") == cls), 2, vocab, drop_digits=False), [])


def positive_phrase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bigrams of positive reviews holding a positive vocabulary word, n > 50."""
    return _class_phrase_counts(spark, data_dir, POSITIVE).where(F.col("n") > 50)


def negative_phrase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bigrams of negative reviews holding a negative vocabulary word, n >= 70."""
    return _class_phrase_counts(spark, data_dir, NEGATIVE).where(F.col("n") >= 70)


def phrase_frequency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin histogram of positive bigram counts below 200, to choose a cut."""
    counts = _class_phrase_counts(spark, data_dir, POSITIVE).where(F.col("n") < 200)
    return equal_width_histogram(counts, "n", bins=30).select("bin", "center", "count")


def word_cloud_weights(spark: SparkSession, data_dir: str, max_size: float = 10.0) -> DataFrame:
    """Display sizes ``max_size * sqrt(n / largest n)`` for three word clouds."""
    reviews, stop = _inputs(spark, data_dir)
    labelled = labelled_rows(reviews)
    pos, neg = class_vocabularies(labelled, stop)
    pos_phr, neg_phr = (term_counts(phrases(labelled.where(F.col("sentiment") == cls), 2, vocab, drop_digits=False), [])
                        for cls, vocab in ((POSITIVE, pos), (NEGATIVE, neg)))
    clouds = (pos.where(F.col("n") >= 100).select(F.lit("positive_words").alias("cloud"), "term", "n")
              .unionByName(pos_phr.where(F.col("n") > 50).select(
                  F.lit("positive_phrases").alias("cloud"), "term", "n"))
              .unionByName(neg_phr.where(F.col("n") >= 70).select(
                  F.lit("negative_phrases").alias("cloud"), "term", "n")))
    largest = clouds.groupBy("cloud").agg(F.max("n").alias("_max"))
    return clouds.join(largest, "cloud").select(
        "cloud", "term", "n", (F.lit(max_size) * F.sqrt(F.col("n") / F.col("_max"))).alias("size"))


def keyword_class_counts(spark: SparkSession, data_dir: str,
                         keywords: Sequence[str] = KEYWORDS) -> DataFrame:
    """Reviews per class among those mentioning each keyword (one pass over reviews)."""
    reviews = label_reviews(tables.reviews(spark, data_dir).select("rating", "review_text"))
    hits = F.filter(F.array(*[F.when(mentions("review_text", kw), F.lit(kw)) for kw in keywords]),
                    lambda x: x.isNotNull())
    rows = reviews.select("sentiment", F.explode(hits).alias("keyword"))
    return rows.groupBy("keyword", "sentiment").agg(F.count(F.lit(1)).alias("n"))


def keyword_drilldown_business_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly 25 distinctive bigrams per class among reviews mentioning 'business class'."""
    reviews, stop = _inputs(spark, data_dir)
    return keyword_drilldown(reviews, stop, "business class", 25)


def keyword_drilldown_website(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly 30 distinctive bigrams per class among reviews mentioning 'website'."""
    reviews, stop = _inputs(spark, data_dir)
    return keyword_drilldown(reviews, stop, "website", 30)


def header_samples(spark: SparkSession, data_dir: str, seed: int = 2024, size: int = 20,
                   negative_pool: int = 2000, positive_pool: int = 500,
                   boilerplate: str = BOILERPLATE_HEADER) -> DataFrame:
    """A reproducible sample of headers per class from the earliest reviews.

    The pool is the first ``negative_pool`` / ``positive_pool`` non-boilerplate
    reviews by id; members are drawn by ordering on a seeded hash of the id,
    which does not depend on partitioning.
    """
    reviews = label_reviews(tables.reviews(spark, data_dir).select("review_id", "header", "rating"))
    rows = reviews.where(F.col("sentiment").isNotNull() & ~F.col("header").contains(boilerplate))
    negative, positive = (
        rows.where(F.col("sentiment") == sentiment).orderBy("review_id").limit(size)
        for sentiment, size in ((NEGATIVE, negative_pool), (POSITIVE, positive_pool)))
    pool = negative.unionByName(positive)
    key = F.md5(F.concat(F.lit(f"{seed}:"), F.col("review_id").cast("string")))
    drawn = top_k_exact(pool.withColumn("_key", key), ["sentiment"],
                        [F.asc("_key"), F.asc("review_id")], size)
    return drawn.select("sentiment", "review_id", "header")


def distinctive_words_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 words per verification status by status-level tf-idf, ties kept."""
    reviews, stop = _inputs(spark, data_dir)
    rows = reviews.where(F.col("status").isNotNull() & F.col("review_text").isNotNull())
    counts = clean_word_counts(rows.select("status", "review_text"), stop, group="status")
    scored = class_tf_idf(counts, "status")
    return top_k_with_ties(scored, ["status"], [F.desc("tf_idf")], 20).select(
        "status", "term", "n", "tf", "idf", "tf_idf")

