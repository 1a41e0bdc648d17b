"""Topic modelling over stemmed review words.

Words are labelled with the inclusive rule (a rating of 7 counts as
negative), stop words are removed, and each remaining token is replaced by its
Porter stem. The stem runs once per distinct word; counts of words sharing a
stem add up. The class-level models treat each sentiment class as one
document; the review-level model treats each review as a document, which
gives per-review themes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.stemming import stem_column
from contrail.operators import topics as tp
from contrail.operators.topic_fits import document_words, fit_topics, term_weights, topic_mix
from contrail.operators.text import remove_stop_words, term_counts, tokenize
from contrail.plans.text_mining import labelled_rows
from contrail.sources import tables

TOPIC_SEED = 1234
SWEEP = tuple(range(3, 9))
REVIEW_TOPICS = 5


def stem_counts(words: DataFrame, group: str) -> DataFrame:
    """(group, stem, n) from (group, term, n): stems once per distinct term, then sums."""
    distinct = words.select("term").distinct()
    stems = distinct.select("term", stem_column("term").alias("stem"))
    return (words.join(stems, "term").groupBy(group, "stem")
                 .agg(F.sum("n").cast("bigint").alias("n")))


def clean_stem_counts(labelled: DataFrame, stop_words: DataFrame, group: str) -> DataFrame:
    toks = tokenize(labelled, "review_text", keep=[group], token_col="term", position_col=None)
    return stem_counts(term_counts(remove_stop_words(toks, stop_words, "term"), [group]), group)


def _class_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews, stop = tables.reviews(spark, data_dir), tables.stop_words(spark, data_dir)
    return clean_stem_counts(labelled_rows(reviews, inclusive=True), stop, "sentiment")


def _matrix(spark: SparkSession, data_dir: str):
    counts = _class_stems(spark, data_dir).persist()
    index = tp.term_index(counts, "stem").persist()
    cells = counts.join(index, "stem").select(F.col("sentiment").alias("document"), "term_id",
                                              "stem", "n")
    return cells, index


def stemmed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stemmed word counts per sentiment class (7 counts as negative)."""
    return _class_stems(spark, data_dir).select("sentiment", "stem", "n")


def topic_document_term_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero cells of the class-by-stem matrix with a shared term index."""
    cells, _ = _matrix(spark, data_dir)
    return cells


def _class_models(spark: SparkSession, data_dir: str, ks) -> dict:
    cells, index = _matrix(spark, data_dir)
    size = index.count()
    vectors = tp.document_vectors(cells, "document", size).persist()
    return {k: tp.topic_terms(tp.fit_lda(vectors, k, TOPIC_SEED), index, "stem") for k in ks}


def topic_model_k3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three topics over the class documents: each topic's top 30 stems, ties kept."""
    weights = _class_models(spark, data_dir, [3])[3]
    return tp.top_terms(weights, 30, ties=True).select(
        "topic", "term", "beta", F.col("rank").cast("int"))


def topic_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic models for K = 3..8 on the same matrix: exactly 20 top stems per topic and K."""
    models = _class_models(spark, data_dir, SWEEP)
    parts = [w.withColumn("k", F.lit(k).cast("int")) for k, w in models.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return tp.top_terms(out, 20, ties=False, group=("k", "topic")).select(
        "k", "topic", "term", "beta", F.col("rank").cast("int"))


def _review_model(spark: SparkSession, data_dir: str, k: int):
    """(topic proportions of every review, term weights of every topic), each review being a document."""
    reviews, stop = tables.reviews(spark, data_dir), tables.stop_words(spark, data_dir)
    docs = reviews.where(F.col("review_text").isNotNull()).select("review_id", "review_text")
    counts = clean_stem_counts(docs, stop, "review_id").persist()
    index = tp.term_index(counts, "stem").persist()
    cells = counts.join(index, "stem").select("review_id", "term_id", "n")
    documents = document_words(cells, "review_id")
    weights = fit_topics(documents, index.count(), k, TOPIC_SEED)
    return topic_mix(documents, weights), term_weights(weights, index, "stem")


def review_topic_mix(spark: SparkSession, data_dir: str, k: int = REVIEW_TOPICS) -> DataFrame:
    """Every review's topic proportions, with each review as its own document."""
    return _review_model(spark, data_dir, k)[0]


def yearly_topics(mix: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each topic's mean share and rating in each calendar year of ``reviews``.

    ``mix`` holds a proportion for every topic of a review. A review counts for a
    topic's rating by its proportion. Undated reviews belong to no year, and
    unrated ones count for shares only.
    """
    dated = reviews.where(F.col("date").isNotNull()).select("review_id", F.year("date").alias("year"), "rating")
    weight = F.when(F.col("rating").isNotNull(), F.col("proportion"))
    mean = F.try_divide(F.sum(weight * F.col("rating")), F.sum(weight))
    # Rounding may carry a weighted mean of equal ratings past them.
    inside = F.when(mean.isNotNull(), F.greatest(F.min("rating"), F.least(F.max("rating"), mean)))
    return mix.join(dated, "review_id").groupBy("year", "topic").agg(
        F.count("*").alias("n_reviews"), F.avg("proportion").alias("share"), inside.alias("mean_rating"))


def topic_trends(spark: SparkSession, data_dir: str, k: int = REVIEW_TOPICS) -> DataFrame:
    """Each review topic's share and rating from year to year, with the stems that describe it."""
    mix, weights = _review_model(spark, data_dir, k)
    ranked = F.sort_array(F.collect_list(F.struct("rank", "term")))
    names = tp.top_terms(weights, 20, ties=False).groupBy("topic").agg(
        F.array_join(F.transform(ranked, lambda t: t["term"]), " ").alias("top_terms"))
    reviews = tables.reviews(spark, data_dir).where(F.col("review_text").isNotNull())
    return yearly_topics(mix, reviews).join(names, "topic").select(
        "year", "topic", "n_reviews", "share", "mean_rating", "top_terms")
