"""Sentiment judged from a review's words alone.

Ratings are missing from some reviews and contradict the text of others. A
linear model over words and two-word phrases gives every text a probability of
being negative. Texts are dealt to folds, and each fold is scored by a model
that learned from the others, so no text is judged by its own rating.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.cleaning import trim_unicode
from contrail.functions.labels import NEGATIVE, POSITIVE, sentiment
from contrail.functions.text import ngram_structs, word_tokens
from contrail.sources import tables

FOLDS = 5
FEATURES = 1 << 18


def text_features(reviews: DataFrame, folds: int) -> DataFrame:
    """``(review_id, sentiment, fold, features)``; texts equal but for white space at their ends are alike in all but the first two."""
    texts = reviews.where(F.col("review_text").isNotNull()).select(
        "review_id", sentiment("rating").alias("sentiment"), trim_unicode("review_text").alias("_text"))
    words = texts.select("review_id", "sentiment", F.pmod(F.xxhash64("_text"), F.lit(folds)).cast("int").alias("fold"),
                         word_tokens("_text").alias("_words"))
    phrases = F.transform(ngram_structs("_words", 2), lambda gram: gram["ngram"])
    terms = words.withColumn("_terms", F.array_distinct(F.concat("_words", phrases)))
    counted = HashingTF(inputCol="_terms", outputCol="_counts", numFeatures=FEATURES, binary=True).transform(terms)
    return Normalizer(inputCol="_counts", outputCol="features").transform(counted).select("review_id", "sentiment", "fold", "features")


def judge_texts(reviews: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``(review_id, sentiment, p_negative, predicted)`` for every review with a text.

    A fold whose other texts are all of one class gets that class's share (0 or
    1) as its probability, and 0.5 if none of them is rated.
    """
    rows = text_features(reviews, folds).persist()
    rated = rows.where(F.col("sentiment").isNotNull()).withColumn("label", (F.col("sentiment") == NEGATIVE).cast("double"))
    seen = {(r["fold"], r["label"]) for r in rated.select("fold", "label").distinct().collect()}
    learner = LogisticRegression(regParam=1e-3, maxIter=20, standardization=False)
    scored = []
    for fold in range(folds):
        labels = {label for other, label in seen if other != fold}
        held_out = rows.where(F.col("fold") == fold)
        if len(labels) == 2:
            model = learner.fit(rated.where(F.col("fold") != fold))
            held_out = model.transform(held_out).withColumn("p_negative", vector_to_array("probability")[1])
        else:
            held_out = held_out.withColumn("p_negative", F.lit(labels.pop() if labels else 0.5))
        scored.append(held_out.select("review_id", "sentiment", "p_negative"))
    predicted = F.when(F.col("p_negative") >= 0.5, NEGATIVE).otherwise(POSITIVE)
    return reduce(DataFrame.unionByName, scored).withColumn("predicted", predicted)


def text_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentiment of every review by its text alone, beside the one that its rating gives."""
    return judge_texts(tables.reviews(spark, data_dir))
