"""How what reviews say changes from year to year and goes with their rating, and charts of telling terms."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.text import has_digit, ngram_structs, word_tokens
from contrail.operators.ranking import top_k_with_ties
from contrail.operators.text import remove_stop_words
from contrail.plans import text_mining as tm
from contrail.sources import tables

#: Jobs whose terms are charted, and the column that holds their classes.
CHARTS = {
    "distinctive_words": (tm.distinctive_words, "sentiment"),
    "distinctive_bigrams": (tm.distinctive_bigrams, "sentiment"),
    "distinctive_trigrams": (tm.distinctive_trigrams, "sentiment"),
    "distinctive_fourgrams": (tm.distinctive_fourgrams, "sentiment"),
    "keyword_drilldown_business_class": (tm.keyword_drilldown_business_class, "sentiment"),
    "keyword_drilldown_website": (tm.keyword_drilldown_website, "sentiment"),
    "distinctive_words_by_status": (tm.distinctive_words_by_status, "status"),
}


def rising_phrases(reviews: DataFrame, stop_words: DataFrame, k: int = 25) -> DataFrame:
    """The two-word phrases whose share of a year's reviews rose most since the year before.

    ``reviews`` holds ``date`` and ``review_text``. A review counts once for a
    phrase, however often it has it. Phrases with a stop word or a digit are left
    out. Within a year all rises have the same denominator, so they are ranked by
    whole numbers and equal fractions tie. A year without reviews the year before
    has no rows.
    """
    dated = reviews.where(F.col("date").isNotNull()).select(F.year("date").alias("year"), "review_text")
    sizes = dated.groupBy("year").agg(F.count("*").alias("reviews"))
    before = sizes.select((F.col("year") + 1).alias("year"), F.col("reviews").alias("reviews_before"))
    years = sizes.join(before, "year")

    words = dated.select("year", word_tokens("review_text").alias("words"))
    phrases = F.array_distinct(F.transform(ngram_structs("words", 2), lambda gram: gram["ngram"]))
    found = words.select("year", F.explode(phrases).alias("phrase")).where(~has_digit("phrase"))
    counts = found.groupBy("year", "phrase").agg(F.count("*").alias("n"))
    for place in (1, 2):
        counts = remove_stop_words(counts.withColumn("_word", F.split_part("phrase", F.lit(" "), F.lit(place))), stop_words, "_word")
    now = F.struct("year", "n", F.lit(0).cast("long").alias("n_before"))
    next_year = F.struct((F.col("year") + 1).alias("year"), F.lit(0).cast("long").alias("n"), F.col("n").alias("n_before"))
    both = counts.select("phrase", F.explode(F.array(now, next_year)).alias("y")).groupBy("y.year", "phrase").agg(
        F.sum("y.n").alias("n"), F.sum("y.n_before").alias("n_before"))

    whole = "decimal(38,0)"
    rise = F.col("n").cast(whole) * F.col("reviews_before") - F.col("n_before").cast(whole) * F.col("reviews")
    ranked = top_k_with_ties(both.join(years, "year").withColumn("_rise", rise).where("_rise > 0"), ["year"],
                             [F.desc("_rise")], k, rank_col="rank")
    share, share_before = F.col("n") / F.col("reviews"), F.col("n_before") / F.col("reviews_before")
    return ranked.select("year", "phrase", "n", "n_before", share.alias("share"), share_before.alias("share_before"),
                         (share - share_before).alias("rise"), F.col("rank").cast("int").alias("rank"))


def rating_effects(reviews: DataFrame, stop_words: DataFrame, k: int = 25) -> DataFrame:
    """The words and two-word phrases whose reviews rate farthest from the mean, ``k`` a side with ties.

    ``z`` is the distance of a term's mean rating from that of all rated reviews,
    in standard errors, so a term needs both a clear effect and enough reviews.
    A review counts once for a term. Ratings are summed as decimals: sums don't
    depend on the order of rows, and equal means tie. Terms with a stop word or a
    digit are left out. If all ratings are equal there are no rows.
    """
    exact = F.col("rating").cast("decimal(20,6)")
    rated = reviews.where(F.col("rating").isNotNull()).select("rating", exact.alias("_exact"), "review_text")
    overall = rated.agg((F.sum("_exact").cast("double") / F.count("*")).alias("_mean"), F.stddev_pop("rating").alias("_spread"))

    words = rated.select("_exact", word_tokens("review_text").alias("words"))
    terms = F.array_distinct(F.concat("words", F.transform(ngram_structs("words", 2), lambda gram: gram["ngram"])))
    found = words.select("_exact", F.explode(terms).alias("term")).where(~has_digit("term"))
    counts = found.groupBy("term").agg(F.count("*").alias("n_reviews"), F.sum("_exact").alias("_sum"))
    parts = F.split("term", " ")
    counts = counts.select("*", F.size(parts).alias("n_words"), parts[0].alias("_first"), F.element_at(parts, -1).alias("_last"))
    for word in ("_first", "_last"):
        counts = remove_stop_words(counts, stop_words, word)

    scored = counts.withColumn("mean_rating", F.col("_sum").cast("double") / F.col("n_reviews")).crossJoin(F.broadcast(overall)).withColumn(
        "z", F.try_divide((F.col("mean_rating") - F.col("_mean")) * F.sqrt("n_reviews"), F.col("_spread")))
    sided = scored.where("z != 0").withColumn("side", F.when(F.col("z") < 0, "low").otherwise("high"))
    ranked = top_k_with_ties(sided, ["n_words", "side"], [F.desc(F.abs("z"))], k, rank_col="rank")
    return ranked.select("n_words", "side", "term", "n_reviews", "mean_rating", "z", F.col("rank").cast("int").alias("rank"))


def in_chart_order(scored: DataFrame) -> DataFrame:
    """``(chart, class, term, tf_idf)`` with each term's median score over all classes and its position.

    Positions number a chart's terms from the smallest median, equal ones by
    term; a term that occurs in several classes has one position.
    """
    median = F.median("tf_idf").over(Window.partitionBy("chart", "term"))
    order = Window.partitionBy("chart").orderBy("median_tf_idf", "term")
    return scored.withColumn("median_tf_idf", median).withColumn("position", F.dense_rank().over(order).cast("int"))


def growing_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases whose share of negative reviews rose most from one year to the next."""
    negative = tables.reviews(spark, data_dir).where(F.col("rating") < 7)
    return rising_phrases(negative, tables.stop_words(spark, data_dir))


def term_rating_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words and phrases whose reviews rate lowest and highest."""
    return rating_effects(tables.reviews(spark, data_dir), tables.stop_words(spark, data_dir))


def distinctive_term_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The terms of every chart of distinctive words and phrases, in one order for all classes."""
    parts = [job(spark, data_dir).select(F.lit(name).alias("chart"), F.col(group).alias("class"), "term", "tf_idf")
             for name, (job, group) in CHARTS.items()]
    return in_chart_order(reduce(DataFrame.unionByName, parts))
