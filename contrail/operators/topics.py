"""Topic models: sparse document-term matrices and LDA term weights.

Counts are built as (document, term_id, n) rows with ordinary aggregates; a
document's vector is assembled from its own counts only (a document never
needs its raw tokens gathered in one place). Spark ML's LDA fits the model
with distributed passes over the documents; only the K x V topic matrix lives
on the driver, which bounds the vocabulary a model can hold.
"""

from __future__ import annotations

import uuid

from pyspark.ml.clustering import LDA
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.ranking import top_k_exact, top_k_with_ties
from contrail.session import ensure_checkpoint_dir, shared_dir


def numbered(values: DataFrame, column: str, number: str) -> DataFrame:
    """(number, column): the 0-based position of each distinct value in ascending order.

    Values are sorted by range, so each partition counts its own and adds the
    sizes of those before it; a checkpoint keeps partitions and counts the same.
    """
    ensure_checkpoint_dir(values.sparkSession)
    placed = values.select(column).distinct().orderBy(column).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", 33)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(part.alias("_part")).count().select(
        "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_at").bitwiseAND((1 << 33) - 1)
    return placed.withColumn("_part", part).join(starts, "_part").select(place.cast("int").alias(number), column)


def term_index(counts: DataFrame, term_col: str) -> DataFrame:
    """(term_id, term): 0-based position of each distinct term in code-point order."""
    return numbered(counts, term_col, "term_id")


def document_vectors(cells: DataFrame, doc_col: str, vocab_size: int) -> DataFrame:
    """(doc, features) sparse count vectors from (doc, term_id, n) cells.

    The matrix is written in LIBSVM's text form and read back, which is how
    Spark makes sparse vectors without Python.
    """
    spark = cells.sparkSession
    docs = numbered(cells, doc_col, "_doc").persist()
    entries = F.transform(F.sort_array(F.collect_list(F.struct("term_id", "n"))),
                          lambda cell: F.concat_ws(":", (cell["term_id"] + 1).cast("string"), cell["n"].cast("string")))
    lines = cells.join(docs, doc_col).groupBy("_doc").agg(entries.alias("entries")).select(
        F.concat_ws(" ", F.col("_doc").cast("string"), F.array_join("entries", " ")))
    path = shared_dir(spark, "contrail-matrices", uuid.uuid4().hex)
    lines.write.text(path)
    vectors = spark.read.format("libsvm").option("numFeatures", max(vocab_size, 1)).load(path)
    return vectors.withColumn("_doc", F.col("label").cast("int")).join(docs, "_doc").select(doc_col, "features")


def fit_lda(vectors: DataFrame, k: int, seed: int = 1234, max_iter: int = 50):
    """Expectation maximisation, which reads every document in every pass."""
    return LDA(k=k, seed=seed, maxIter=max_iter, optimizer="em", featuresCol="features").fit(vectors)


def topic_terms(model, index: DataFrame, term_col: str) -> DataFrame:
    """(topic, term, beta): P(term | topic) for every term; topics numbered from 1."""
    vocab = model.vocabSize()
    desc = model.describeTopics(maxTermsPerTopic=vocab)
    rows = desc.select((F.col("topic") + 1).cast("int").alias("topic"),
                       F.inline(F.arrays_zip(F.col("termIndices").alias("term_id"),
                                             F.col("termWeights").alias("beta"))))
    return rows.join(index, "term_id").select("topic", F.col(term_col).alias("term"), "beta")


def top_terms(weights: DataFrame, k: int, ties: bool, group=("topic",)) -> DataFrame:
    order = [F.desc("beta"), F.asc("term")]
    if ties:
        return top_k_with_ties(weights, list(group), [F.desc("beta")], k, rank_col="rank")
    return top_k_exact(weights, list(group), order, k, rank_col="rank")


def document_topics(model, vectors: DataFrame, doc_col: str) -> DataFrame:
    """(doc, topic, proportion) from the fitted model's topic distributions."""
    mix = model.transform(vectors).select(doc_col, vector_to_array("topicDistribution").alias("_p"))
    return mix.select(doc_col, F.posexplode("_p").alias("topic", "proportion")).withColumn(
        "topic", (F.col("topic") + 1).cast("int"))
