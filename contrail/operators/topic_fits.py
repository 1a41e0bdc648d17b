"""Topics of many short documents, fitted in passes over their word counts.

The model is that of Spark's LDA with expectation maximisation, which keeps a
graph of all words of all documents and shuffles it in every pass. Here each
task works out the topic proportions of its own documents and adds up how often
every topic uses every term. Only these sums are shuffled, so a pass moves as
much as the vocabulary needs, however many documents there are.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.sources.snapshots import saved

# Tasks receive this module's functions themselves, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Words that each document, over all topics, and each topic, for every term, hold before any are read; Spark's defaults.
DOCUMENT_PRIOR = 50.0
TERM_PRIOR = 0.1
STEPS_IN_PASS = 5
FINAL_STEPS = 100


def document_words(cells: DataFrame, doc: str) -> DataFrame:
    """(doc, term_ids, counts), one row a document, from (doc, term_id, n) cells."""
    words = F.sort_array(F.collect_list(F.struct("term_id", "n")))
    return saved(cells.groupBy(doc).agg(words.alias("_w")).select(doc, F.col("_w.term_id").alias("term_ids"), F.col("_w.n").alias("counts")))


def proportions(used: np.ndarray, counts: np.ndarray, starts: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Topic proportions of each document, and how each of its words is shared out among topics.

    ``used`` holds the weight that every topic gives to a word; a document's
    words begin at its place in ``starts``.
    """
    topics = used.shape[1]
    sizes = np.diff(starts, append=len(counts))
    mix = np.full((len(starts), topics), 1 / topics)
    for _ in range(steps):
        shared = np.repeat(mix, sizes, axis=0) * used
        shared *= (counts / shared.sum(axis=1))[:, None]
        new = np.add.reduceat(shared, starts, axis=0) + DOCUMENT_PRIOR / topics
        new /= new.sum(axis=1, keepdims=True)
        moved, mix = np.abs(new - mix).max(), new
        if moved < 1e-9:
            break
    return mix, shared


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms, counts = batch.column("term_ids"), batch.column("counts")
    starts = terms.offsets.to_numpy()[:-1] - terms.offsets[0].as_py()
    return terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(float), starts


def _uses(batches: Iterator[pa.RecordBatch], weights) -> Iterator[pa.RecordBatch]:
    """How often each topic uses each term in a task's documents."""
    total = np.zeros(weights.value.shape)
    for batch in batches:
        if len(batch):
            terms, counts, starts = _words(batch)
            _, shared = proportions(weights.value[terms], counts, starts, STEPS_IN_PASS)
            for topic, own in enumerate(shared.T):
                total[:, topic] += np.bincount(terms, own, len(total))
    cells = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], names=["cell", "value"])


def _mixes(batches: Iterator[pa.RecordBatch], weights) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            terms, counts, starts = _words(batch)
            mix, _ = proportions(weights.value[terms], counts, starts, FINAL_STEPS)
            places = pa.array(np.arange(0, mix.size + 1, mix.shape[1]), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(places, pa.array(mix.ravel()))], names=["doc", "mix"])


def fit_topics(documents: DataFrame, terms: int, topics: int, seed: int, passes: int = 50) -> np.ndarray:
    """The probability of each term (a row) in each topic (a column); ``documents`` comes from ``document_words``."""
    context = documents.sparkSession.sparkContext
    weights = np.random.default_rng(seed).gamma(1.0, size=(terms, topics))
    weights /= weights.sum(axis=0)
    for _ in range(passes):
        shared = context.broadcast(weights)
        sums = documents.select("term_ids", "counts").mapInArrow(partial(_uses, weights=shared), "cell long, value double").groupBy(
            "cell").agg(F.sum("value").alias("value")).toPandas()
        weights = np.full(terms * topics, TERM_PRIOR)
        weights[sums["cell"]] += sums["value"]
        weights = weights.reshape(terms, topics)
        weights /= weights.sum(axis=0)
        shared.unpersist()
    return weights


def topic_mix(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc, topic, proportion) for every document and topic; topics are numbered from 1."""
    doc = documents.columns[0]
    shared = documents.sparkSession.sparkContext.broadcast(weights)
    found = documents.mapInArrow(partial(_mixes, weights=shared), f"doc {documents.schema[doc].dataType.simpleString()}, mix array<double>")
    return found.select(F.col("doc").alias(doc), F.posexplode("mix").alias("topic", "proportion")).withColumn(
        "topic", (F.col("topic") + 1).cast("int"))


def term_weights(weights: np.ndarray, index: DataFrame, term: str) -> DataFrame:
    """(topic, term, beta): the probability of every term in every topic."""
    rows = index.sparkSession.createDataFrame([(i, own) for i, own in enumerate(weights.tolist())], "term_id int, _betas array<double>")
    return rows.join(index, "term_id").select(F.posexplode("_betas").alias("topic", "beta"), F.col(term).alias("term")).select(
        (F.col("topic") + 1).cast("int").alias("topic"), "term", "beta")
