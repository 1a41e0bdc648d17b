"""Toxicity scores for whole documents, from a recurrent network over all their windows.

One insult makes a long document toxic, so every overlapping window is scored
and the document takes its highest window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import recurrent as rn
from contrail.llm.words import blocks

#: Most labelled documents that a network is fitted on; the rest only test it.
FIT_DOCUMENTS = 4000
#: Updates of the network, whatever the number of texts; windows in one; step size.
UPDATES, BATCH, RATE = 120, 256, 0.01
#: Step size of word and run vectors. Plain steps follow how often a word occurs, so rare ones aren't learned by heart.
LOOKUP_RATE = 4.0
#: Windows scored at once.
SCORED = 2048


def _steps(ptr: np.ndarray, which: np.ndarray, text: np.ndarray, first: np.ndarray,
           length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct-word rows (step, window), and 1 where a window has a word."""
    step = np.arange(rn.WINDOW)[:, None]
    live = step < length
    return which[np.where(live, ptr[text] + first + step, 0)], live.astype(np.float32)


def _block_scores(net: rn.Network, block) -> np.ndarray:
    """Log-odds of each text of a block: its highest window's, or the base rate's without words."""
    scores = np.full(len(block.ptr) - 1, -np.inf)
    if len(block.hashes):
        ptr, which, word_rows, run_rows = rn.word_parts(block)
        vectors = rn.word_vectors(net, word_rows, run_rows)
        text, first, length = rn.windows(np.diff(ptr))
        for low in range(0, len(text), SCORED):
            part = slice(low, low + SCORED)
            at, live = _steps(ptr, which, text[part], first[part], length[part])
            np.maximum.at(scores, text[part], rn.score_windows(net, vectors, at, live))
    return scores


def _score(batches: Iterator[pa.RecordBatch], net: rn.Network, empty: float, text: str,
           keep: list[str]) -> Iterator[pa.RecordBatch]:
    """The columns ``keep`` and, last, the score of the column ``text``."""
    for batch in batches:
        found = [_block_scores(net, block) for block in blocks(batch.column(text))]
        if found:
            logit = np.concatenate(found)
            score = np.where(np.isneginf(logit), empty, 1 / (1 + np.exp(-np.clip(logit, -30, 30))))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(score)],
                                             names=[*keep, "_score"])


def _log_odds(held: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """How much likelier a toxic text holds each hashed row than another text, smoothed.

    ``held`` counts the texts with each row: first those that aren't toxic, then the toxic ones.
    """
    share = toxic.mean()
    odds = np.log((held[1] + 4 * share) / (held[0] + 4 * (1 - share)))
    return np.clip(odds - np.log(share / (1 - share)), -4, 4)


def fit_network(texts: pa.Array, toxic: np.ndarray, seed: int = 5) -> rn.Network:
    """Fit a network to labelled texts.

    Each pass finds every text's highest window and trains on it, and on one
    random window of each text that isn't toxic.
    """
    rng = np.random.default_rng(seed)
    parts = [(block.first, *rn.word_parts(block)) for block in blocks(texts) if len(block.hashes)]
    word_texts, run_texts = np.zeros((2, rn.WORD_ROWS)), np.zeros((2, rn.RUN_ROWS))
    if not parts or not 0 < toxic.sum() < len(toxic):
        share = (toxic.sum() + 1) / (len(toxic) + 2)
        return rn.fresh_network(rng, word_texts[0], run_texts[0], float(np.log(share / (1 - share))))
    for first_text, ptr, which, word_rows, run_rows in parts:
        owner = np.repeat(np.arange(len(ptr) - 1), np.diff(ptr))
        for counts, rows in ((word_texts, word_rows[:, None]), (run_texts, run_rows)):
            row = rows[which]
            pairs = np.unique((owner[:, None] * counts.shape[1] + row)[row >= 0])
            np.add.at(counts, (toxic[first_text + pairs // counts.shape[1]], pairs % counts.shape[1]), 1)
    words, runs = _log_odds(word_texts, toxic), _log_odds(run_texts, toxic)
    net = rn.fresh_network(rng, words, runs, -1.0)
    memory = {name: (np.zeros_like(value), np.zeros_like(value)) for name, value in net.items()
              if name not in ("words", "runs")}
    step = turn = 0
    while step < UPDATES:
        for first_text, ptr, which, word_rows, run_rows in parts:
            text, first, length = rn.windows(np.diff(ptr))
            if turn:
                vectors = rn.word_vectors(net, word_rows, run_rows)
                logit = np.concatenate([rn.score_windows(net, vectors, *_steps(
                    ptr, which, text[k: k + SCORED], first[k: k + SCORED], length[k: k + SCORED]))
                    for k in range(0, len(text), SCORED)])
            else:
                lead = np.maximum(words[word_rows], np.where(run_rows >= 0, runs[run_rows], -4).max(axis=1))
                at, live = _steps(ptr, which, text, first, length)
                logit = np.where(live > 0, lead[at], -9).max(axis=0)
            order = np.lexsort((logit, text))
            top = order[np.append(text[order][1:] != text[order][:-1], True)]
            other = rng.permutation(len(text))[: len(top)]
            chosen = np.concatenate([top, other[toxic[first_text + text[other]] == 0]])
            chosen = rng.permutation(chosen)
            for low in range(0, len(chosen), BATCH):
                pick = chosen[low: low + BATCH]
                at, live = _steps(ptr, which, text[pick], first[pick], length[pick])
                used, at = np.unique(at, return_inverse=True)
                _, grads = rn.gradients(net, word_rows[used], run_rows[used], at.reshape(live.shape), live,
                                        toxic[first_text + text[pick]].astype(np.float32))
                step += 1
                for name, value in net.items():
                    if name in ("words", "runs"):
                        value -= LOOKUP_RATE * grads[name]
                        continue
                    mean, square = memory[name]
                    mean += 0.1 * (grads[name] - mean)
                    square += 0.01 * (grads[name] ** 2 - square)
                    value -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
        turn += 1
    return net


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: a fifth of all, by the checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit_on_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  fit_documents: int = FIT_DOCUMENTS) -> tuple[rn.Network, float]:
    """A network fitted on labelled texts, and their share of toxic ones.

    ``labels(doc_id, toxic)`` marks some documents with 0 or 1. At most
    ``fit_documents`` of those that are not held out, chosen by a hash of the
    id, are used; this bounds what reaches the driver.
    """
    picked = (labels.where("toxic in (0, 1) and doc_id is not null").where(~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_documents))
    sample = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
              .join(F.broadcast(picked), "doc_id").select("doc_id", "toxic", "text").toArrow()
              .sort_by([("doc_id", "ascending"), ("text", "ascending")]))
    toxic = sample.column("toxic").to_numpy().astype(np.int64)
    texts = pa.concat_arrays([pa.array([], sample.schema.field("text").type), *sample.column("text").chunks])
    return fit_network(texts, toxic), float((toxic.sum() + 1) / (len(toxic) + 2))


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    fit_documents: int = FIT_DOCUMENTS) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted``, one row per row of ``docs``.

    The network is fitted by ``fit_on_labels``; scores depend on texts alone.

    Defined cases: a null or wordless text scores the share of toxic labels; a
    null id is not held out; null labels are left out; without labels of both
    kinds every text scores about that share; rows that repeat an id are scored
    each by its own text; an empty table gives no rows; other columns are not
    read.
    """
    net, share = fit_on_labels(docs, labels, id_col, text_col, fit_documents)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    scored = texts.mapInArrow(partial(_score, net=net, empty=share, text="text", keep=["doc_id"]),
                              f"doc_id {dict(texts.dtypes)['doc_id']}, _score double")
    return scored.select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), F.col("_score").alias("score"),
        (F.col("_score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score under 0.5, with all their columns."""
    net, share = fit_on_labels(docs, labels, id_col, text_col)
    schema = docs.limit(0).withColumn("_score", F.lit(0.0)).schema
    scored = docs.mapInArrow(partial(_score, net=net, empty=share, text=text_col, keep=docs.columns), schema)
    return scored.where("_score < 0.5").drop("_score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones."""
    return toxicity_scores(spark.read.parquet(f"{data_dir}/documents.parquet"),
                           spark.read.parquet(f"{data_dir}/labels.parquet"))
