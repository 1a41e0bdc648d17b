"""Find and cut passages that documents copy from one another.

Copied paragraphs are often pasted into the middle of others, so line breaks
cannot delimit them: every run of 50 words counts as a paragraph. Its min-hash
values are the runs of 8 words with the least hash, one for each of several hash
functions. Neighbouring paragraphs mostly share them, which leaves one value of
a function for some 20 words. Each value is a band of its own, so a changed word
hides a paragraph only if it falls into the least run of every function.
Documents with a common value are compared word by word, in whole, with the first
one of them. Where that one has the value but not the passage, all paragraphs
around it are keyed again, by their whole text and by pairs of min-hash values, so
that the others still find one another.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.components import connected_components
from contrail.llm.scratch import Scratch
from contrail.llm.words import blocks, constants, mix, powers_of_step

SHINGLE, PARAGRAPH = 5, 50
#: Shingles of a paragraph, and how many of them two paragraphs share at a
#: Jaccard similarity of 0.8: shared / (2 * all - shared) >= 0.8.
SHINGLES = PARAGRAPH - SHINGLE + 1
SHARED = -(-8 * SHINGLES // 9)
#: Words in a key, and hash functions. With one word changed, a paragraph keeps 35
#: of 51 keys, so all functions miss it with probability (16 / 51)**8, 1 in 10,000.
KEY, BANDS = 8, 8
#: Pairs of min-hash values that key a paragraph around a value that many share.
PAIRS = 8


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` over every run of ``width`` values."""
    out, span = values, 1
    while span * 2 <= width:
        out = best(out[:-span], out[span:])
        span *= 2
    count = len(values) - width + 1
    return best(out[:count], out[width - span: width - span + count])


def _runs(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` words, given by their 32-bit hashes."""
    count = max(len(words) - width + 1, 0)
    weights = constants(width, 31)
    return mix(sum((words[j: j + count] * weights[j] for j in range(width)), np.zeros(count, np.uint64)))


def _band_keys(hashes: np.ndarray, ptr: np.ndarray, bands: int) -> tuple[np.ndarray, np.ndarray]:
    """``(text, key)`` of the min-hash values of a block's paragraphs, sorted and distinct."""
    counts = np.diff(ptr)
    if counts.max(initial=0) < PARAGRAPH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    runs, span = _runs(hashes >> np.uint64(32), KEY), PARAGRAPH - KEY + 1
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(hashes) - PARAGRAPH + 1)
    whole = place + PARAGRAPH <= ptr[1:][text[place]]
    pad, chosen = np.zeros(span - 1, np.uint64), np.zeros(len(runs), bool)
    for flip in constants(bands, 32):
        values = mix(runs ^ flip) | np.uint64(1)
        least = np.where(whole, _sliding(values, span, np.minimum), np.uint64(0))
        chosen |= values == _sliding(np.concatenate([pad, least, pad]), span, np.maximum)
    at = np.flatnonzero(chosen)
    owner, key = text[at], runs[at]
    order = np.lexsort((key, owner))
    owner, key = owner[order], key[order]
    fresh = np.append(True, (owner[1:] != owner[:-1]) | (key[1:] != key[:-1]))
    return owner[fresh], key[fresh]


def _sign(batches: Iterator[pa.RecordBatch], bands: int) -> Iterator[pa.RecordBatch]:
    """Band keys of each document."""
    for batch in batches:
        ids = batch.column("doc_id")
        for block in blocks(batch.column("text")):
            owner, key = _band_keys(block.hashes, block.ptr, bands)
            rows = len(block.ptr) - 1
            at = np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [ids.slice(block.first, rows), pa.ListArray.from_arrays(pa.array(at), pa.array(key.view(np.int64)))],
                names=["doc_id", "keys"])


def _carry_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by its words, as packed 32-bit hashes."""
    for batch in batches:
        packed = [(block.hashes[block.ptr[i]: block.ptr[i + 1]] >> np.uint64(32)).astype(np.uint32).tobytes()
                  for block in blocks(batch.column("text")) for i in range(len(block.ptr) - 1)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(packed, pa.binary())],
                                         names=[*batch.schema.names[:-1], "words"])


def _alignments(words: np.ndarray, source: np.ndarray) -> Iterator[int]:
    """Shifts of ``source`` at which a paragraph of ``words`` may agree; send the shingles that are settled.

    The k-th place of a shingle in ``words`` meets its k-th place in ``source``
    first, then the next one, until each has met all. Long repetitive texts are
    thus settled by their first few shifts.
    """
    mine, theirs = _runs(words, SHINGLE), _runs(source, SHINGLE)
    order = np.argsort(theirs, kind="stable")
    theirs = theirs[order]
    low = np.searchsorted(theirs, mine)
    many = np.searchsorted(theirs, mine, "right") - low
    at, met = np.flatnonzero(many), 0
    if len(at) < SHARED:
        return
    own = np.argsort(mine, kind="stable")
    ranked, rank = mine[own], np.empty(len(mine), np.int64)
    rank[own] = np.arange(len(mine)) - np.searchsorted(ranked, ranked)
    votes, tried = np.zeros(len(words) + len(source) + 2, np.int64), set()
    while len(at):
        shift = at - order[low[at] + (rank[at] + met) % many[at]] + len(source)
        np.add.at(votes, shift, 1)
        near = np.unique(shift)
        for s in near[votes[near - 1] + votes[near] + votes[near + 1] >= SHARED].tolist():
            if s not in tried:
                tried.add(s)
                settled = yield s - len(source)
        met += 1
        at = at[many[at] > met]
        if tried:
            at = at[~settled[at]]


def _copied(words: np.ndarray, source: np.ndarray) -> list[tuple[int, int]]:
    """Ranges of ``words`` whose paragraphs agree with one of ``source``, wherever it stands there."""
    if min(len(words), len(source)) < PARAGRAPH:
        return []
    near = np.zeros(len(words) - PARAGRAPH + 1, bool)
    settled = np.zeros(len(words) - SHINGLE + 1, bool)
    shifts = _alignments(words.astype(np.uint64), source.astype(np.uint64))
    middle = next(shifts, None)
    while middle is not None:
        same = np.zeros(len(settled), np.int32)
        for shift in (middle - 1, middle, middle + 1):
            low, high = max(0, shift), min(len(words), len(source) + shift)
            if high - low >= SHINGLE:
                equal = words[low:high] == source[low - shift: high - shift]
                same[low: high - SHINGLE + 1] |= _sliding(equal, SHINGLE, np.logical_and)
        total = np.concatenate([[0], np.cumsum(same)])
        found = total[SHINGLES:] - total[:-SHINGLES] >= SHARED
        near |= found
        edge = np.zeros(len(settled) + 1, np.int64)
        edge[: len(found)] += found
        edge[SHINGLES: SHINGLES + len(found)] -= found
        settled |= np.cumsum(edge[:-1]) > 0
        try:
            middle = shifts.send(settled)
        except StopIteration:
            break
    at = np.flatnonzero(near)
    if not len(at):
        return []
    cuts = np.flatnonzero(np.diff(at) > PARAGRAPH)
    firsts, lasts = at[np.append(0, cuts + 1)], at[np.append(cuts, len(at) - 1)]
    return list(zip(firsts.tolist(), (lasts + PARAGRAPH).tolist()))


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shared passages of each pair, and places of shared keys outside of them (``KEY`` words long)."""
    for batch in batches:
        rows = []
        columns = [batch.column(c).to_pylist() for c in ("doc_id", "digest", "copy_of", "keys", "words", "source")]
        for doc_id, digest, copy_of, keys, words, source in zip(*columns):
            words = np.frombuffer(words, np.uint32)
            ranges = _copied(words, np.frombuffer(source, np.uint32))
            met = np.flatnonzero(np.isin(_runs(words.astype(np.uint64), KEY), np.array(keys, np.int64).view(np.uint64)))
            for first, last in ranges:
                met = met[(met < first) | (met + KEY > last)]
            rows += [(doc_id, digest, copy_of, *found) for found in ranges]
            rows += [(doc_id, digest, copy_of, start, start + KEY) for start in met.tolist()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(
                (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
            names=["doc_id", "digest", "copy_of", "first", "last"])


def _key_paragraphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of all whole paragraphs that hold one of a document's places."""
    flips, places = constants(2 * PAIRS, 33), constants(2 * PAIRS, 34)
    for batch in batches:
        ids, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for doc_id, held, packed in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "places", "words"))):
            words = np.frombuffer(packed, np.uint32).astype(np.uint64)
            at = np.unique(np.add.outer(np.array(held), np.arange(KEY - PARAGRAPH, 1)))
            at = at[(at >= 0) & (at + PARAGRAPH <= len(words))]
            if not len(at):
                continue
            forward, back = powers_of_step(len(words) + 1)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words) * forward[: len(words)])])
            found, runs = [mix((sums[at + PARAGRAPH] - sums[at]) * back[at])], _runs(words, SHINGLE)
            for k in range(0, 2 * PAIRS, 2):
                one, two = (_sliding(mix(runs ^ flips[j]), SHINGLES, np.minimum)[at] * places[j] for j in (k, k + 1))
                found.append(mix(one + two))
            key = np.unique(np.concatenate(found))
            ids.append(np.full(len(key), doc_id))
            keys.append(key)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(ids)), pa.array(np.concatenate(keys).view(np.int64))], names=["doc_id", "key"])


def _meetings(keys: DataFrame) -> DataFrame:
    """Each document with the first one that has a key of it, and their common keys."""
    shared = (keys.groupBy("key").agg(F.min("doc_id").alias("copy_of"), F.max("doc_id").alias("most"))
              .where("copy_of < most").select("key", "copy_of"))
    return (keys.join(shared, "key").where("doc_id <> copy_of")
            .groupBy("doc_id", "copy_of").agg(F.collect_set("key").alias("keys")))


def _compared(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """What ``_verify`` finds in the pairs of ``_meetings``."""
    return (pairs.join(words, "doc_id")
            .join(words.select(F.col("doc_id").alias("copy_of"), F.col("words").alias("source")), "copy_of")
            .select("doc_id", "digest", "copy_of", "keys", "words", "source")
            .mapInArrow(_verify, "doc_id long, digest long, copy_of long, first int, last int"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      bands: int = BANDS) -> DataFrame:
    """Documents that share a passage of 50 words or more with another one.

    Returns ``doc_id, component_id, digest, removals``: the least id reachable
    over shared passages, a hash of the text, and the word ranges
    ``(first, last, copy_of)`` to cut, ``last`` not included. A passage stays in
    the document with the least id; that document has a row of its own, with
    nothing to cut there. Documents without a shared passage have no row.

    Passages agree when 80% of the union of their 5-word shingles is common.

    Defined cases: null texts and ids, and texts under 50 words, have no row;
    a passage that repeats within one document only is left alone; rows that
    repeat an id count as one document with one of their texts, and ``digest``
    tells which; an empty table gives no rows; other columns are not read.
    """
    scratch = Scratch(docs.sparkSession, "repeated-passages")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where(
        "doc_id is not null and text is not null")
    signed = scratch.save(texts.mapInArrow(partial(_sign, bands=bands), "doc_id long, keys array<long>"))
    pairs = scratch.save(_meetings(signed.select("doc_id", F.explode("keys").alias("key"))))
    scratch.discard(signed)
    involved = pairs.select(F.explode(F.array("doc_id", "copy_of")).alias("doc_id")).distinct()
    words = scratch.save(
        texts.join(involved, "doc_id", "left_semi").select("doc_id", F.xxhash64("text").alias("digest"), "text")
        .mapInArrow(_carry_words, "doc_id long, digest long, words binary")
        .groupBy("doc_id").agg(F.max(F.struct("digest", "words")).alias("w")).select("doc_id", "w.*"))
    compared = scratch.save(_compared(pairs, words))
    passage = F.col("last") - F.col("first") >= PARAGRAPH
    places = compared.where(~passage).groupBy("doc_id").agg(F.collect_set("first").alias("places"))
    paragraphs = places.join(words, "doc_id").select("doc_id", "places", "words").mapInArrow(
        _key_paragraphs, "doc_id long, key long")
    later = scratch.save(_compared(_meetings(scratch.save(paragraphs)), words))
    found = compared.unionByName(later).where(passage)
    groups = connected_components(found.select(F.col("doc_id").alias("a"), F.col("copy_of").alias("b")), scratch)
    ranges = found.groupBy("doc_id", "digest", "first", "last").agg(F.min("copy_of").alias("copy_of"))
    cuts = ranges.groupBy("doc_id").agg(F.first("digest").alias("digest"), F.sort_array(F.collect_set(
        F.struct("first", "last", "copy_of"))).alias("removals"))
    return (groups.withColumnRenamed("node", "doc_id").join(cuts, "doc_id", "left")
            .select("doc_id", F.col("component").alias("component_id"), "digest",
                    F.coalesce("removals", F.array().cast("array<struct<first:int,last:int,copy_of:bigint>>"))
                    .alias("removals")))


def _cut_words(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.Series:
    """Each text without the words of its ranges; what stays is unchanged."""
    out = texts.copy()
    for i, (first, last) in enumerate(zip(firsts, lasts)):
        if first is None or not len(first):
            continue
        block = next(blocks(pa.array([texts.iloc[i]], pa.string())))
        keep = np.ones(len(block.data) + 1, bool)
        for low, high in zip(first, last):
            after = block.starts[high] if high < len(block.starts) else len(block.data)
            keep[block.starts[low]: after] = False
        out.iloc[i] = block.data[keep[:-1]].tobytes().decode("utf-8")
    return out


def without_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``docs`` with the ranges of ``repeated_passages`` cut from their texts.

    Documents of which no word is left go; all others keep their row, and all
    columns keep their names and order.
    """
    cuts = passages.where(F.size("removals") > 0).select(
        F.col("doc_id").alias("_cut_id"), F.col("digest").alias("_cut_digest"),
        F.col("removals.first").alias("_cut_first"), F.col("removals.last").alias("_cut_last"))
    text = F.col(text_col)
    joined = docs.join(cuts, (F.col(id_col) == F.col("_cut_id")) & (F.xxhash64(text) == F.col("_cut_digest")), "left")
    # Declared nondeterministic, so that the filter below reads its result and doesn't compute it again.
    cut_words = F.pandas_udf(_cut_words, "string").asNondeterministic()
    cut = joined.withColumn(text_col, cut_words(text, "_cut_first", "_cut_last"))
    return cut.where(F.col("_cut_id").isNull() | text.rlike("[^ \\t-\\r]")).select(*docs.columns)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share passages, their groups, and the word ranges to cut."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
