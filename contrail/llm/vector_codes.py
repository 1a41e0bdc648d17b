"""Vectors as short codes: for each part of a vector, the nearest entry of a small codebook.

Codebooks come from k-means over whole numbers. Most distances are never
computed: each part keeps an upper bound of the distance to its entry, lower
bounds for the next closest ones in order, and one outer bound for all others.
Entries move little from round to round, so the bounds mostly show that the
nearest entry stayed the same; where they don't, exact distances decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.heavy_keys import with_group_values
from contrail.llm.scratch import Scratch

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Components are clipped to this size, so that squared distances fit 64 bits.
LARGEST = 1 << 15
#: Added to upper and taken from lower bounds, far more than rounding can cost them.
SLACK = 1e-2

STATE = "vec_id long, label {label}, whole array<int>, near array<tinyint>, bounds array<float>, error long, sums array<long>"


def _exact(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of each point to its row of entries."""
    away = points[:, None, :] - entries
    return np.einsum("ijk,ijk->ij", away, away)


def _search_all(points: np.ndarray, book: np.ndarray, listed: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry and the ``listed`` next ones, with bounds, from all distances."""
    squares = np.stack([_exact(points, entry[None, None, :])[:, 0] for entry in book], axis=1)
    order = np.argsort(squares, axis=1, kind="stable")
    far = np.sqrt(np.take_along_axis(squares, order, axis=1).astype(np.float64))
    bounds = np.full((len(points), listed + 2), np.inf)
    known = min(len(book), listed + 2)
    bounds[:, :known] = far[:, :known] - SLACK
    bounds[:, 0] = far[:, 0] + SLACK
    near = np.zeros((len(points), listed + 1), np.int64)
    near[:, :min(len(book), listed + 1)] = order[:, : listed + 1]
    return near, bounds


def _assign(points: np.ndarray, book: np.ndarray, moved: np.ndarray, near: np.ndarray, bounds: np.ndarray) -> int:
    """Bring ``near`` and ``bounds`` up to date in place; the number of listed entries that any search needed."""
    listed = near.shape[1] - 1
    bounds[:, 0] += moved[near[:, 0]]
    bounds[:, 1:-1] -= moved[near[:, 1:]]
    bounds[:, -1] -= moved.max()
    unsure = np.flatnonzero(bounds[:, 0] >= bounds[:, 1:].min(axis=1))
    now = np.sqrt(_exact(points[unsure], book[near[unsure, :1]])[:, 0].astype(np.float64))
    bounds[unsure, 0] = now + SLACK
    unsure = unsure[bounds[unsure, 0] >= bounds[unsure, 1:].min(axis=1)]
    beyond = bounds[unsure, 0] >= bounds[unsure, -1]
    outside, inside = unsure[beyond], unsure[~beyond]
    if len(outside):
        near[outside], bounds[outside] = _search_all(points[outside], book, listed)
    if not len(inside):
        return listed if len(outside) else 0
    # Only listed entries whose lower bound doesn't rule them out are measured.
    open_ = bounds[inside, :-1] <= bounds[inside, :1]
    open_[:, 0] = True
    row, column = np.nonzero(open_)
    squares = np.full(open_.shape, np.iinfo(np.int64).max)
    entry = near[inside]
    squares[row, column] = _exact(points[inside][row], book[entry[row, column]][:, None, :])[:, 0]
    low = np.where(open_, np.sqrt(squares.astype(np.float64)) - SLACK, bounds[inside, :-1])
    least = squares.min(axis=1, keepdims=True)
    best = np.where(squares == least, entry, len(book)).argmin(axis=1)
    low[np.arange(len(inside)), best] = -np.inf  # the nearest goes first, the others by their bounds
    order = np.argsort(low, axis=1, kind="stable")
    near[inside] = np.take_along_axis(entry, order, axis=1)
    bounds[inside, :-1] = np.take_along_axis(low, order, axis=1)
    bounds[inside, 0] = np.sqrt(least[:, 0].astype(np.float64)) + SLACK
    return listed if len(outside) else int(open_.sum(axis=1).max()) - 1


def _matrix(column: pa.Array, rows: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(rows, -1)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    flat = values.reshape(len(values), -1)
    ends = np.arange(0, flat.size + 1, max(flat.shape[1], 1), dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.ravel(), kind))


def _round(batches: Iterator[pa.RecordBatch], books: np.ndarray, moved: np.ndarray | None, had: int,
           listed: int) -> Iterator[pa.RecordBatch]:
    """Assign every vector; the last row holds the sums and counts of each entry's parts."""
    parts, entries, width = books.shape
    sums, counts, used, schema = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64), 0, None
    for batch in batches:
        rows, schema = batch.num_rows, batch.schema
        if not rows:
            continue
        whole = _matrix(batch.column("whole"), rows, np.int64).reshape(rows, parts, width)
        near = np.zeros((rows, parts, listed + 1), np.int64)
        bounds = np.zeros((rows, parts, listed + 2))
        if moved is not None:
            old = _matrix(batch.column("near"), rows, np.int64).reshape(rows, parts, had + 1)
            kept = _matrix(batch.column("bounds"), rows, np.float64).reshape(rows, parts, had + 2)
            near[:], bounds[:, :, :-1] = old[:, :, : listed + 1], kept[:, :, : listed + 1]
            bounds[:, :, -1] = kept[:, :, listed + 1:].min(axis=2)
        error = np.zeros(rows, np.int64)
        for p in range(parts):
            points = whole[:, p]
            if moved is None:
                near[:, p], bounds[:, p] = _search_all(points, books[p], listed)
            else:
                used = max(used, _assign(points, books[p], moved[p], near[:, p], bounds[:, p]))
            chosen = near[:, p, 0]
            error += _exact(points, books[p][chosen][:, None, :])[:, 0]
            counts[p] += np.bincount(chosen, minlength=entries)
            for j in range(width):  # exact: a batch's sums stay far below 2**53
                sums[p, :, j] += np.bincount(chosen, points[:, j], entries).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), batch.column("label"), batch.column("whole"), _lists(near, pa.int8()),
             _lists(bounds.astype(np.float32), pa.float32()), pa.array(error), pa.nulls(rows, pa.list_(pa.int64()))],
            names=["vec_id", "label", "whole", "near", "bounds", "error", "sums"])
    if schema is not None:
        total = np.concatenate([sums.ravel(), counts.ravel(), [used]])
        blank = [pa.nulls(1, kind) for kind in (pa.int64(), schema.field("label").type, pa.list_(pa.int32()),
                                                pa.list_(pa.int8()), pa.list_(pa.float32()), pa.int64())]
        yield pa.RecordBatch.from_arrays([*blank, _lists(total[None, :], pa.int64())],
                                         names=["vec_id", "label", "whole", "near", "bounds", "error", "sums"])


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
             parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
             scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as an array of parts, entries and components.

    The table has ``vec_id, label, code, error``: the entry number of each part
    and the squared distance to the vector that the code stands for, in units of
    ``1 / scale``. Codebooks start as the parts of the vectors with the smallest
    ids; each round moves an entry to the mean of its parts, rounded down.

    Assignments and bounds are a table that each round reads and writes anew.
    Only the entries' sums reach the driver, from one row of each task. The
    number of listed bounds starts at a quarter of the entries and falls, to an
    eighth at least, when no search needed more.

    Defined cases: vectors that are null, or hold null or non-finite components,
    have no row, nor have those of another length than the one with the smallest
    id; components beyond 32768 count as that; a length that isn't a multiple of
    ``parts`` is filled up with zeros; rows that repeat an id each have a code,
    and a null id is the smallest; an empty table gives no rows.
    """
    scratch = Scratch(vectors.sparkSession, "vector-codes")
    value = F.col(vector_col)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(value, lambda x: F.floor(
        F.greatest(F.least(x.cast("double"), F.lit(float(LARGEST))), F.lit(-float(LARGEST))) * scale).cast("int"))
    kept = vectors.where(value.isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"), whole.alias("whole"))
    first = kept.select("vec_id", "whole").orderBy("vec_id", "whole").limit(entries).collect()
    length = len(first[0]["whole"]) if first else parts
    width = max(1, -(-length // parts))
    fill = F.array_repeat(F.lit(0), parts * width - length)
    schema = STATE.format(label=kept.schema["label"].dataType.simpleString())
    state = kept.where(F.size("whole") == length).withColumn("whole", F.concat("whole", fill))
    start = [r["whole"] + [0] * (parts * width - length) for r in first if len(r["whole"]) == length]
    books = np.array(start or [[0] * parts * width], np.int64).reshape(-1, parts, width).transpose(1, 0, 2)

    moved, had, listed = None, 0, max(1, entries // 4)
    for turn in range(rounds + 1):
        done = scratch.save(state.mapInArrow(partial(_round, books=books, moved=moved, had=had, listed=listed), schema))
        if turn:
            scratch.discard(last)
        last, state = done, done.where("sums is null")
        if turn == rounds:
            break
        each = done.where("sums is not null").select(F.posexplode("sums").alias("place", "n"))
        total = {r["place"]: (r["n"], r["most"]) for r in
                 each.groupBy("place").agg(F.sum("n").alias("n"), F.max("n").alias("most")).collect()}
        if not total:
            break
        flat = np.array([total[i][0] for i in range(len(total))], np.int64)
        sums, counts = flat[: books.size].reshape(books.shape), flat[books.size: -1].reshape(books.shape[:2])
        after = np.where(counts[:, :, None] > 0, sums // np.maximum(counts, 1)[:, :, None], books)
        step = (after - books).astype(np.float64)
        had, needed = listed, total[len(total) - 1][1]
        if moved is not None:
            listed = min(listed, max(entries // 8, needed, 1))
        moved, books = np.sqrt((step * step).sum(axis=2)), after
    code = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(parts - 1)),
                                    lambda p: F.lpad(F.lower(F.hex(F.get("near", p * (listed + 1)))), 2, "0")), "")
    return state.select("vec_id", "label", code.alias("code"), "error"), books


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, their errors by vector and by label, and a digest of the codebooks."""
    codes, books = compress(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return with_group_values(codes, ["label"], {"label_error": F.sum("error")}).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
