"""Exact nearest vectors by inner product, over many M-trees."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm import metric_tree as mt
from contrail.llm.scratch import Scratch

#: Vectors in a tree; the fewest queries that one task runs against it, and how many where there are plenty.
TREE_ROWS, QUERY_ROWS, MANY_QUERY_ROWS = 8192, 512, 4096


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The ``vector`` column as rows of ``width``; shorter vectors end in zeros."""
    column = batch.column("vector")
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Ids and vectors of each block; a block's rows follow one another."""
    block, ids, rows = None, [], []
    for batch in batches:
        numbers, vectors = batch.column("block").to_numpy(), _matrix(batch, width)
        cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if numbers[a] != block and ids:
                yield block, np.concatenate(ids), np.concatenate(rows)
                ids, rows = [], []
            block = int(numbers[a])
            ids.append(batch.column("vec_id").to_numpy()[a:b])
            rows.append(vectors[a:b])
    if ids:
        yield block, np.concatenate(ids), np.concatenate(rows)


def _packed(block: int, content: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([pickle.dumps(content)], pa.binary())],
                                      names=["block", "packed"])


def _grow(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for block, ids, rows in _blocks(batches, width):
        yield _packed(block, mt.build(ids, rows))


def _gather(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for block, ids, rows in _blocks(batches, width):
        yield _packed(block, (ids, rows))


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed_tree, packed_queries in zip(batch.column("tree"), batch.column("queries")):
            tree, (ids, rows) = pickle.loads(packed_tree.as_py()), pickle.loads(packed_queries.as_py())
            found = [mt.search(tree, query_id, row, k) for query_id, row in zip(ids, rows)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids, [len(f[0]) for f in found])), pa.array(np.concatenate([f[0] for f in found])),
                 pa.array(np.concatenate([f[1] for f in found]).astype(np.int64))],
                names=["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """The ``k`` best matches of every query row among all other rows.

    Components become ``floor(scale * x)``; the score is their inner product,
    exact to 2**53. Returns ``query_id, rank, vec_id, score``, ranks from 1,
    ties to the smaller id, and all matches where there are fewer than ``k``.

    Vectors are dealt into trees of about 8192 by a hash of their id; every
    block of queries is run against every tree, and the best of all trees are
    ranked. Neither side is ever held whole: blocks meet in a sorted join, because
    a broadcast would gather a copy of every query block for every tree. Large
    tables take larger query blocks, so that trees are copied less often.

    Defined cases: null vectors, null ids and vectors with null, infinite or
    not-a-number components take no part; shorter vectors count as ending in
    zeros; of query rows that repeat an id the least vector is used, and no row
    with a query's id is its match; an empty table gives no rows; other columns
    are not read.
    """
    scratch = Scratch(vectors.sparkSession, "vector-search")
    value = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    whole = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    rows = scratch.save(vectors.where(F.col(id_col).isNotNull() & F.coalesce(whole, F.lit(False))).select(
        F.col(id_col).cast("long").alias("vec_id"), value.alias("vector"), is_query.alias("asks")))
    count, asked, width = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector"))).first()
    trees = max(1, -(-count // TREE_ROWS))
    parts = max(1, min(-(-asked // QUERY_ROWS), max(16, -(-asked // MANY_QUERY_ROWS))))

    def dealt(table: DataFrame, blocks: int) -> DataFrame:
        return (table.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), "vec_id", "vector")
                .repartition("block").sortWithinPartitions("block", "vec_id"))

    asking = rows.where("asks").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    grown = scratch.save(dealt(rows, trees).mapInArrow(partial(_grow, width=width or 0), "block int, packed binary"))
    queries = scratch.save(dealt(asking, parts).mapInArrow(partial(_gather, width=width or 0), "block int, packed binary"))
    meetings = (queries.select(F.col("block").alias("part"), F.col("packed").alias("queries"),
                               F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("block"))
                .join(grown.withColumnRenamed("packed", "tree").hint("merge"), "block").repartition("block", "part"))
    found = meetings.select("tree", "queries").mapInArrow(
        partial(_search, k=k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    return top_k(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
