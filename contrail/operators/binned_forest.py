"""Random forests for large tables, grown from counts of binned predictors.

Numeric predictors are cut at up to 31 quantiles, as Spark's own forests do.
Rows with equal bins form a cell, and a tree needs only the number of rows of
each class in every cell. The table of cells is bounded by the bins, not by
the rows. Tasks grow whole trees from it, so trees are spread over the cluster
and neither the driver nor a task ever holds the rows or the forest.

A row's number of draws in a bootstrap sample is close to a Poisson number, and
such numbers add up: a cell of n rows is drawn Poisson(n) times.
"""

from __future__ import annotations

import json
import sys
import uuid
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.order import with_counts_below
from contrail.session import shared_dir
from contrail.sources.snapshots import saved

# Tasks receive this module's functions themselves, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 32
MAX_DEPTH = 30
#: Leaf shares are whole multiples of 1 / UNIT, so that their sums don't depend on the order of trees.
UNIT = 1 << 30
TREE = "tree int, feature array<int>, cut array<int>, child array<int>, share array<bigint>, gains array<double>"


def grow_tree(bins: np.ndarray, zeros: np.ndarray, ones: np.ndarray, mtry: int, min_node: int,
              rng: np.random.Generator) -> dict[str, np.ndarray]:
    """One tree over cells, a level at a time.

    ``bins`` has a column for each predictor. A node splits where Gini impurity
    falls most among ``mtry`` predictors drawn for it, if both sides keep
    ``min_node`` draws. Bins up to ``cut`` go to ``child``, others to the next
    node; leaves have no child.
    """
    width = bins.shape[0]
    sizes = bins.max(axis=1).astype(np.int64) + 1
    flat = bins.ravel()
    drawn_ones = rng.poisson(ones).astype(float)
    drawn = drawn_ones + rng.poisson(zeros)
    cells = np.flatnonzero(drawn)
    draws, draws1 = drawn[cells], drawn_ones[cells]
    node, count = np.zeros(len(cells), np.int64), 1
    levels, gains, first = [], np.zeros(width), 0
    for depth in range(MAX_DEPTH + 1):
        n, n1 = np.bincount(node, draws, count), np.bincount(node, draws1, count)
        pure = n1 * (n - n1) / np.maximum(n, 1)  # half the node's impurity times its draws
        feature, cut, child = np.full(count, -1), np.zeros(count, np.int64), np.full(count, -1)
        levels.append((feature, cut, child, np.rint(n1 / np.maximum(n, 1) * UNIT).astype(np.int64), n.astype(np.int64)))
        tried = np.flatnonzero((n >= 2 * min_node) & (pure > 0) & (depth < MAX_DEPTH))
        if not len(tried):
            break
        place = np.full(count, -1)
        place[tried] = np.arange(len(tried))
        node = place[node]
        inside = node >= 0
        cells, node, draws, draws1 = cells[inside], node[inside], draws[inside], draws1[inside]
        n, n1, pure = n[tried], n1[tried], pure[tried]
        before, before1 = n.cumsum() - n, n1.cumsum() - n1
        best = np.full(len(tried), 1e-9)
        for asked in rng.random((len(tried), width)).argsort(axis=1)[:, :mtry].T:
            # Each node has a slot for every bin of its predictor; most are empty in deep levels and left out.
            ends = sizes[asked].cumsum()
            start = ends - sizes[asked]
            key = start[node] + flat[(asked * bins.shape[1])[node] + cells]
            held, held1 = np.bincount(key, draws, ends[-1]), np.bincount(key, draws1, ends[-1])
            slot = np.flatnonzero(held > 0)
            at = np.repeat(np.arange(len(tried)), sizes[asked])[slot]
            left = held[slot].cumsum() - before[at]
            left1 = held1[slot].cumsum() - before1[at]
            allowed = (left >= min_node) & (n[at] - left >= min_node)
            if not allowed.any():
                continue
            slot, at, left, left1 = slot[allowed], at[allowed], left[allowed], left1[allowed]
            right, right1 = n[at] - left, n1[at] - left1
            gain = pure[at] - left1 * (left - left1) / left - right1 * (right - right1) / right
            top = np.zeros(len(tried))
            firsts = np.flatnonzero(np.diff(at, prepend=-1))
            top[at[firsts]] = np.maximum.reduceat(gain, firsts)
            won = np.flatnonzero((gain == top[at]) & (gain > best[at]))[::-1]  # of equal gains the lowest cut is written last
            feature[tried[at[won]]], cut[tried[at[won]]] = asked[at[won]], slot[won] - start[at[won]]
            best = np.maximum(best, top)
        split = np.flatnonzero(feature >= 0)
        if not len(split):
            break
        np.add.at(gains, feature[split], best[place[split]])
        child[split] = first + count + 2 * np.arange(len(split))
        node = tried[node]
        inside = feature[node] >= 0
        cells, node, draws, draws1 = cells[inside], node[inside], draws[inside], draws1[inside]
        node = child[node] - first - count + (bins[feature[node], cells] > cut[node])
        first, count = first + count, 2 * len(split)
    feature, cut, child, share, size = (np.concatenate(part) for part in zip(*levels))
    return {"feature": feature, "cut": cut, "child": child, "share": share, "size": size, "gains": gains / max(drawn.sum(), 1)}


def leaves(bins: np.ndarray, feature: np.ndarray, cut: np.ndarray, child: np.ndarray) -> np.ndarray:
    """The leaf that each cell reaches."""
    flat, cells = bins.ravel(), bins.shape[1]
    found, node, moving = np.zeros(cells, np.int64), np.zeros(cells, np.int64), np.arange(cells)
    while True:
        below = child[node]
        inner = np.flatnonzero(below >= 0)
        if len(inner) < len(node):
            found[moving] = node
            moving, node, below = moving[inner], node[inner], below[inner]
        if not len(moving):
            return found
        node = below + (flat[feature[node].astype(np.int64) * cells + moving] > cut[node])


def leaf_shares(bins: np.ndarray, feature: np.ndarray, cut: np.ndarray, child: np.ndarray, share: np.ndarray) -> np.ndarray:
    """The share of class 1, in units, in the leaf that each cell reaches."""
    return share[leaves(bins, feature, cut, child)]


def cut_back(child: np.ndarray, size: np.ndarray, bound: int) -> np.ndarray:
    """For each node, where its cells end if nodes of fewer than ``bound`` draws don't split."""
    inner = np.flatnonzero(child >= 0)
    parent = np.zeros(len(child), np.int64)
    parent[child[inner]] = parent[child[inner] + 1] = inner
    end = np.where(size[parent] < bound, parent, np.arange(len(child)))
    while True:
        further = end[end]
        if np.array_equal(further, end):
            return end
        end = further


def _grow(batches: Iterator[pa.RecordBatch], cells, mtry: int, min_node: int, seed: int) -> Iterator[pa.RecordBatch]:
    bins, zeros, ones = cells.value
    for batch in batches:
        for tree in batch.column(0).to_pylist():
            grown = grow_tree(bins, zeros, ones, mtry, min_node, np.random.default_rng([seed, tree]))
            del grown["size"]
            types = {"share": pa.int64(), "gains": pa.float64()}
            yield pa.RecordBatch.from_arrays(
                [pa.array([tree], pa.int32()), *[pa.array([v], pa.list_(types.get(k, pa.int32()))) for k, v in grown.items()]],
                names=["tree", *grown])


def _score(batches: Iterator[pa.RecordBatch], cells) -> Iterator[pa.RecordBatch]:
    total = np.zeros(cells.value.shape[1], np.int64)
    for batch in batches:
        for row in range(len(batch)):
            total += leaf_shares(cells.value, *[batch.column(name)[row].values.to_numpy() for name in ("feature", "cut", "child", "share")])
    for low in range(0, len(total), 100_000):
        part = total[low:low + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(low, low + len(part))), pa.array(part)], names=["cell", "total"])


def _grow_and_score(batches: Iterator[pa.RecordBatch], cells, mtry: int, min_node: int, seed: int,
                    smallest: Sequence[int]) -> Iterator[pa.RecordBatch]:
    """For each scored cell and bound in ``smallest``, the sum of shares over a task's trees, which aren't kept."""
    bins, zeros, ones, scored = cells.value
    totals = np.zeros((len(smallest), scored.shape[1]), np.int64)
    for batch in batches:
        for tree in batch.column(0).to_pylist():
            grown = grow_tree(bins, zeros, ones, mtry, min_node, np.random.default_rng([seed, tree]))
            leaf = leaves(scored, grown["feature"], grown["cut"], grown["child"])
            for total, bound in zip(totals, smallest):
                total += grown["share"][cut_back(grown["child"], grown["size"], bound)][leaf]
    for low in range(0, scored.shape[1], 100_000):
        part = slice(low, low + 100_000)
        yield pa.RecordBatch.from_arrays([_packed(scored[:, part].T), *[pa.array(total[part]) for total in totals]],
                                         names=["_bins", *[f"total{i}" for i in range(len(smallest))]])


def _packed(bins: np.ndarray) -> pa.Array:
    """Each row of bins as a string of bytes."""
    rows, width = bins.shape
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), rows, [None, pa.py_buffer(bins.tobytes())]).cast(pa.binary())


def _matrix(column) -> np.ndarray:
    """Bins as one contiguous row for each predictor."""
    return np.ascontiguousarray(np.frombuffer(b"".join(column), np.uint8).reshape(len(column), -1).T)


def _bins(values: Column, cuts: list[list[float]]) -> Column:
    """A byte for each predictor: how many of its cuts lie below the row's value."""

    def place(rows: pa.Array) -> pa.Array:
        table = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), len(cuts))
        return _packed(np.stack([np.searchsorted(own, table[:, i]) for i, own in enumerate(cuts)], axis=1).astype(np.uint8))

    return F.arrow_udf(place, "binary")(values)


def _class_counts(rows: Column, label: str) -> list[Column]:
    return [F.count_if(rows & (F.col(label) == y)).alias(name) for y, name in enumerate(("zeros", "ones"))]


def quantile_cuts(rows: DataFrame, values: str, learned: Sequence[Column]) -> list[list[list[float]]]:
    """For each condition in ``learned``, the cuts of every predictor at quantiles of the rows that meet it.

    ``values`` is an array of finite predictors. Rows are reduced to counts of
    distinct values first, so one pass serves all conditions.
    """
    names = [f"n{i}" for i in range(len(learned))]
    counts = saved(rows.select(F.posexplode(values).alias("predictor", "value"), *[c.alias(n) for n, c in zip(names, learned)]).groupBy(
        "predictor", "value").agg(*[F.count_if(n).alias(n) for n in names]))
    sizes = counts.where("predictor = 0").agg(*[F.sum(n).alias(n) for n in names]).first()
    if not all(sizes):
        raise ValueError("a forest needs at least one row")

    def at_quantile(name: str) -> Column:
        ranks = F.array(*[F.lit(max(1, -(-i * sizes[name] // BINS))) for i in range(BINS - 1)])
        below = F.col(f"{name}_below")
        return F.exists(ranks, lambda rank: (rank > below) & (rank <= below + F.col(name)))

    found = with_counts_below(counts, ["predictor"], "value", names).select(
        "predictor", "value", *[at_quantile(n).alias(n) for n in names]).where(" or ".join(names)).collect()
    width = 1 + max(r["predictor"] for r in found)
    return [[sorted(r["value"] for r in found if r["predictor"] == i and r[n]) for i in range(width)] for n in names]


class BinnedForest:
    """A forest of ``trees`` trees for labels 0 and 1, fitted like Spark's estimators."""

    def __init__(self, trees: int, mtry: int, min_node: int, seed: int, features_col: str = "features", label_col: str = "label"):
        self.trees, self.mtry, self.min_node, self.seed = trees, mtry, min_node, seed
        self.features_col, self.label_col = features_col, label_col

    def setFeaturesCol(self, name: str) -> BinnedForest:
        self.features_col = name
        return self

    def setLabelCol(self, name: str) -> BinnedForest:
        self.label_col = name
        return self

    def fit(self, rows: DataFrame) -> BinnedForestModel:
        spark = rows.sparkSession
        values = rows.select(vector_to_array(self.features_col).alias("_values"), self.label_col)
        width = values.select(F.size("_values")).first()
        if width is None:
            raise ValueError("a forest needs at least one row")
        shares = [i / BINS for i in range(BINS - 1)]
        found = values.agg(*[F.percentile_approx(F.col("_values")[i], shares, 10000).alias(f"c{i}") for i in range(width[0])]).first()
        cuts = [sorted(set(own)) for own in found]
        counts = values.groupBy(_bins(F.col("_values"), cuts).alias("_bins")).agg(*_class_counts(F.lit(True), self.label_col)).toPandas()
        bins = _matrix(counts["_bins"])
        order = np.lexsort(bins)  # the same trees however Spark orders the cells
        cells = spark.sparkContext.broadcast((np.ascontiguousarray(bins[:, order]), counts["zeros"].to_numpy()[order], counts["ones"].to_numpy()[order]))
        path = shared_dir(spark, "contrail-forests", uuid.uuid4().hex)
        tasks = min(self.trees, 4 * spark.sparkContext.defaultParallelism)
        grown = spark.range(0, self.trees, 1, tasks).mapInArrow(
            partial(_grow, cells=cells, mtry=self.mtry, min_node=self.min_node, seed=self.seed), TREE)
        grown.write.parquet(path)
        cells.unpersist()
        return BinnedForestModel(spark.read.schema(TREE).parquet(path), cuts, self.trees, self.features_col)


class BinnedForestModel:
    """A fitted forest: a table with a row for each tree, and the cuts of its predictors."""

    def __init__(self, table: DataFrame, cuts: list[list[float]], trees: int, features_col: str):
        self.table, self.cuts, self.trees, self.features_col = table, cuts, trees, features_col

    @property
    def featureImportances(self) -> DenseVector:
        """The fall in Gini impurity by splits on each predictor, summing to 1 where there is any."""
        per_predictor = self.table.select(F.posexplode("gains")).groupBy("pos").agg(F.sum("col").alias("gain")).collect()
        total = sum(r["gain"] for r in per_predictor) or 1.0
        return Vectors.dense([r["gain"] / total for r in sorted(per_predictor, key=lambda r: r["pos"])])

    def transform(self, rows: DataFrame) -> DataFrame:
        """Adds ``probability``, the mean share of each class in the leaves that a row reaches.

        Every tree scores the distinct cells of ``rows``; rows then look up theirs.
        """
        spark = rows.sparkSession
        binned = rows.withColumn("_bins", _bins(vector_to_array(self.features_col), self.cuts))
        distinct = binned.select("_bins").distinct().toPandas()
        if distinct.empty:
            return rows.withColumn("probability", array_to_vector(F.array(F.lit(0.5), F.lit(0.5))))
        cells = spark.sparkContext.broadcast(_matrix(distinct["_bins"]))
        one = F.col("total") / (UNIT * self.trees)
        totals = self.table.select("feature", "cut", "child", "share").mapInArrow(partial(_score, cells=cells), "cell long, total long")
        keys = spark.createDataFrame(distinct.assign(cell=np.arange(len(distinct))), "_bins binary, cell long")
        scores = totals.groupBy("cell").agg(F.sum("total").alias("total")).join(keys, "cell").select("_bins", one.alias("_one"))
        path = shared_dir(spark, "contrail-forests", uuid.uuid4().hex)
        scores.write.parquet(path)
        cells.unpersist()
        return binned.join(spark.read.schema(scores.schema).parquet(path), "_bins").select(
            *rows.columns, array_to_vector(F.array(1 - F.col("_one"), F.col("_one"))).alias("probability"))

    def save(self, path: str) -> None:
        """Write the forest below ``path``, which must be free."""
        self.table.write.parquet(f"{path}/trees")
        about = json.dumps({"cuts": self.cuts, "trees": self.trees, "features_col": self.features_col})
        self.table.sparkSession.createDataFrame([(about,)], "about string").coalesce(1).write.text(f"{path}/about")

    @classmethod
    def load(cls, path: str) -> BinnedForestModel:
        spark = SparkSession.builder.getOrCreate()
        return cls(spark.read.schema(TREE).parquet(f"{path}/trees"), **json.loads(spark.read.text(f"{path}/about").first()[0]))


def score_outside(rows: DataFrame, values: str, label: str, learned: Column, cuts: list[list[float]],
                  forests: Sequence[tuple[BinnedForest, dict[str, int]]]) -> DataFrame:
    """The rows that don't meet ``learned``, once for each name, with ``candidate`` and ``p_complete``.

    Forests learn from the rows that do. Each comes with names and, for each, the
    fewest draws of a node that may split: one forest serves all of its bounds, as
    a node below a bound is a leaf. Trees are dropped in the task that grew them.
    """
    spark = rows.sparkSession
    binned = rows.withColumn("_bins", _bins(F.col(values), cuts))
    counts = binned.groupBy("_bins").agg(*_class_counts(learned, label), F.count_if(~learned).alias("scored")).toPandas()
    bins = _matrix(counts["_bins"])
    order = np.lexsort(bins)
    zeros, ones, scored = (counts[name].to_numpy()[order] for name in ("zeros", "ones", "scored"))
    bins, known = bins[:, order], zeros + ones > 0
    cells = spark.sparkContext.broadcast((np.ascontiguousarray(bins[:, known]), zeros[known], ones[known], np.ascontiguousarray(bins[:, scored > 0])))
    found = binned.where(~learned)
    scores = []
    for forest, names in forests:
        smallest = sorted(set(names.values()))
        totals = [f"total{i}" for i in range(len(smallest))]
        tasks = min(forest.trees, 4 * spark.sparkContext.defaultParallelism)
        sums = spark.range(0, forest.trees, 1, tasks).mapInArrow(
            partial(_grow_and_score, cells=cells, mtry=forest.mtry, min_node=forest.min_node, seed=forest.seed, smallest=smallest),
            ", ".join(["_bins binary", *[f"{t} long" for t in totals]])).groupBy("_bins").agg(*[F.sum(t).alias(t) for t in totals])
        each = [F.struct(F.lit(name).alias("candidate"), (F.col(totals[smallest.index(bound)]) / (UNIT * forest.trees)).alias("p_complete"))
                for name, bound in names.items()]
        scores.append(sums.select("_bins", F.array(*each).alias("_scores")))
    every = reduce(DataFrame.unionByName, scores)
    return found.join(every, "_bins").select(*rows.columns, F.explode("_scores").alias("_score")).select(*rows.columns, "_score.*")
