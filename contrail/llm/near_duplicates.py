"""Near-duplicate documents by min-max hashing.

Every document is the set of its distinct word shingles. Each hash function
gives two signature values, the least and the greatest hash of the set: both
agree between two sets with a probability equal to their Jaccard similarity, so
half the hash functions give a full signature. Values are banded; documents
that share a band are candidates, and exact set sizes confirm each link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.components import connected_components
from contrail.llm.scratch import Scratch
from contrail.llm.words import blocks, constants, mix, shingles

#: Values in a band, and bands. Two documents of similarity 0.8 share no band
#: with probability (1 - 0.8**4)**24, about 3 in a million.
BAND_VALUES, BANDS = 4, 24
#: Documents, and shingles, of one side of a comparison task.
SIDE_DOCS, SIDE_SHINGLES = 128, 1_000_000
#: Shingle columns of the comparison matrix held at once.
COLUMNS = 8192

SIGNED = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def _sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for block in blocks(texts):
        values, ptr = shingles(block.hashes, block.ptr, words)
        for i in range(len(ptr) - 1):
            yield np.unique(values[ptr[i]: ptr[i + 1]])


def _sign(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Set size, 128-bit set digest and band keys of each document."""
    functions = BAND_VALUES * BANDS // 2
    flips, steps = constants(functions, 21), constants(functions, 22)
    places = constants(BAND_VALUES * BANDS, 23).reshape(BANDS, BAND_VALUES)
    for batch in batches:
        sizes, digests, bands = [], [], []
        for block in blocks(batch.column("text")):
            values, ptr = shingles(block.hashes, block.ptr, words)
            sets = [np.unique(values[ptr[i]: ptr[i + 1]]) for i in range(len(ptr) - 1)]
            size = np.array([len(s) for s in sets])
            full = np.flatnonzero(size)
            signature = np.zeros((len(sets), 2, functions), np.uint64)
            digest = np.zeros((len(sets), 2), np.uint64)
            if len(full):
                merged, at = np.concatenate(sets), np.concatenate([[0], np.cumsum(size[full])[:-1]])
                for k in range(functions):
                    hashed = (merged ^ flips[k]) * steps[k]
                    signature[full, 0, k] = np.minimum.reduceat(hashed, at)
                    signature[full, 1, k] = np.maximum.reduceat(hashed, at)
                for k in range(2):
                    digest[full, k] = np.add.reduceat(mix(merged + flips[k]), at)
            keys = mix((signature.reshape(len(sets), BANDS, BAND_VALUES) * places).sum(axis=2, dtype=np.uint64)
                       + places[:, 0])
            sizes.append(size)
            digests.append(digest.view(np.int64))
            bands.append(keys.view(np.int64))
        if not sizes:
            continue
        digest, keys = np.concatenate(digests), np.concatenate(bands)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.concatenate(sizes)), pa.array(digest[:, 0]), pa.array(digest[:, 1]),
             pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32)),
                                      pa.array(keys.ravel()))],
            names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def _carry_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Replace each text by its shingle set, as packed 64-bit hashes."""
    for batch in batches:
        packed = pa.array([s.tobytes() for s in _sets(batch.column("text"), words)], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("family"), batch.column("parts"), packed],
            names=["doc_id", "family", "parts", "shingles"])


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of every set of ``left`` with every set of ``right``."""
    sets = left + right
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = seen[column] > 1
    rank = np.cumsum(seen > 1) - 1
    row, column = row[shared], rank[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(left), len(right)), np.int64)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [low, low + COLUMNS])
        marks = np.zeros((len(sets), min(COLUMNS, int(column[-1]) + 1 - low)), np.float32)
        marks[row[a:b], column[a:b] - low] = 1
        common += (marks[: len(left)] @ marks[len(left):].T).astype(np.int64)
    return common


def _spanning(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the same nodes as the pairs ``(a, b)``, one fewer than each component's nodes."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    kept = []
    for x, y in zip(a.tolist(), b.tolist()):
        rx, ry = root(x), root(y)
        if rx != ry:
            parent[max(rx, ry)] = min(rx, ry)
            kept.append((x, y))
    return kept


def _compare(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Confirmed links of each comparison task; its rows follow one another."""

    def links(task: tuple, rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        ids = np.array([r[0] for r in rows])
        sets = [np.frombuffer(r[2], np.uint64) for r in rows]
        part = np.array([r[1] for r in rows])
        one, two = np.flatnonzero(part == task[1]), np.flatnonzero(part == task[2])
        if not len(one) or not len(two):
            return pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 2, names=["a", "b"])
        size = np.array([len(s) for s in sets])
        both = _overlaps([sets[i] for i in one], [sets[i] for i in two])
        near = 100 * both >= percent * (size[one][:, None] + size[two][None, :] - both)
        x, y = np.nonzero(near & (ids[one][:, None] != ids[two][None, :]))
        found = _spanning(ids[one][x], ids[two][y])
        return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)],
                                          names=["a", "b"])

    task, rows = None, []
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("family", "low", "high", "doc_id", "part", "shingles")]
        for family, low, high, doc_id, part, packed in zip(*columns):
            if (family, low, high) != task:
                if len(rows) > 1:
                    yield links(task, rows)
                task, rows = (family, low, high), []
            rows.append((doc_id, part, packed))
    if len(rows) > 1:
        yield links(task, rows)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row of
    ``docs``: the set's size, the smallest id reachable over links (a document
    reaches itself), and whether the row is that document. Other columns of
    ``docs`` are not read, so their names cannot clash.

    Equal sets are joined first, by digest, and only one of each is compared.
    Candidates that share a band form families; each family is cut into parts,
    and every two parts are compared in a task of their own, so a family of any
    size is compared in whole and in bounded memory.

    Defined cases: a null or wordless text has 0 shingles and is linked with
    nothing; a text shorter than a shingle is one shingle; rows with a null id
    take no part, have a null component and are kept; an empty table gives no
    rows. Ids should be unique: links of any text of a repeated id count for the
    id, while each row's component is that of its own set.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = scratch.save(texts.mapInArrow(partial(_sign, words=shingle_words), SIGNED))
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    digest = ["n_shingles", "set_a", "set_b"]
    equal = scratch.save(filled.groupBy(*digest).agg(F.min("doc_id").alias("first")))

    firsts = filled.join(equal.select(F.col("first").alias("doc_id"), *digest), ["doc_id", *digest], "left_semi")
    banded = firsts.select("doc_id", F.explode("bands").alias("band"))
    shared = (banded.groupBy("band").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
              .where("least < most").select("band", "least"))
    # A document's leaders (one a band at most) are tied to the smallest of them at once.
    led = (banded.join(shared, "band").where("doc_id <> least")
           .groupBy("doc_id").agg(F.collect_set("least").alias("leaders")))
    candidates = led.select(F.explode(F.array_append("leaders", F.col("doc_id"))).alias("a"),
                            F.array_min("leaders").alias("b"))
    families = scratch.save(connected_components(candidates, scratch))

    sizes = (families.join(firsts.select(F.col("doc_id").alias("node"), "n_shingles").distinct(), "node")
             .groupBy("component").agg(F.count("*").alias("docs"), F.sum("n_shingles").alias("shingles")))
    parts = sizes.select("component", F.greatest(F.ceil(F.col("docs") / SIDE_DOCS),
                                                 F.ceil(F.col("shingles") / SIDE_SHINGLES)).cast("int").alias("parts"))
    members = families.join(parts, "component").select(
        F.col("node").alias("doc_id"), F.col("component").alias("family"), "parts")
    sets = (texts.join(members, "doc_id")
            .mapInArrow(partial(_carry_sets, words=shingle_words),
                        "doc_id long, family long, parts int, shingles binary"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    tasks = (sets.withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("family", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                     "doc_id", "part", "shingles")
             .repartition("family", "low", "high").sortWithinPartitions("family", "low", "high"))
    links = tasks.mapInArrow(partial(_compare, percent=percent), "a long, b long")
    groups = scratch.save(connected_components(links, scratch))

    return (signed.join(equal, digest, "left")
            .join(groups.withColumnRenamed("node", "first"), "first", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first", "doc_id"))
                    .alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of near duplicates, with all its columns; rows without an id stay.

    Where ids repeat, every row is a document of its own: rows are numbered
    first, so that no text is lost with another text of its id.
    """
    row = "row_number"
    while row in docs.columns:
        row += "_"
    keyed = docs.where(F.col(id_col).isNotNull())
    if keyed.groupBy(id_col).count().where("count > 1").isEmpty():
        numbered, key = docs, id_col
    else:
        numbered = Scratch(docs.sparkSession, "numbered").save(
            docs.withColumn(row, F.when(F.col(id_col).isNotNull(), F.monotonically_increasing_id())))
        key = row
    gone = near_duplicates(numbered, key, text_col).where("not kept").select(F.col("doc_id").alias("_gone"))
    return numbered.join(gone, F.col(key) == F.col("_gone"), "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: sets of 4-word shingles that overlap by 80%."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs, shingle_words=4, percent=80)
