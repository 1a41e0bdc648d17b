"""Pack documents into training sequences of fixed length, best fit first.

Each sequence remembers, as bitmaps, the sources and the groups of copies it
holds. A document goes where it leaves the least room among the sequences that
hold neither another copy of it nor too much of its source, so that a sequence
is full and still varied.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.curriculum import word_count
from contrail.llm.near_duplicates import near_duplicates
from contrail.llm.scratch import Scratch

#: Words in a sequence, and documents that are packed together.
CAPACITY, TOGETHER = 2048, 20_000
#: Bits of either bitmap, and how many a source shares out for each document it
#: would have in a sequence at an even mix.
BITS, SLACK = 256, 2

PACKED = "block int, sequence int, offset int, doc_id long, first_word long, words int"


class Sequences:
    """Open sequences by the room they have left."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.by_room: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
        self.rooms = 0
        self.count = 0

    def place(self, words: int, source: int, copies: int) -> tuple[int, int]:
        """The number of the tightest compatible sequence, and where the document starts in it."""
        open_rooms = self.rooms >> words << words
        while open_rooms:
            low = open_rooms & -open_rooms
            room = low.bit_length() - 1
            for i, found in enumerate(self.by_room[room]):
                if not (found[1] & source or found[2] & copies):
                    self.by_room[room][i] = self.by_room[room][-1]
                    self.by_room[room].pop()
                    if not self.by_room[room]:
                        self.rooms ^= low
                    return self._keep(found, room, words, source, copies)
            open_rooms ^= low
        self.count += 1
        return self._keep([self.count - 1, 0, 0], self.capacity, words, source, copies)

    def _keep(self, entry: list[int], room: int, words: int, source: int, copies: int) -> tuple[int, int]:
        entry[1] |= source
        entry[2] |= copies
        self.by_room[room - words].append(entry)
        self.rooms |= 1 << (room - words)
        return entry[0], self.capacity - room


def _pack(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """Pack each block; its rows follow one another, longest first."""
    block, sequences = None, Sequences(capacity)
    for batch in batches:
        rows = []
        for number, words, first, doc_id, source, copies in zip(
                *(batch.column(c).to_pylist() for c in ("block", "words", "first_word", "doc_id", "source", "copies"))):
            if number != block:
                block, sequences = number, Sequences(capacity)
            sequence, offset = sequences.place(words, 1 << source, 1 << copies)
            rows.append((number, sequence, offset, doc_id, first, words))
        kinds = (pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
                                         names=["block", "sequence", "offset", "doc_id", "first_word", "words"])


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, together: int = TOGETHER, id_col: str = "doc_id",
                   text_col: str = "text", source_col: str = "source", copies: Column | None = None) -> DataFrame:
    """Assign every word of ``docs`` to a sequence of ``capacity`` words.

    Returns ``block, sequence, offset, doc_id, first_word, words``: a piece of a
    document and where it starts in its sequence; block and sequence together
    name one. A document longer than a sequence is cut into full sequences and
    a rest, so nothing is dropped; rests and shorter documents are packed.

    ``copies`` names a document's group of duplicates (by default those with
    the same words in lower case); no two members share a sequence. A source
    that holds much of the corpus may have several documents in a sequence, in
    proportion to its share. Different groups or sources can fall on the same
    bit, which only spreads them further.

    Documents are dealt by a hash of their id into blocks of about
    ``together``, each packed by itself: a block costs one partly filled
    sequence or few, and memory does not grow with the corpus.

    Defined cases: wordless and null texts take no room and have no row; a null
    source is a source; null ids are packed like others; rows that repeat an id
    are packed each; an empty table gives no rows; other columns are not read.
    """
    return _pack_sizes(_sizes(docs, id_col, text_col, source_col, copies), capacity, together)


def _sizes(docs: DataFrame, id_col: str, text_col: str, source_col: str, copies: Column | None = None) -> DataFrame:
    """All that packing needs of each document: its id, words, source and group of copies."""
    group = F.xxhash64(F.lower(text_col)) if copies is None else F.xxhash64(copies)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), word_count(F.col(text_col)).alias("size"),
                       F.struct(F.col(source_col).alias("name")).alias("host"), group.alias("group")).where("size > 0")


def _pack_sizes(rows: DataFrame, capacity: int, together: int) -> DataFrame:
    """Pack documents given by ``_sizes``; ``rows`` is read twice."""
    shares = rows.groupBy("host").agg(F.count("*").alias("docs"), F.sum("size").alias("words"))
    whole = shares.agg(F.sum("docs"), F.sum("words")).first()
    total, mean = (whole[0] or 1), (whole[1] or 1) / (whole[0] or 1)
    slots = F.greatest(F.lit(1), F.ceil(SLACK * F.col("docs") / total * max(1.0, capacity / mean))).cast("int")
    host = shares.select("host", F.least(slots, F.lit(BITS)).alias("slots"))
    pieces = F.sequence(F.lit(0).cast("long"), F.floor((F.col("size") - 1) / capacity))
    cut = (rows.join(host, "host").withColumn("piece", F.explode(pieces))
           .withColumn("first_word", F.col("piece") * capacity)
           .withColumn("words", F.least(F.col("size") - F.col("first_word"), F.lit(capacity)).cast("int")))
    blocks = max(1, -(-total // together))
    spread = F.xxhash64("doc_id", "piece")
    dealt = cut.select(
        F.pmod(spread, F.lit(blocks)).cast("int").alias("block"), "words", "first_word", "doc_id",
        F.pmod(F.xxhash64("host") + F.pmod(F.shiftright(spread, 20), F.col("slots")), F.lit(BITS)).cast("int").alias("source"),
        F.pmod("group", F.lit(BITS)).cast("int").alias("copies"))
    ordered = dealt.repartition("block").sortWithinPartitions("block", F.desc("words"), "doc_id", "first_word")
    return ordered.mapInArrow(partial(_pack, capacity=capacity), PACKED)


def pack_apart(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               source_col: str = "source") -> DataFrame:
    """``pack_documents`` with near duplicates kept apart, not only equal texts.

    Rows without an id belong to no group; equal texts among them are kept apart.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    sizes = scratch.save(_sizes(docs, id_col, text_col, source_col))
    groups = (near_duplicates(docs, id_col, text_col).where("doc_id is not null")
              .groupBy("doc_id").agg(F.min("component_id").alias("component")))
    apart = scratch.save(sizes.join(groups, "doc_id", "left").select(
        "doc_id", "size", "host", F.coalesce(F.xxhash64("component"), "group").alias("group")))
    return _pack_sizes(apart, CAPACITY, TOGETHER)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 words; no two near duplicates share one."""
    return pack_apart(spark.read.parquet(f"{data_dir}/documents.parquet"))
