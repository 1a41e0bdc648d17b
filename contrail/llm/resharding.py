"""Rebalance shards by moving as few bytes as possible.

The rows of each old shard are grouped by size into blocks. A minimum-cost flow
from blocks to new shards, whose capacities differ by one row at most, says how
many rows of each block stay and how many go; staying is free and moving costs
the block's mean size. Only shards that gain or lose rows are written again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.flow import min_cost_flow
from contrail.llm.ranks import with_running_totals
from contrail.llm.scratch import Scratch

Block = tuple[int | None, int]


@dataclass
class Transfers:
    """Rows of each block that stay, and the free places of the new shards."""

    stay: dict[Block, int]
    capacities: list[int]

    def kept(self, shard: int) -> int:
        return sum(n for (old, _), n in self.stay.items() if old == shard)

    def touched(self, rows: dict[Block, int]) -> list[int]:
        """Shards whose rows change."""
        held = {s: sum(n for (old, _), n in rows.items() if old == s) for s in range(len(self.capacities))}
        return [s for s, capacity in enumerate(self.capacities) if not self.kept(s) == held[s] == capacity]


def plan_transfers(blocks: dict[Block, tuple[int, int]], shards: int) -> Transfers:
    """Cheapest transfers for ``blocks`` of ``(rows, bytes)`` into ``shards`` even shards."""
    total = sum(rows for rows, _ in blocks.values())
    capacities = [total // shards + (s < total % shards) for s in range(shards)]
    edges, own = [], {}
    for block, (rows, size) in blocks.items():
        edges.append(("from", block, rows, 0.0))
        edges.append((block, "moved", rows, max(size, 1) / rows))
        if block[0] is not None and 0 <= block[0] < shards:
            own[block] = len(edges)
            edges.append((block, block[0], rows, 0.0))
    for shard, capacity in enumerate(capacities):
        edges += [("moved", shard, capacity, 0.0), (shard, "to", capacity, 0.0)]
    flow = min_cost_flow(edges, "from", "to")
    return Transfers({block: flow[own[block]] if block in own else 0 for block in blocks}, capacities)


def stored_bytes(text: Column) -> Column:
    """UTF-8 bytes of ``text`` and 8 for its id; null counts as empty."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def reshard(docs: DataFrame, shards: int, shard_col: str = "shard", id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """Write ``docs`` as ``shards`` even shards and return them as stored.

    ``shard_col`` names the shard that each row lies in now. Returns ``doc_id,
    text, shard, slot``, slots counting from 0 in each shard. Rows of a block
    stay or go by a hash of id and text, so reruns agree. Shards that keep all
    their rows are not written; their rows are passed through.

    The plan holds a few numbers for each shard and size class on the driver.

    Defined cases: a null text counts as empty in size and stays null; rows
    with a null or unknown old shard all move; rows that repeat an id are placed
    each; an empty table gives no rows; other columns are not kept.
    """
    scratch = Scratch(docs.sparkSession, "resharding")
    text = F.col(text_col)
    rows = docs.select(
        F.col(id_col).alias("doc_id"), text.alias("text"),
        F.struct(F.col(shard_col).cast("int").alias("old"),
                 F.floor(F.log2(stored_bytes(text))).cast("int").alias("size")).alias("block"),
        F.xxhash64(id_col, text_col).alias("order"))
    counted = rows.groupBy("block").agg(F.count("*").alias("rows"), F.sum(stored_bytes(F.col("text"))).alias("bytes"))
    blocks = {(r["block"]["old"], r["block"]["size"]): (r["rows"], r["bytes"]) for r in counted.collect()}
    plan = plan_transfers(blocks, shards)

    kept_before, gone_before, places = dict.fromkeys(range(shards), 0), 0, []
    for block, (count, _) in sorted(blocks.items(), key=lambda b: (b[0][0] is None, b[0])):
        stay = plan.stay[block]
        places.append((block, stay, kept_before.get(block[0], 0), gone_before))
        if stay:
            kept_before[block[0]] += stay
        gone_before += count - stay
    starts, free = [], 0
    for shard in range(shards):
        starts.append(free)
        free += plan.capacities[shard] - kept_before[shard]
    table = docs.sparkSession.createDataFrame(
        places, "block struct<old:int,size:int>, stay long, kept_before long, gone_before long")
    placed = with_running_totals(rows, "block", "order", {"rank": F.lit(1)}).withColumn("old", F.col("block.old")).join(
        F.broadcast(table.select(F.struct(F.coalesce("block.old", F.lit(-1)), "block.size").alias("b"),
                                 "stay", "kept_before", "gone_before")),
        F.struct(F.coalesce("block.old", F.lit(-1)), "block.size") == F.col("b"))
    stays = F.col("rank") < F.col("stay")
    place = F.col("gone_before") + F.col("rank") - F.col("stay")
    begins = F.array(*[F.lit(s) for s in starts])
    target = F.size(F.filter(begins, lambda s: s <= place)) - 1
    kept = F.array(*[F.lit(kept_before[s]) for s in range(shards)])
    moved = placed.withColumn("shard", F.when(stays, F.col("old")).otherwise(target).cast("int"))
    slotted = moved.select("doc_id", "text", "shard", F.when(stays, F.col("kept_before") + F.col("rank")).otherwise(
        F.get(kept, F.col("shard")) + place - F.get(begins, F.col("shard"))).cast("long").alias("slot"))
    touched = plan.touched({b: n for b, (n, _) in blocks.items()})
    if len(touched) == shards:
        return scratch.save(slotted, ["shard"])
    written = scratch.save(slotted.where(F.col("shard").isin(touched)), ["shard"])
    return written.unionByName(slotted.where(~F.col("shard").isin(touched)))
