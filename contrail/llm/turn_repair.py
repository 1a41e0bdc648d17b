"""Repair conversations whose turns are missing, repeated, cut off or out of order.

A repaired conversation has an optional system turn, then user and assistant in
turn. The cheapest edits that lead there are a shortest path: a node is a place
between turns and what was said last, and an arc keeps, deletes or inserts a
turn or changes its role. Where several paths cost the same, the one whose
edits spell the least word is taken. For that, the nodes on cheapest paths are
ranked by the next 1, 2, 4, ... edits, with pointers that jump as far; the same
pointers then read off the path.

Conversations are cut into pieces of bounded size. Costs pass back from piece to
piece as four numbers and the choice passes forward as one, so a conversation of
any length is repaired in parallel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.heavy_keys import with_group_values
from contrail.llm.scratch import Scratch

#: Costs of the edits, and what an unfinished turn costs that stays.
DELETE, REROLE, INSERT, UNFINISHED = 4, 3, 3, 3
#: Turns in a piece, as a power of two.
PIECE_BITS = 16
WHITE = " \t\n\x0b\x0c\r"

# What was said last: nothing, system, user or assistant. A turn's kind is its role
# (system, user, assistant, other), plus 4 if unfinished or 8 if it must go.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ANSWERED_BY = np.array([USER, USER, ASSISTANT, USER])
EDITS = "DIKR"
NEVER = 1 << 28
FINAL = np.array([0, 2 * INSERT, INSERT, 0])  # cost of ending after each state


def _turn_arcs() -> tuple[np.ndarray, np.ndarray]:
    """Cost and next state of each edit, by edit, kind of turn and state."""
    cost = np.full((4, 12, 4), NEVER)
    to = np.zeros((4, 12, 4), np.int64)
    for kind in range(12):
        role, fault = kind % 4, kind // 4
        for state in range(4):
            cost[0, kind, state], to[0, kind, state] = DELETE, state
            cost[1, kind, state], to[1, kind, state] = INSERT, ANSWERED_BY[state]
            follows = ANSWERED_BY[state] == role + 1 or (role == 0 and state == NOTHING)
            if fault < 2:
                to[2, kind, state], to[3, kind, state] = role + 1, ANSWERED_BY[state]
                cost[3, kind, state] = REROLE + UNFINISHED * fault
                if role < 3 and follows:
                    cost[2, kind, state] = UNFINISHED * fault
    return cost, np.minimum(to, 3)


ARC_COST, ARC_TO = _turn_arcs()


def _then(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least costs of going through ``a`` and then ``b``, both by first and last state."""
    return (a[:, :, :, None] + b[:, None, :, :]).min(axis=2)


def _turn_costs() -> np.ndarray:
    """Least cost from state to state over one turn, with any insertions before it."""
    turn = np.full((12, 4, 4), NEVER)
    for edit in (0, 2, 3):
        for kind in range(12):
            for state in range(4):
                at = kind, state, ARC_TO[edit, kind, state]
                turn[at] = min(turn[at], ARC_COST[edit, kind, state])
    insert = np.full((1, 4, 4), NEVER)
    insert[0, range(4), range(4)] = 0
    insert[0, range(4), ANSWERED_BY] = INSERT
    return _then(_then(insert, insert), turn)


TURN_COST = _turn_costs()


def _onward(kinds: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Least costs from each turn to the end of its span, by doubling the turns covered."""
    costs, here, step = TURN_COST[kinds], np.arange(len(kinds)), 1
    while step < int((ends - here).max(initial=1)):
        more = np.flatnonzero(here + step < ends)
        costs[more] = np.minimum(_then(costs[more], costs[more + step]), NEVER)
        step *= 2
    return costs


def _least_paths(kinds: np.ndarray, first: np.ndarray, after: np.ndarray, closed: np.ndarray,
                 entries: list[tuple[int, int]]) -> tuple[np.ndarray, ...]:
    """The least cheapest path from each ``(span, state)`` of ``entries``.

    Spans are runs of turns that begin at ``first``; ``after`` is the cost of
    going on behind each, by state, and ``closed`` tells where the conversation
    ends there. Returns for every edit its entry, its number within the path,
    its kind, the turn it precedes or changes, the state before it and its cost, and
    for each entry the state it leads to.
    """
    sizes = np.diff(np.append(first, len(kinds)))
    span = np.repeat(np.arange(len(first)), sizes)
    ends = (first + sizes)[span]
    # Layers of nodes: one before each turn, and one at the end of each span.
    layer = np.arange(len(kinds)) + span
    last = first + sizes + np.arange(len(first))
    cost = np.zeros((len(kinds) + len(first), 4), np.int64)
    cost[last] = after
    cost[layer] = (_onward(kinds, ends) + after[span][:, None, :]).min(axis=2)

    nodes = np.arange(cost.size)
    at, state = nodes // 4, nodes % 4
    kind = np.zeros(len(cost), np.int64)
    kind[layer] = kinds
    ending = np.zeros(len(cost), bool)
    ending[last] = True
    may_insert = ~ending
    may_insert[last] = closed
    cost = cost.ravel()
    target = np.stack([4 * (at + (edit != 1)) + ARC_TO[edit, kind[at], state] for edit in range(4)])
    target = np.minimum(target, cost.size - 1)
    price = np.stack([ARC_COST[edit, kind[at], state] for edit in range(4)])
    price[[0, 2, 3]] = np.where(ending[at], NEVER, price[[0, 2, 3]])
    price[1] = np.where(may_insert[at], price[1], NEVER)
    best = price + cost[target] == cost  # arcs on cheapest paths
    stop = ~best.any(axis=0)

    # An edit leads to one node only, so the least next edit gives the first pointers.
    rank = np.where(stop, 0, best.argmax(axis=0) + 1)
    jumps = [np.where(stop, nodes, target[best.argmax(axis=0), nodes])]
    length = (~stop).astype(np.int64)
    while not stop[jumps[-1]].all():
        jump = jumps[-1]
        rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)[1]
        length = length + length[jump]
        jumps.append(jump[jump])
    order = np.arange(4)[:, None] * (rank.max() + 1) + rank[target]
    edit = np.where(best, order, np.iinfo(np.int64).max).argmin(axis=0)

    starts = np.array([4 * (first[s] + s) + state for s, state in entries], np.int64)
    count = length[starts]
    entry = np.repeat(np.arange(len(starts)), count)
    number = np.arange(len(entry)) - np.repeat(np.cumsum(count) - count, count)
    node = starts[entry]
    for k, jump in enumerate(jumps):
        node = np.where(number >> k & 1, jump[node], node)
    turn = np.minimum(node // 4 - np.array([s for s, _ in entries], np.int64)[entry], len(kinds) - 1)
    return entry, number, edit[node], turn, node % 4, price[edit[node], node], jumps[-1][starts] % 4


def _sorted_piece(piece: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """A piece in order, and where its conversations begin."""
    piece = piece.sort_by("at").combine_chunks()
    conv = piece.column("conv_id")
    ids, null = conv.fill_null(0).to_numpy(), conv.is_null().to_numpy()
    return piece, np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (null[1:] != null[:-1])))


def _span_costs(piece: pa.Table) -> pa.Table:
    """Costs of crossing each span of a piece, by first and last state."""
    piece, first = _sorted_piece(piece)
    kinds = piece.column("kind").to_numpy()
    sizes = np.diff(np.append(first, len(kinds)))
    costs = _onward(kinds, np.repeat(first + sizes, sizes))[first].reshape(-1, 16)
    return pa.table({"conv_id": piece.column("conv_id").take(first), "piece": piece.column("piece").take(first),
                     "costs": pa.array(costs.tolist(), pa.list_(pa.int64()))})


def _pass_back(spans: pa.Table) -> pa.Table:
    """The cost of going on behind each span of a conversation."""
    spans = spans.sort_by("piece")
    after, found = FINAL, []
    for costs in reversed(spans.column("costs").to_pylist()):
        found.append(after.tolist())
        after = (np.array(costs).reshape(4, 4) + after).min(axis=1)
    last = [False] * (len(found) - 1) + [True]
    return pa.table({"conv_id": spans.column("conv_id"), "piece": spans.column("piece"),
                     "after": pa.array(found[::-1], pa.list_(pa.int64())), "closed": pa.array(last),
                     "opens": pa.array(last[::-1])})


def _pass_on(spans: pa.Table) -> pa.Table:
    """The state in which the chosen path enters each span of a conversation."""
    state, leads = NOTHING, {}
    for piece, entry, leaves in zip(*(spans.column(c).to_pylist() for c in ("piece", "entry", "leaves"))):
        leads.setdefault(piece, {})[entry] = leaves
    entered = []
    for piece in sorted(leads):
        entered.append(state)
        state = leads[piece][state]
    return pa.table({"conv_id": spans.column("conv_id").slice(0, 1).take([0] * len(leads)),
                     "piece": pa.array(sorted(leads)), "entry": pa.array(entered)})


def _piece_edits(piece: pa.Table) -> pa.Table:
    """The edits of each conversation in a piece; where one began earlier, for each state it may be in."""
    piece, first = _sorted_piece(piece)
    given = piece.select(["after", "closed", "opens"]).take(first).to_pylist()
    after = np.array([g["after"] or FINAL for g in given])
    closed = np.array([g["closed"] is not False for g in given])
    entries = [(s, state) for s, g in enumerate(given) for state in (range(4) if g["opens"] is False else (NOTHING,))]
    entry, number, edit, turn, state, cost, leaves = _least_paths(piece.column("kind").to_numpy(), first, after, closed, entries)
    spoken = np.where((edit == 1) | (edit == 3), np.where(ANSWERED_BY[state] == USER, "user", "assistant"), None)
    span, start = (np.array([e[k] for e in entries], np.int64)[entry] for k in (0, 1))
    behind = (edit == 1) & (turn >= np.append(first[1:], len(piece))[span])
    turn = np.where(behind, turn - 1, turn)
    return pa.table({
        "conv_id": piece.column("conv_id").take(first[span]), "piece": piece.column("piece").take(first[span]),
        "entry": pa.array(start), "number": pa.array(number), "edit": pa.array(np.array(list(EDITS))[edit], pa.string()),
        "cost": pa.array(cost), "at": piece.column("at").take(turn), "new_role": pa.array(spoken, pa.string()), "leaves": pa.array(leaves[entry])})


def examine(turns: DataFrame, scratch: Scratch, piece_bits: int = PIECE_BITS) -> tuple[DataFrame, DataFrame]:
    """``(ordered, facts)``: the turns with ``at``, their order over all conversations, and what is wrong with each."""
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    ordered = scratch.save(
        rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64))
        .sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("at", F.monotonically_increasing_id()))
    said = F.rtrim(F.col("text"), F.lit(WHITE))
    narrow = scratch.save(ordered.select(
        "conv_id", "turn", "at", F.shiftright("at", piece_bits).alias("piece"), "role", F.md5("text").alias("digest"),
        (said == "").alias("blank"), (~F.right(said, F.lit(1)).isin(".", "!", "?")).alias("open")))
    fault = (F.when(F.col("blank"), "blank").when(F.col("at") > F.col("first"), "duplicate").when(F.col("open"), "truncated"))
    role = F.instr(F.lit("sua"), F.substring("role", 1, 1))
    role = F.when((F.col("role") == "") | (role == 0), 3).otherwise(role - 1)
    facts = with_group_values(narrow, ["conv_id", "role", "digest"], {"first": F.min("at")}).withColumn("fault", fault)
    weight = F.when(F.col("fault").isin("blank", "duplicate"), 8).when(F.col("fault") == "truncated", 4).otherwise(0)
    return ordered, scratch.save(facts.select("conv_id", "turn", "at", "piece", "fault", (role + weight).cast("long").alias("kind")))


def edits_of(facts: DataFrame, scratch: Scratch) -> DataFrame:
    """The chosen edits: ``conv_id, piece, number, edit, cost, at, new_role``, in the order of piece and number."""
    spans = facts.groupBy("conv_id", "piece").count()
    # A conversation in several pieces crosses a border between two: there are fewer of these than pieces.
    cut = F.broadcast(spans.groupBy(F.col("conv_id").alias("cut_id")).count().where("count > 1").select("cut_id"))
    in_cut = F.col("conv_id").eqNullSafe(F.col("cut_id"))
    costs = scratch.save(facts.join(cut, in_cut, "left_semi").groupBy("piece").applyInArrow(
        _span_costs, "conv_id long, piece long, costs array<long>"))
    behind = scratch.save(costs.groupBy("conv_id").applyInArrow(
        _pass_back, "conv_id long, piece long, after array<long>, closed boolean, opens boolean"))
    there = behind.select(F.col("conv_id").alias("cut_id"), F.col("piece").alias("cut_piece"), "after", "closed", "opens")
    given = facts.join(F.broadcast(there), in_cut & (F.col("piece") == F.col("cut_piece")), "left")
    edits = scratch.save(given.select("conv_id", "piece", "at", "kind", "after", "closed", "opens").groupBy("piece").applyInArrow(
        _piece_edits, "conv_id long, piece long, entry long, number long, edit string, cost long, at long, new_role string, leaves long"))
    several = edits.where("number = 0").join(cut, in_cut, "left_semi")
    chosen = several.groupBy("conv_id").applyInArrow(_pass_on, "conv_id long, piece long, entry long").select(
        F.col("conv_id").alias("cut_id"), F.col("piece").alias("cut_piece"), F.col("entry").alias("entered"))
    return edits.join(F.broadcast(chosen), in_cut & (F.col("piece") == F.col("cut_piece")), "left").where(
        "entry = coalesce(entered, 0)").select("conv_id", "piece", "number", "edit", "cost", "at", "new_role")


def repair(turns: DataFrame, piece_bits: int = PIECE_BITS) -> tuple[DataFrame, DataFrame]:
    """Repair ``turns(conv_id, turn, role, text)``; returns ``(edits, facts)``.

    ``edits`` has a row for each edit: ``conv_id, piece, number, edit, cost, role, text``.
    Piece and number give their order. ``edit`` is K for a turn that is kept, R
    for one that has another role now, I for an empty one that was inserted and D
    for one that is deleted; all rows but D are the repaired conversation.
    ``facts`` has a row for each turn given, with its ``fault``: ``blank``,
    ``duplicate`` (of an earlier turn's role and text), ``truncated`` (no closing
    punctuation) or null. Blank turns and duplicates always go.

    Defined cases: turns are ordered by turn, role and text, null first; null
    roles and texts are empty; roles count by their first letter; rows without a
    conversation id are one conversation; an empty table gives no rows; other
    columns are not read.
    """
    scratch = Scratch(turns.sparkSession, "turn-repair")
    ordered, facts = examine(turns, scratch, piece_bits)
    chosen = edits_of(facts, scratch)
    texts = ordered.select("at", "role", "text")
    inserted = F.col("edit") == "I"
    return chosen.join(texts, "at").select(
        "conv_id", "piece", "number", "edit", "cost", F.coalesce("new_role", "role").alias("role"),
        F.when(inserted, F.lit("")).otherwise(F.col("text")).alias("text")), facts


def _spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits and the SHA-256 of each repaired conversation; rows of one follow one another.

    Texts are hashed as they pass, so memory doesn't grow with a conversation's texts.
    """
    now, audit, total, digest = None, [], 0, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([now[0]], pa.int64()), pa.array([total]), pa.array(["".join(audit)]),
             pa.array([(digest or hashlib.sha256()).hexdigest()])], names=["conv_id", "cost", "audit", "repaired_sha256"])

    for batch in batches:
        done = []
        for conv, edit, cost, role, text in zip(*(batch.column(c).to_pylist() for c in batch.schema.names)):
            if now != (conv,):
                if now:
                    done.append(row())
                now, audit, total, digest = (conv,), [], 0, None
            audit.append(edit)
            total += cost
            if edit != "D":
                digest, lead = (digest, "\n") if digest else (hashlib.sha256(), "")
                digest.update(f"{lead}{role}:{text}".encode())
        if done:
            yield from pa.Table.from_batches(done).combine_chunks().to_batches()
    if now:
        yield row()


def audits(turns: DataFrame, conversations: DataFrame, piece_bits: int = PIECE_BITS) -> DataFrame:
    """What was wrong with each conversation and what its repair did, for every id of ``conversations``.

    ``gaps`` counts turn numbers that are missing between the first and the last,
    ``illegal`` neighbouring turns whose roles can't follow one another, and
    ``audit`` spells the edits in order. A conversation without turns has zeros.
    """
    edits, facts = repair(turns, piece_bits)
    spelled = edits.repartition("conv_id").sortWithinPartitions("conv_id", "piece", "number").select(
        "conv_id", "edit", "cost", "role", "text").mapInArrow(_spell, "conv_id long, cost long, audit string, repaired_sha256 string")
    # Turns meet within a piece, or where one piece ends and the next begins.
    turn = F.struct("conv_id", F.col("kind") % 4)
    inside = facts.select(turn.alias("b"), F.lag(turn).over(Window.partitionBy("piece").orderBy("at")).alias("a"))
    borders = facts.groupBy("piece").agg(F.min_by(turn, "at").alias("b"), F.max_by(turn, "at").alias("z"))
    borders = borders.select("b", F.lag("z").over(Window.orderBy("piece")).alias("a"))
    pair = F.col("a.col2") * 4 + F.col("b.col2")
    illegal = inside.unionByName(borders).where(F.col("a.conv_id").eqNullSafe(F.col("b.conv_id")) & F.col("a").isNotNull()).groupBy(
        F.col("b.conv_id").alias("conv_id")).agg(F.count_if(~pair.isin(1, 6, 9)).alias("illegal"))
    faults = facts.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn")).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    known = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    for part in (faults, illegal, spelled):
        part = part.withColumnRenamed("conv_id", "_id")
        known = known.join(part, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return known.select(
        "conv_id", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in numbers],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))

