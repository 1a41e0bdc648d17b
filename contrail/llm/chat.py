"""Conversations as training windows of bounded length.

A long conversation is cut between turns into windows. Every window opens with
the system turn and a few turns of history, so the model sees what an answer
refers to, but each assistant text is a training target in one window only.
Only column expressions are used.

A turn is written as ``<turn>role``, a new line, the text and ``</turn>``. Both
marks are escaped inside texts by a backslash after ``<``; a text that already
holds an escaped mark gets one backslash more, so every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn>", "</turn>\n"


def escape_text(text: Column) -> Column:
    """``text`` without either turn mark in it."""
    return F.regexp_replace(text, r"<(\\*)(/?turn>)", r"<\\$1$2")


def unescape_text(text: Column) -> Column:
    """Undo ``escape_text``."""
    return F.regexp_replace(text, r"<\\(\\*)(/?turn>)", "<$1$2")


def escape_role(role: Column) -> Column:
    """``role`` on one line and without marks."""
    return F.replace(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")),
                     F.lit("<"), F.lit("%3C"))


def unescape_role(role: Column) -> Column:
    """Undo ``escape_role``."""
    return F.replace(F.replace(F.replace(role, F.lit("%3C"), F.lit("<")), F.lit("%0A"), F.lit("\n")),
                     F.lit("%25"), F.lit("%"))


def chat_windows(turns: DataFrame, budget: int = 2048, history_tokens: int = 256,
                 history_turns: int = 4) -> DataFrame:
    """Format ``turns(conv_id, turn, role, text)`` into windows of about ``budget`` tokens.

    Returns ``conv_id, window, repeated, text, loss``: the window's number in
    its conversation, how many turns at its head were shown before, the
    formatted text, and the spans ``(start, length)`` of it, in characters from
    0, that are training targets. A token is a word here; both marks of a turn
    count as one each.

    Running sums of turn tokens give the cuts. The system turn (a first turn
    with the role ``system``) and the history allowance are set aside from the
    budget, so only a turn that is too long by itself makes a longer window; it
    is never cut.

    Defined cases: null texts and roles are empty; turns are ordered by turn,
    role and text, null first, and repeated rows stay as turns of their own;
    rows without a conversation id form one conversation; an empty table gives
    no rows; other columns are not read.
    """
    text, role = (F.coalesce(F.col(c), F.lit("")) for c in ("text", "role"))
    written = turns.select(
        "conv_id", "turn", role.alias("role"), text.alias("text"),
        F.concat(F.lit(OPEN), escape_role(role), F.lit("\n")).alias("head"), escape_text(text).alias("body"),
        (F.size(F.split(F.trim(text), "\\s+")) + 2).cast("long").alias("tokens"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    placed = written.withColumn("upto", F.sum("tokens").over(order)).withColumn("at", F.count("*").over(order))
    talks = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "at", "upto", "tokens", "role", F.length("head").alias("skip"), F.length("body").alias("chars"),
        F.concat("head", "body", F.lit(CLOSE)).alias("form")))).alias("turns"))

    first = F.element_at("turns", 1)
    system = F.when(first["role"] == "system", first["tokens"]).otherwise(F.lit(0))
    room = F.greatest(F.lit(budget - history_tokens) - system, F.lit(1))
    cuts = F.aggregate(
        F.transform("turns", lambda t: F.struct(t["at"].alias("at"), t["upto"].alias("upto"), t["tokens"].alias("tokens"))),
        F.struct(F.lit(0).cast("long").alias("base"), F.array().cast("array<bigint>").alias("starts"), room.cast("long").alias("room")),
        lambda acc, t: F.when(
            (F.size(acc["starts"]) == 0) | ((t["upto"] - acc["base"] > acc["room"])),
            F.struct((t["upto"] - t["tokens"]).alias("base"), F.concat(acc["starts"], F.array(t["at"])).alias("starts"),
                     acc["room"].alias("room"))).otherwise(acc),
        lambda acc: acc["starts"])
    cut = talks.select("conv_id", "turns", (system > 0).alias("has_system"), cuts.alias("starts"))
    spans = cut.withColumn("ends", F.concat(F.slice("starts", 2, F.size("starts")),
                                            F.array(F.size("turns").cast("long") + 1)))

    def shown(at: Column, end: Column) -> Column:
        fresh = F.slice("turns", at.cast("int"), (end - at).cast("int"))
        lead = F.when(F.col("has_system") & (at > 1), F.slice("turns", 1, 1)).otherwise(F.slice("turns", 1, 0))
        low = F.greatest(at - history_turns, F.when(F.col("has_system"), F.lit(2)).otherwise(F.lit(1)))
        before = F.slice("turns", low.cast("int"), F.greatest(at - low, F.lit(0)).cast("int"))
        edge = fresh[0]["upto"] - fresh[0]["tokens"] - history_tokens
        history = F.filter(before, lambda t: t["upto"] - t["tokens"] >= edge)
        return F.struct(F.concat(lead, history).alias("old"), fresh.alias("new"))

    windows = spans.select("conv_id", F.posexplode(F.transform(
        F.arrays_zip("starts", "ends"), lambda s: shown(s["starts"], s["ends"]))).alias("window", "w"))
    old_chars = F.aggregate("w.old", F.lit(0), lambda n, t: n + F.length(t["form"]))
    loss = F.aggregate(
        "w.new", F.struct(old_chars.alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda acc, t: F.struct(
            (acc["at"] + F.length(t["form"])).alias("at"),
            F.when(t["role"] == "assistant", F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + t["skip"]).alias("start"), t["chars"].alias("length"))))).otherwise(acc["spans"])
            .alias("spans")),
        lambda acc: acc["spans"])
    return windows.select(
        "conv_id", F.col("window").cast("long").alias("window"), F.size("w.old").alias("repeated"),
        F.concat(F.array_join("w.old.form", ""), F.array_join("w.new.form", "")).alias("text"), loss.alias("loss"))


def read_back(windows: DataFrame) -> DataFrame:
    """Digests of what ``chat_windows`` wrote, from its texts and loss spans alone.

    Returns per conversation the number of turns, the SHA-256 of every turn
    (role, new line, text, new line), the length and SHA-256 of all text under
    the loss mask, and the length of the formatted text.
    """
    turns = F.split("text", "</turn>\n")
    fresh = F.slice(turns, F.col("repeated") + 1, F.size(turns) - 1 - F.col("repeated"))

    def plain(turn: Column) -> Column:
        at = F.instr(turn, "\n")
        role = F.substring(turn, F.lit(len(OPEN) + 1), at - len(OPEN) - 1)
        return F.concat(unescape_role(role), F.lit("\n"), unescape_text(F.substring(turn, at + 1, F.length(turn))),
                        F.lit("\n"))

    read = windows.select(
        "conv_id", "window", F.length("text").alias("chars"), F.size(fresh).alias("n"),
        F.array_join(F.transform(fresh, plain), "").alias("turns"),
        F.array_join(F.transform("loss", lambda s: unescape_text(
            F.substring(F.col("text"), s["start"] + 1, s["length"]))), "").alias("targets"))
    whole = read.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.sort_array(F.collect_list(F.struct("window", "turns", "targets"))).alias("parts"))
    text, targets = (F.array_join(f"parts.{c}", "") for c in ("turns", "targets"))
    return whole.select(
        "conv_id", F.col("n_turns").cast("long").alias("n_turns"), F.sha2(text, 256).alias("turns_sha256"),
        F.length(targets).cast("long").alias("loss_chars"), F.sha2(targets, 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"))
