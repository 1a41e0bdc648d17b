"""Repaired conversations against a plain search over all edits. All turns are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_repair(rows):
    """(cost, audit, repaired rows) of the cheapest edits, least word first."""
    seen, kinds = set(), []
    for role, text in rows:
        said = text.rstrip(" \t\n\x0b\x0c\r")
        kinds.append((not said or (role, text) in seen, bool(said) and said[-1] not in ".!?"))
        seen.add((role, text))
    answer = {"": "user", "s": "user", "a": "user", "u": "assistant"}
    best = {s: (0, "", []) if s in ("", "a") else (9999, "", []) for s in answer}

    def with_insertions(best):
        for _ in range(3):
            best = {s: min(best[s], (best[r[0]][0] + 3, "I" + best[r[0]][1], [(r, "")] + best[r[0]][2]))
                    for s, r in answer.items()}
        return best

    best = with_insertions(best)
    for (role, text), (gone, open_) in zip(reversed(rows), reversed(kinds)):
        after, best = best, {}
        for s, r in answer.items():
            ways = [(after[s][0] + 4, "D" + after[s][1], after[s][2])]
            if not gone:
                ways.append((after[r[0]][0] + 3 + 3 * open_, "R" + after[r[0]][1], [(r, text)] + after[r[0]][2]))
                if role[:1] == r[0] or (role[:1] == "s" and not s):
                    ways.append((after[role[0]][0] + 3 * open_, "K" + after[role[0]][1], [(role, text)] + after[role[0]][2]))
            best[s] = min(ways)
        best = with_insertions(best)
    return best[""]


@pytest.mark.parametrize("piece_bits", [2, 16])
def test_repairs_equal_those_of_a_plain_search(spark, piece_bits):
    from contrail.llm.turn_repair import audits

    rng = random.Random(11)
    words = ["Yes.", "no", "Why?", "", " \n", "one.\n", "two", "three!", "end ", "ok. "]
    rows = []
    for conv in range(120):
        for turn in range(rng.randint(1, 9) if conv else 150):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""])
            rows.append((conv or None, turn + rng.randint(0, 1) * 100 if rng.random() < 0.9 else None, role,
                         rng.choice(words) + rng.choice(["", f"{turn}.", f"{turn}"])))
    rows += rows[:20]
    table = spark.createDataFrame(rows, SCHEMA).repartition(7)
    ids = spark.createDataFrame([(c,) for c in [None, *range(1, 121)] * 2], "conv_id long")
    found = {r["conv_id"]: r for r in audits(table, ids, piece_bits).collect()}
    assert len(found) == 121
    assert tuple(found[120])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    for conv in found:
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0, r[2], r[3]))
        if not own:
            continue
        cost, audit, repaired = plain_repair([r[2:] for r in own])
        got = found[conv]
        assert (got["cost"], got["audit"]) == (cost, audit), conv
        assert got["repaired_sha256"] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()
        roles = [r[2][:1] for r in own]
        assert got["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        turns = [r[1] for r in own if r[1] is not None]
        assert got["gaps"] == (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0)
        assert got["blank"] == sum(not r[3].strip(" \t\n\x0b\x0c\r") for r in own)


def test_edits_of_a_known_conversation(spark):
    from contrail.llm.turn_repair import repair

    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "user", "Hi!"), (1, 3, "assistant", "Hello."),
            (1, 4, "assistant", "What now?")]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA + ", edit string, at int")
    edits, facts = repair(table)
    found = edits.orderBy("piece", "number").collect()
    assert [(r.edit, r.role) for r in found] == [
        ("K", "system"), ("K", "user"), ("D", "user"), ("K", "assistant"), ("I", "user"), ("K", "assistant")]
    assert [r.text for r in found if r.edit == "I"] == [""]
    assert [r.fault for r in facts.orderBy("at").collect()] == [None, None, "duplicate", None, None]
    edits, facts = repair(table.limit(0))
    assert edits.count() == facts.count() == 0
