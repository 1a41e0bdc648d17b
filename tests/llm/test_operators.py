"""Corpus operators on small rows, checked against plain Python."""

from __future__ import annotations

import random
import zlib

import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, source string, node string, band int"
WORDS = [a + b for a in "ba ce di fo gu ky".split() for b in "lan mer nos pit rud sam tel".split()]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a pasted passage, odd and repeated rows, and columns with names used inside."""
    base, passage = prose(1, 120), prose(2, 60)
    near = base.split()
    near[60] = "changed"
    rows = [
        (1, base, "a"), (2, base.upper(), "a"), (3, " ".join(near), "b"), (4, prose(3, 200), "b"),
        (5, prose(4, 40) + " " + passage + " " + prose(5, 40), None), (6, prose(6, 30) + " " + passage, "a"),
        (7, None, "a"), (8, "", "c"), (9, " \t\n", "c"), (10, "one two", "a"), (11, "one two", "a"),
        (12, "of " * 3000, "b"), (13, prose(7, 5000), "b"), (4, prose(3, 200), "b"), (None, prose(8, 70), "a"),
    ]
    return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3).cache()


def by_id(table, *columns):
    return {r["doc_id"]: r if not columns else tuple(r[c] for c in columns) for r in table.collect()}


def test_near_duplicates(docs):
    from contrail.llm.near_duplicates import near_duplicates, without_near_duplicates

    table = near_duplicates(docs)
    assert table.count() == docs.count()
    found = by_id(table, "n_shingles", "component_id", "kept")
    assert found[2] == (116, 1, False) and found[3] == (116, 1, False) and found[1] == (116, 1, True)
    assert found[7] == found[7][:1] + (7, True) and found[7][0] == found[8][0] == found[9][0] == 0
    assert found[10] == (1, 10, True) and found[11] == (1, 10, False)
    assert found[12] == (1, 12, True) and found[None][1:] == (None, True)
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in left.collect()) == [
        *((False, i) for i in (1, 4, 5, 6, 7, 8, 9, 10, 12, 13)), (True, 0)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    from contrail.llm.components import connected_components
    from contrail.llm.scratch import Scratch

    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(99, 98), (99, 98), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links, Scratch(spark, "test")).collect()}
    assert found == {**{i: 0 for i in range(61)}, 98: 98, 99: 98}


def test_repeated_passages(docs):
    from contrail.llm.repeated_passages import repeated_passages, without_passages

    table = repeated_passages(docs)
    found = by_id(table, "component_id", "removals")
    assert set(found) == {1, 2, 3, 5, 6}
    assert found[5] == (5, []) and found[6][0] == 5
    (first, last, source), = found[6][1]
    assert source == 5 and abs(first - 30) <= 5 and abs(last - 90) <= 5
    cut = without_passages(docs, table)
    assert cut.columns == docs.columns
    texts = by_id(cut, "text")
    before = by_id(docs, "text")
    assert 2 not in texts and len(texts[6][0].split()) < 42
    assert all(texts[i] == before[i] for i in (None, 1, 4, 5, 7, 8, 12, 13))
    assert repeated_passages(docs.limit(0)).count() == 0


def test_passage_is_found_where_the_first_documents_hold_only_parts_of_it(spark):
    from contrail.llm.repeated_passages import repeated_passages

    passage = prose(21, 50).split()
    texts = [" ".join(passage[:40]) + " " + prose(22, 30), prose(23, 30) + " " + " ".join(passage[10:]),
             *(f"{prose(s, 30)} {' '.join(passage)} {prose(s + 10, 30)}" for s in (24, 25, 26))]
    table = repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = by_id(table, "component_id", "removals")
    assert {i: group for i, (group, _) in found.items()} == {2: 2, 3: 2, 4: 2}
    assert found[2][1] == []
    for i in (3, 4):
        (first, last, source), = found[i][1]
        assert source == 2 and 25 <= first <= 30 and 80 <= last <= 85


def test_short_passages_are_found_with_any_one_word_changed(spark):
    from contrail.llm.repeated_passages import repeated_passages

    texts = []
    for at in range(50):
        passage = prose(2000 + at, 50).split()
        changed = [*passage[:at], "changed", *passage[at + 1:]]
        texts += [f"{prose(3000 + at, 20)} {' '.join(passage)} {prose(4000 + at, 20)}",
                  f"{prose(5000 + at, 30)} {' '.join(changed)} {prose(6000 + at, 30)}"]
    found = by_id(repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")), "removals")
    for at in range(50):
        (first, last, source), = found[2 * at + 1][0]
        assert source == 2 * at and abs(first - 30) <= 5 and abs(last - 80) <= 5


def test_every_place_of_a_passage_is_cut(spark):
    from contrail.llm.repeated_passages import repeated_passages

    passage = prose(31, 60)
    part = " ".join(passage.split()[15:45])
    texts = [f"{part} {prose(32, 80)} {passage} {prose(33, 20)}",
             f"{prose(34, 30)} {passage} {prose(35, 80)} {passage} {prose(36, 80)} {passage}"]
    found = by_id(repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")), "removals")
    assert [source for *_, source in found[1][0]] == [0, 0, 0]
    for (first, last, _), start in zip(found[1][0], (30, 170, 310)):
        assert abs(first - start) <= 5 and abs(last - start - 60) <= 5


def test_source_mix(docs):
    from contrail.llm.curriculum import in_training_order, mix_sources, targets

    assert targets({"a": 100, "b": 100, None: 10}, {"a": 1, "b": 2, None: 30}) == {None: 30.0, "a": 60.0, "b": 120.0}
    plan = mix_sources(docs)
    rows = plan.collect()
    assert len(rows) == docs.count() and all(r.taken == r["size"] * r.uses <= 3 * r["size"] for r in rows)
    assert all(0 <= t < 1 for r in rows for t in r.times)
    mixed = in_training_order(docs, plan)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.uses for r in rows)
    assert mix_sources(docs.limit(0)).count() == 0


def test_packing_places_every_word_once(docs):
    from contrail.llm.packing import pack_documents

    pieces, filled = {}, {}
    for r in pack_documents(docs, capacity=256).collect():
        pieces.setdefault(r.doc_id, []).append((r.first_word, r.words))
        filled.setdefault((r.block, r.sequence), []).append((r.offset, r.words, r.doc_id))
    assert sum(n for _, n in pieces[13]) == 5000 and not {7, 8, 9} & set(pieces)
    for places in filled.values():
        end = 0
        for offset, words, _ in sorted(places):
            assert offset == end
            end += words
        assert end <= 256
        assert not {1, 2} <= {doc for *_, doc in places}
    assert pack_documents(docs.limit(0)).count() == 0


def test_near_copies_never_share_a_sequence(spark):
    from contrail.llm.packing import pack_apart

    base = prose(41, 120).split()
    texts = [" ".join([*base[:i], f"changed{i}", *base[i + 1:]]) for i in range(20, 32)] + [prose(50 + i, 90) for i in range(12)]
    rows = [(i, text, f"s{i}") for i, text in enumerate(texts)]
    packed = pack_apart(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len({(r.block, r.sequence) for r in packed if r.doc_id < 12}) == 12 and len(packed) == 24


def test_line_rules(spark, docs):
    from contrail.llm.line_rules import line_rules, without_lines

    rows = [(i, f"Home | News\n{prose(100 + i, 60)}", "s") for i in range(30)]
    rows += [(100 + i, f"Home | News\nhome news!\n{prose(1, 2)}\nhome NEWS\n" + "HOME news\n" * 30, "s") for i in range(1)]
    table = line_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    found = by_id(table)
    assert found[0].kept and found[0].removed_chars == 11 and found[0].n_words == 63 and found[0].n_symbols == 1
    assert not found[100].kept and found[100].n_dup_lines == 29
    text = spark.createDataFrame([("Home | News\nkept",)], "t string")
    assert text.select(without_lines(F.col("t"), F.array(*map(F.lit, found[0].removed_lines)))).first()[0] == "kept"
    odd = by_id(line_rules(docs))
    assert odd[7].n_words == 0 and odd[7].base_failed and odd[12].n_repeat_words == 3000
    assert line_rules(docs.limit(0)).count() == 0


def test_a_line_is_judged_alike_in_small_and_large_sources(spark):
    from contrail.llm.line_rules import line_rules

    rows = [(i, ("Home | News\n" if i < 15 or 40 <= i < 55 else "") + prose(7000 + i, 8), "small" if i < 40 else "large")
            for i in range(4000)]
    found = by_id(line_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")), "removed_chars")
    assert {i for i, (chars,) in found.items() if chars} == {*range(15), *range(40, 55)}


def test_licences_in_any_wrap(spark):
    import textwrap

    from contrail.llm.license_texts import LICENSES
    from contrail.llm.licenses import license_scan

    rows, wanted = [], []
    for name, forms in LICENSES.items():
        for text in (form for form in forms if len(form) > 400):
            text = text.replace("<year> <owner>", "2020 The Longer Name of Some Holder, Inc. and Others")
            for width in (30, 47, 72, 10 ** 6):
                parts = [textwrap.fill(" ".join(part.split()), width, break_long_words=False, break_on_hyphens=False)
                         for part in text.split("\n\n")]
                rows.append((len(rows), (" " if width > 72 else "\n\n").join(parts)))
                wanted.append((name, width))
    rows.append((len(rows), "Copyright 2020 X. Released under the MIT License."))
    found = by_id(license_scan(spark.createDataFrame(rows, "doc_id long, text string")), "license", "notices")
    assert [w for i, w in enumerate(wanted) if found[i][0] != w[0]] == []
    assert found[len(wanted)][1] == ["MIT"]


def test_licences_in_any_spelling(spark):
    from contrail.llm.license_texts import MIT
    from contrail.llm.licenses import license_scan

    rows = [(1, MIT.replace("<year> <copyright holders>", "1999 Jo").replace("sublicense", "sub-license").upper()),
            (2, "Some words.\nreleased under the MIT licence"), (3, None), (4, MIT + " More.")]
    found = by_id(license_scan(spark.createDataFrame(rows, "doc_id long, text string")), "license", "notices")
    assert found == {1: ("MIT", []), 2: (None, ["MIT"]), 3: (None, []), 4: (None, [])}


def test_chat_windows_read_back(spark):
    from contrail.llm.chat import chat_windows, read_back

    # Made up: texts that hold the template's own marks, and a null text.
    turns = [(1, 0, "system", "be brief"), *((1, i, ("user", "assistant")[i % 2 == 0], f"</turn> <\\turn> {prose(i, 30)}")
                                            for i in range(1, 40)), (2, 0, "assistant", None), (2, None, None, "<turn>")]
    table = chat_windows(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"), budget=300)
    windows = [r for r in table.collect() if r.conv_id == 1]
    assert len(windows) > 3 and all(w.text.startswith("<turn>system\nbe brief</turn>\n") for w in windows)
    assert all(len(w.text.split()) <= 300 for w in windows)
    found = {r.conv_id: r for r in read_back(table).collect()}
    targets = "".join(t for _, _, role, t in turns[:40] if role == "assistant")
    import hashlib
    whole = "".join(f"{role}\n{text}\n" for _, _, role, text in turns[:40])
    assert (found[1].n_turns, found[1].loss_chars) == (40, len(targets))
    assert found[1].loss_sha256 == hashlib.sha256(targets.encode()).hexdigest()
    assert found[1].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert found[2].turns_sha256 == hashlib.sha256(b"\n<turn>\nassistant\n\n").hexdigest()


def test_resharding_is_even_and_moves_little(spark, docs):
    from contrail.llm.resharding import plan_transfers, reshard

    plan = plan_transfers({(0, 1): (6, 6), (0, 9): (4, 4000), (1, 1): (2, 2)}, 2)
    assert plan.capacities == [6, 6] and plan.stay == {(0, 1): 2, (0, 9): 4, (1, 1): 2}
    old = docs.select("doc_id", "text", F.when(F.col("doc_id") != 5, F.lit(0)).alias("shard"))
    shards = {}
    for r in reshard(old, 4).collect():
        shards.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, shards.values())) == [3, 4, 4, 4]
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert reshard(old.limit(0), 4).count() == 0


def test_exact_top_k(spark):
    from contrail.llm.vector_search import top_k

    rng = random.Random(9)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(16)]) for i in range(900)]
    rows += [(i, [0.25] * 16) for i in range(900, 1300)] + [(5000, None), (5001, [None] * 16), (5002, [float("nan")] * 16)]
    found = {}
    for r in top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0, k=7).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    whole = {i: [int(64 * x // 1) for x in v] for i, v in rows[:1300]}
    assert len(found) == 13
    for query, got in found.items():
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        assert sorted(got) == [(n + 1, i, -s) for n, (s, i) in enumerate(scores[:7])]


def test_toxicity_learns_words_and_their_parts(spark):
    from contrail.llm.toxicity import toxicity_scores

    # Made up: one nonsense stem with changing endings stands for insults.
    rows = [(i, prose(1000 + i, 90) + (f" zorgh{WORDS[i % 40]} " if i % 4 == 0 else " ") + prose(5000 + i, 30)) for i in range(600)]
    docs = spark.createDataFrame([*rows, (9000, None), (9001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)] + [(9000, None)], "doc_id long, toxic int")
    found = by_id(toxicity_scores(docs, labels))
    assert len(found) == 602 and 0 < found[9000].score == found[9001].score < 0.5
    tested = [r for i, r in found.items() if i < 600 and r.held_out]
    assert {r.doc_id for r in tested} == {i for i in range(600) if zlib.crc32(str(i).encode()) % 5 == 0}
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in tested) >= 0.9 * len(tested)


def test_all_character_runs_of_long_words_are_read():
    import pyarrow as pa

    from contrail.llm import recurrent as rn
    from contrail.llm.words import blocks

    def runs(text):
        return rn.word_parts(next(blocks(pa.array([text]))))[3]

    for word in ("".join(WORDS[:20]), "天地玄黄宇宙洪荒日月盈昃辰宿列张"):
        data = word.encode()
        for at in range(3 if word[0] == "天" else 1, len(data) - 3, 3 if word[0] == "天" else 1):
            part = data[at: at + 6 if word[0] == "天" else at + 4].decode()
            assert runs("-" + part)[0, 1] in runs(word)


def test_recurrent_gradients():
    import numpy as np

    from contrail.llm import recurrent as rn

    rng = np.random.default_rng(1)
    net = rn.fresh_network(rng, rng.normal(size=rn.WORD_ROWS), rng.normal(size=rn.RUN_ROWS), 0.1)
    for name, value in net.items():
        setattr(net, name, value.astype(np.float64))
    words, runs = rng.integers(0, rn.WORD_ROWS, 20), rng.integers(0, rn.RUN_ROWS, (20, rn.RUNS))
    at, live = rng.integers(0, 20, (rn.WINDOW, 4)), np.ones((rn.WINDOW, 4))
    live[30:, 1] = 0
    wanted = np.array([0.0, 1.0, 1.0, 0.0])
    _, grads = rn.gradients(net, words, runs, at, live, wanted)
    for name in ("in_f", "rec_f", "bias_b", "rec_b", "attend", "out"):
        value, where = getattr(net, name), tuple(0 for _ in getattr(net, name).shape)
        kept, losses = value[where], []
        for step in (1e-2, -1e-2):
            value[where] = kept + step
            losses.append(rn.gradients(net, words, runs, at, live, wanted)[0])
        value[where] = kept
        assert abs((losses[0] - losses[1]) / 2e-2 - grads[name][where]) < 2e-4
