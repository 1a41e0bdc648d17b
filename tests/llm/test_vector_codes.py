"""Vector codes against plain k-means over whole numbers. All vectors are made up."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F


def plain_codes(rows, parts, entries, rounds):
    """(codes, errors, codebooks) by measuring every distance."""
    whole = {i: [math.floor(4096 * float(np.float32(x))) for x in v] for i, v in rows}
    width = len(rows[0][1]) // parts
    cut = {i: [tuple(v[p * width: (p + 1) * width]) for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            held = {}
            for i in cut:
                held.setdefault(nearest(p, cut[i][p])[1], []).append(cut[i][p])
            books[p] = [tuple(sum(c) // len(held[k]) for c in zip(*held[k])) if k in held else e
                        for k, e in enumerate(books[p])]
    best = {i: [nearest(p, cut[i][p]) for p in range(parts)] for i in cut}
    return ({i: "".join(f"{k:02x}" for _, k in b) for i, b in best.items()},
            {i: sum(d for d, _ in b) for i, b in best.items()}, books)


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_codes_equal_those_of_plain_k_means(spark, spread):
    from contrail.llm.vector_codes import compress

    rng = random.Random(5)
    centres = [[rng.uniform(-1, 1) for _ in range(16)] for _ in range(12)]
    rows = [(i, [c + rng.gauss(0, spread) for c in rng.choice(centres)]) for i in range(600)]
    rows += [(600 + i, rows[0][1]) for i in range(300)]  # ties, and a group of equal vectors
    table = spark.createDataFrame([(i, v, i % 3) for i, v in rows], "vec_id long, embedding array<float>, label int")
    codes, books = compress(table.repartition(5))
    want, errors, want_books = plain_codes(rows, 8, 16, 6)
    assert books.tolist() == [[list(e) for e in b] for b in want_books]
    found = {r["vec_id"]: (r["code"], r["error"]) for r in codes.collect()}
    assert found == {i: (want[i], errors[i]) for i in want}


def test_odd_vectors(spark):
    from contrail.llm.vector_codes import compress

    rows = [(1, [0.5] * 10, None), (2, None, "a"), (3, [None] + [0.0] * 9, "a"), (4, [float("nan")] * 10, "a"),
            (5, [float("inf")] * 10, "a"), (6, [1.0], "a"), (7, [1e30] * 10, "b"), (7, [0.5] * 10, "b")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label string, near int")
    codes, _ = compress(table)
    found = sorted((r["vec_id"], r["code"], r["error"]) for r in codes.collect())
    assert [f[0] for f in found] == [1, 7, 7] and all(f[2] == 0 for f in found)
    assert found[0][1] in {f[1] for f in found[1:]}
    assert compress(table.limit(0))[0].count() == 0


def test_group_values_with_a_heavy_and_a_null_key(spark):
    from contrail.llm.heavy_keys import with_group_values

    rows = spark.range(3000).select("id", F.when(F.col("id") < 2000, F.lit("big")).when(F.col("id") > 2010, F.col("id").cast("string")).alias("k"))
    found = {r["id"]: r["n"] for r in with_group_values(rows, ["k"], {"n": F.count("id")}).collect()}
    assert len(found) == 3000 and found[0] == 2000 and found[2005] == 11 and found[2999] == 1
