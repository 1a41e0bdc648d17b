"""The whole pipeline, and what dedup keeps where ids repeat. All texts are made up."""

from __future__ import annotations

import random

WORDS = [a + b for a in "ba ce di fo gu ky".split() for b in "lan mer nos pit rud sam tel".split()]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(words))


def test_no_text_is_lost_with_another_of_its_id(spark):
    from contrail.llm.near_duplicates import without_near_duplicates

    a, b = prose(1, 60), prose(2, 60)
    rows = [(2, b, 1), (5, a, 1), (5, b, 1), (9, a, 1), (None, a, 1)]
    left = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, row_number int")).collect()
    assert sorted(r.text for r in left if r.doc_id) == sorted([a, b])
    assert [r.text for r in left if not r.doc_id] == [a]


def test_all_stages_on_rows_with_null_and_repeated_ids(spark, scratch_dir):
    import corpus_pipeline

    bad = "you vile worthless idiot "
    texts = [(i, prose(100 + i, 80) + (f" {bad * 6}" if i % 4 == 0 else "")) for i in range(80)]
    texts += [(200, prose(101, 80)), (3, prose(300, 90)), (None, prose(301, 90)), (201, None), (202, "")]
    docs = spark.createDataFrame([(i, t, "en", "s" if i and i % 2 else None, len(t or "")) for i, t in texts],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(80)], "doc_id long, quality int, toxic int")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir)
    found = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert {3, None} <= found and not {201, 202} & found and len({1, 200} & found) == 1
    assert packed.groupBy("block", "sequence").sum("words").where("`sum(words)` > 2048").count() == 0
