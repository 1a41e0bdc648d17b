"""Topic helpers: the term index, document vectors and fitted distributions."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from contrail.operators import topics as tp


def test_term_index_is_dense_and_ordered(spark):
    words = ["pear", "apple", "fig", "apple", "kiwi", "banana", "fig", "Zebra", "éclair"]
    counts = spark.createDataFrame([(w, 1) for w in words], "stem string, n long").repartition(4)
    got = [(r["term_id"], r["stem"]) for r in tp.term_index(counts, "stem").collect()]
    want = list(enumerate(sorted(set(words))))
    assert sorted(got) == want


def test_document_topics_sum_to_one(spark):
    # Made-up documents for the test: two clearly separated vocabularies.
    cells = [(d, t, 3 + (d + t) % 2) for d in range(6) for t in (range(0, 4) if d < 3
                                                                   else range(4, 8))]
    df = spark.createDataFrame(cells, "doc int, term_id int, n long")
    vectors = tp.document_vectors(df, "doc", 8)
    model = tp.fit_lda(vectors, 2, seed=3)
    mix = tp.document_topics(model, vectors, "doc")
    sums = mix.groupBy("doc").agg(F.sum("proportion").alias("s")).collect()
    assert len(sums) == 6 and all(math.isclose(r["s"], 1.0, rel_tol=1e-6) for r in sums)
    index = spark.createDataFrame([(i, f"t{i}") for i in range(8)], "term_id int, stem string")
    betas = tp.topic_terms(model, index, "stem").groupBy("topic").agg(F.sum("beta").alias("s"))
    assert all(math.isclose(r["s"], 1.0, rel_tol=1e-6) for r in betas.collect())


def test_count_vectors_without_python(spark):
    from contrail.operators.topics import document_vectors, term_index

    # Made-up counts.
    rows = [("b", "x", 3), ("a", "z", 1), ("a", "é", 2), ("a", "x", 5), (None, "y", 1)]
    counts = spark.createDataFrame(rows, "doc string, term string, n bigint")
    index = term_index(counts.repartition(5), "term")
    assert sorted((r.term_id, r.term) for r in index.collect()) == [(0, "x"), (1, "y"), (2, "z"), (3, "é")]
    vectors = document_vectors(counts.where("doc is not null").join(index, "term"), "doc", 4)
    assert {r.doc: r.features.toArray().tolist() for r in vectors.collect()} == {"a": [5, 0, 1, 2], "b": [3, 0, 0, 0]}
    plan = vectors._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_topics_of_documents_are_found_in_passes_over_their_words(spark):
    """Made-up documents from two vocabularies: sums over tasks find both, and every document's own topic leads."""
    from contrail.operators.topic_fits import document_words, fit_topics, term_weights, topic_mix

    cells = [(f"d{d}", t + 4 * (d % 2), 30 + (d + t) % 3) for d in range(40) for t in range(4)]
    table = spark.createDataFrame(cells, "doc string, term_id int, n long")
    documents = document_words(table.repartition(6), "doc")
    weights = fit_topics(documents, 8, 2, seed=3)
    assert abs(weights.sum(axis=0) - 1).max() < 1e-9
    mix = {}
    for r in topic_mix(documents, weights).collect():
        mix.setdefault(r.doc, {})[r.topic] = r.proportion
    assert len(mix) == 40 and all(set(own) == {1, 2} and math.isclose(sum(own.values()), 1.0) for own in mix.values())
    leads = {d: max(own, key=own.get) for d, own in mix.items()}
    assert len({leads[f"d{d}"] for d in range(0, 40, 2)}) == len({leads[f"d{d}"] for d in range(1, 40, 2)}) == 1 != len(set(leads.values()))
    index = spark.createDataFrame([(i, f"t{i}") for i in range(8)], "term_id int, stem string")
    betas = {(r.topic, r.term): r.beta for r in term_weights(weights, index, "stem").collect()}
    assert len(betas) == 16 and sum(betas[leads["d0"], f"t{i}"] for i in range(4)) > 0.95
