"""Valid but unusual input that small functions must survive. All rows are made up."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F


def test_tokens_of_a_sentence_and_of_a_long_dotted_run(spark):
    from contrail.functions.text import word_tokens

    rows = [(1, "I can't pay 1,200.50 at tix.example, e.g. row_12a!"), (2, "a." * 20_000)]
    found = {r.id: r.t for r in spark.createDataFrame(rows, "id int, s string").select("id", word_tokens("s").alias("t")).collect()}
    assert found[1] == ["i", "can't", "pay", "1,200.50", "at", "tix.example", "e.g", "row_12a"]
    assert len(found[2]) == 1


def test_nested_nodes_with_equal_text():
    from contrail.sources.html import extract_fields

    page = "<div class='text_content'>x<div class='text_content'></div>y</div><h2 class='text_header'>&quot;Hi&quot;</h2>"
    texts, _ = extract_fields(page)
    assert texts["body"] == ["xy", ""] and texts["header"] == ['"Hi"']


def test_stems_of_known_words_and_of_a_run_of_y():
    from contrail.functions.stemming import porter_stem as stem

    known = {"caresses": "caress", "ponies": "poni", "hopping": "hop", "relational": "relat", "happy": "happi",
             "sky": "sky", "adjustable": "adjust"}
    assert {w: stem(w) for w in known} == known
    assert stem("y" * 3000).startswith("y")


def test_density_of_a_single_value(spark):
    from contrail.operators.distribution import gaussian_density

    rows = spark.createDataFrame([("one", 2.0), ("two", 1.0), ("two", 3.0)], "g string, v double")
    assert gaussian_density(rows, "v", "g", points=8).where("density is not null").count() == 16


def test_a_failed_write_does_not_block_the_next(spark, scratch_dir):
    from contrail.sources import snapshots

    path = f"{scratch_dir}/table"
    rows = spark.range(3)
    snapshots.write_next(rows, path)
    # A write that died: the folder is there, its marker is not.
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(snapshots.version_path(path, 2))
    assert snapshots.read_current(spark, path).count() == 3
    snapshots.write_next(spark.range(5), path)
    assert snapshots.versions(spark, path) == [1, 3] and snapshots.read_current(spark, path).count() == 5


def test_recipe_with_many_levels_and_an_undeclared_column(spark, scratch_dir, sf0001):
    from contrail.operators.recipe import Recipe, fit_recipe
    from contrail.sources import tables

    many = spark.range(1200).select(F.col("id").cast("string").alias("code"), F.lit(1).alias("y"))
    assert len(fit_recipe(many, Recipe("y", ())).features) == 1199
    tables.bookings(spark, sf0001).withColumn("extra", F.lit(1)).write.parquet(f"{scratch_dir}/bookings.parquet")
    assert "extra" in tables.bookings(spark, scratch_dir).columns


def test_rating_trend_counts_current_dated_reviews(spark, sf0001):
    from contrail.plans import ingest

    trend = {r.month: r for r in ingest.review_rating_trend(spark, sf0001).collect()}
    oldest = ingest.earliest_review_date(spark, sf0001).first()
    assert sum(r.n_reviews for r in trend.values()) == oldest.n_reviews - oldest.n_undated
    assert min(trend) == oldest.earliest_date.replace(day=1) and all(isinstance(m, datetime.date) for m in trend)
    assert all(r.n_rated <= r.n_reviews for r in trend.values())
