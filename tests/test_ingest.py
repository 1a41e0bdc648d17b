"""Page ingestion: reruns are idempotent and the stream leaves the batch table."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from contrail.plans import ingest as ig
from contrail.sources import tables
from contrail.streaming.review_pages import start_page_stream


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_rerun_changes_nothing(spark, odd, scratch_dir):
    pages = tables.review_pages(spark, odd)
    t, r = os.path.join(scratch_dir, "reviews"), os.path.join(scratch_dir, "rejects")
    first = ig.ingest_pages(pages, t, r)
    second = ig.ingest_pages(pages, t, r)
    assert _same(first, second)
    assert first.groupBy(ig.KEY).count().where(F.col("count") > 1).count() == 0


def test_ingest_matches_current_reviews(spark, odd, scratch_dir):
    pages = tables.review_pages(spark, odd)
    table = ig.ingest_pages(pages, os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "r"))
    direct = ig.current_reviews(ig.clean_records(ig.raw_records(ig.parse_pages(pages))))
    assert _same(table, direct)


def test_stream_in_small_batches_matches_batch(spark, odd, scratch_dir):
    pages = tables.review_pages(spark, odd)
    batch = ig.ingest_pages(pages, os.path.join(scratch_dir, "bt"), os.path.join(scratch_dir, "br"))
    source = os.path.join(scratch_dir, "landing")
    pages.repartition(6).write.parquet(source)
    t, r = os.path.join(scratch_dir, "st"), os.path.join(scratch_dir, "sr")
    q = start_page_stream(spark, source, t, r, os.path.join(scratch_dir, "ck"),
                          max_files_per_trigger=2)
    q.awaitTermination()
    assert _same(ig.stored_reviews(spark, t), batch)
    q2 = start_page_stream(spark, source, t, r, os.path.join(scratch_dir, "ck"))
    q2.awaitTermination()
    assert _same(ig.stored_reviews(spark, t), batch)


def test_page_source_for_file_and_folder(spark, odd, scratch_dir):
    from contrail.streaming.review_pages import PAGE_FILES, page_source
    assert page_source(spark, odd) == (odd, PAGE_FILES)
    tables.review_pages(spark, odd).write.parquet(os.path.join(scratch_dir, "review_pages.parquet"))
    assert page_source(spark, scratch_dir) == (os.path.join(scratch_dir, "review_pages.parquet"),
                                                None)


def test_a_batch_leaves_other_partitions_alone(spark, scratch_dir):
    from contrail.sources.keyed_table import read_keyed, upsert_keyed

    def files():
        return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(os.path.join(scratch_dir, "rows"))
                for f in names if f.startswith("part-")}

    rows = spark.range(200).select("id", F.lit(1).alias("seen"), F.lit("old").alias("text"))
    upsert_keyed(rows, scratch_dir, ["id"], ["seen"])
    before = files()
    change = spark.createDataFrame([(7, 2, "new"), (7, 0, "older")], rows.schema)
    table = upsert_keyed(change, scratch_dir, ["id"], ["seen"])
    assert len(before) > 20 and len(before.items() - files().items()) == 1
    assert table.count() == 200 and [r.id for r in table.where("text = 'new'").collect()] == [7]
    after = files()
    assert upsert_keyed(rows, scratch_dir, ["id"], ["seen"]).count() == 200 and files() == after
    assert upsert_keyed(rows.limit(0), scratch_dir, ["id"], ["seen"]).count() == 200
    assert read_keyed(spark, f"{scratch_dir}/none", rows.schema).count() == 0


def test_a_batch_that_was_merged_but_not_put_in_place(spark, scratch_dir):
    from contrail.sources.keyed_table import PARTITION, read_keyed, upsert_keyed
    from contrail.sources.snapshots import version_path

    rows = spark.range(50).select("id", F.lit(1).alias("seen"))
    stored = upsert_keyed(rows, scratch_dir, ["id"], ["seen"], partitions=1)
    # As a job leaves it that dies after merging: the batch is written, the table is not.
    stored.withColumn("seen", F.lit(2)).withColumn(PARTITION, F.lit(0)).write.parquet(version_path(f"{scratch_dir}/merged", 2))
    assert read_keyed(spark, scratch_dir, rows.schema).where("seen = 2").count() == 50


def test_fields_of_one_page(spark):
    """Every rule of extraction and cleaning, on a made-up page."""
    import datetime as dt

    def article(key, rating, header, date, body):
        return (f"<article itemprop='review' class='x review-{key}'><span itemprop='ratingValue'>{rating}</span>"
                f"<h2 class='text_header'>&quot;{header}&quot;</h2><time itemprop='datePublished'>{date}</time>"
                f"<div class='text_content'>{body}</div></article>")

    page = "<span itemprop='ratingValue'>4.5</span>" + "".join([
        article(1, "7", "Fine &amp; good", "3rd March 2021", "<strong>✅ Trip Verified</strong> | \u00a0One<br>two \n| rest"),
        article(2, "x", "B", "31st February 2020", "Not Verified | bad"), article(3, "NaN", "C", "1st Mar 2019", "no pipe "),
        article(4, "", "D", "soon", "Other thing | t"), article(5, "5d", " E", "22nd May 2018", "Verified Review| Unverified")])
    table = spark.createDataFrame([(9, "u", dt.datetime(2024, 1, 1), page), (10, "u", dt.datetime(2024, 1, 2), page.replace("<h2", "<h3", 1))],
                                  "page_id long, url string, fetched_at timestamp_ntz, html string")
    parsed = ig.parse_pages(table)
    fields = {(r.page_id, r.field, r.position): r.value for r in ig.field_rows(parsed).collect()}
    assert fields[9, "rating", 1] == "4.5" and fields[9, "rating", 6] == "5d" and fields[9, "header", 1] == '"Fine & good"'
    assert fields[9, "body", 1] == "✅ Trip Verified | \u00a0Onetwo \n| rest" and len(fields) == 2 * 21
    cleaned = {r.review_key: tuple(r)[4:] for r in ig.clean_records(ig.raw_records(parsed)).where("page_id = 9").collect()}
    kind = "airline-reviews"
    assert cleaned == {
        1: (dt.date(2021, 3, 3), kind, "Fine & good", 7.0, "verified", "Onetwo"), 2: (None, kind, "B", None, "not Verified", "bad"),
        3: (dt.date(2019, 3, 1), kind, "C", None, "unknown", "no pipe"), 4: (None, kind, "D", None, "Other thing ", "t"),
        5: (dt.date(2018, 5, 22), kind, " E", None, "verified", "Unverified")}


def test_pages_reach_python_a_few_at_a_time(spark):
    """Made-up pages; an Arrow batch would hold thousands of whole pages in a worker."""
    from contrail.sources.html import review_articles, review_fields

    pages = spark.createDataFrame([("<p>no review</p>",), (None,)], "html string")
    for parsed in (review_fields("html"), review_articles("html")):
        found = pages.select(parsed.alias("f"))
        assert [list(r.f) for r in found.collect()] == [[[]] * len(r.f) for r in found.collect()]
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" in plan and "Arrow" not in plan
