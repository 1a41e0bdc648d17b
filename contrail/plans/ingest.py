"""Review ingestion: stored listing pages to one clean, current row per review.

Pages are parsed once (see ``contrail.sources.html``); everything after the
parse is JVM-side DataFrame work. Fields are paired by position within a page,
so a page whose rating, date, header and body counts disagree would pair the
wrong texts: such pages are set aside in a rejects table with their counts.
When a review appears in several fetches, the version from the latest fetch
wins (ties go to the larger page id), and the merge into the reviews table is
an upsert that gives the same table when rerun over pages already loaded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.cleaning import (normalize_status, parse_number, parse_review_date,
                                         status_part, strip_quotes, text_part)
from contrail.sources import snapshots, tables
from contrail.sources.html import REVIEW_FIELDS, review_fields
from contrail.sources.keyed_table import read_keyed, upsert_keyed

REVIEW_TYPE = "airline-reviews"
KEY = "review_key"
REVIEWS_TABLE_SCHEMA = T.StructType([
    T.StructField("review_key", T.LongType()), T.StructField("date", T.DateType()),
    T.StructField("review_type", T.StringType()), T.StructField("header", T.StringType()),
    T.StructField("rating", T.DoubleType()), T.StructField("status", T.StringType()),
    T.StructField("review_text", T.StringType()), T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType())])
REVIEW_COLUMNS = REVIEWS_TABLE_SCHEMA.names
REJECT_COLUMNS = ["page_id", "url", "fetched_at", "n_ratings", "n_dates", "n_headers", "n_bodies"]


# ---------------------------------------------------------------- building blocks

def parse_pages(pages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Adds the parsed field arrays (``rating``, ``date``, ``header``, ``body`` and
    their ``*_keys``) and the four counts; drops the HTML unless ``keep`` names it."""
    parsed = pages.select("page_id", "url", "fetched_at", *keep, review_fields("html").alias("_f"))
    parsed = parsed.select("page_id", "url", "fetched_at", *keep, "_f.*")
    return (parsed.withColumn("n_ratings", F.size("rating").cast("int"))
                  .withColumn("n_dates", F.size("date").cast("int"))
                  .withColumn("n_headers", F.size("header").cast("int"))
                  .withColumn("n_bodies", F.size("body").cast("int")))


def well_formed(parsed: DataFrame):
    """Condition: one more rating than dates (the page average) and one header and
    one body per date."""
    return ((F.col("n_ratings") == F.col("n_dates") + 1)
            & (F.col("n_headers") == F.col("n_dates"))
            & (F.col("n_bodies") == F.col("n_dates")))


def rejects(parsed: DataFrame) -> DataFrame:
    return parsed.where(~well_formed(parsed)).select(*REJECT_COLUMNS)


def _field_nodes(name: str) -> Column:
    """The nodes of one field as (field, position, value)."""
    return F.transform(name, lambda value, i: F.struct(
        F.lit(name).alias("field"), (i + 1).cast("int").alias("position"), value.alias("value")))


def field_rows(parsed: DataFrame) -> DataFrame:
    """(page_id, field, position, value): every matching node, in document order."""
    every = F.concat(*[_field_nodes(name) for name in REVIEW_FIELDS])
    return parsed.select("page_id", F.explode(every).alias("node")).select("page_id", "node.*")


def raw_records(parsed: DataFrame) -> DataFrame:
    """One uncleaned record per review of each well-formed page.

    The i-th record takes the i-th date, header and body and the (i+1)-th
    rating; the review key is that of the container around the i-th date.
    """
    ok = parsed.where(well_formed(parsed))
    zipped = F.arrays_zip(
        F.col("date").alias("date_text"), F.col("header").alias("header_text"),
        F.slice("rating", 2, F.greatest(F.size("rating") - 1, F.lit(0))).alias("rating_text"),
        F.col("body").alias("body_text"), F.col("date_keys").alias("review_key"))
    out = ok.select("page_id", "fetched_at", F.posexplode(zipped).alias("position", "_r"))
    return out.select("page_id", (F.col("position") + 1).cast("int").alias("position"),
                      F.lit(REVIEW_TYPE).alias("review_type"), "_r.date_text", "_r.header_text",
                      "_r.rating_text", "_r.body_text", "_r.review_key", "fetched_at")


def clean_records(records: DataFrame) -> DataFrame:
    """Typed fields from raw texts: date, header, rating, status and text."""
    return records.select(
        "page_id", "position", "review_key", "fetched_at",
        parse_review_date("date_text").alias("date"),
        "review_type",
        strip_quotes("header_text").alias("header"),
        parse_number("rating_text").alias("rating"),
        normalize_status(status_part("body_text")).alias("status"),
        text_part("body_text").alias("review_text"))


def current_reviews(cleaned: DataFrame) -> DataFrame:
    """One row per review key: the version from the latest fetch (ties: larger page id)."""
    keyed = cleaned.where(F.col(KEY).isNotNull()).select(*REVIEW_COLUMNS)
    rest = [c for c in REVIEW_COLUMNS if c != KEY]
    best = keyed.groupBy(KEY).agg(
        F.max_by(F.struct(*rest), F.struct("fetched_at", "page_id")).alias("_r"))
    return best.select(KEY, "_r.*").select(*REVIEW_COLUMNS)


def stored_reviews(spark: SparkSession, reviews_table: str) -> DataFrame:
    """The current reviews of a table that ``ingest_pages`` writes."""
    return read_keyed(spark, reviews_table, REVIEWS_TABLE_SCHEMA)


def ingest_pages(pages: DataFrame, reviews_table: str, rejects_table: str) -> DataFrame:
    """Parses ``pages``, records rejects and upserts current reviews; returns the table."""
    parsed = parse_pages(pages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        snapshots.append_rows(rejects(parsed), rejects_table, ["page_id"])
        fresh = current_reviews(clean_records(raw_records(parsed)))
        return upsert_keyed(fresh, reviews_table, [KEY], ["fetched_at", "page_id"])
    finally:
        parsed.unpersist()


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.review_pages(spark, data_dir)


# ---------------------------------------------------------------- jobs

def page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of every review field node of every stored page, as a long table."""
    return field_rows(parse_pages(_pages(spark, data_dir)))


def review_page_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages whose rating, date, header and body counts do not line up."""
    return rejects(parse_pages(_pages(spark, data_dir)))


def page_review_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw record per review of each well-formed page; the page average is skipped."""
    return raw_records(parse_pages(_pages(spark, data_dir))).select(
        "page_id", "position", "review_type", "date_text", "header_text", "rating_text",
        "body_text")


def clean_review_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw page records cleaned into typed fields, one row per record."""
    cleaned = clean_records(raw_records(parse_pages(_pages(spark, data_dir))))
    return cleaned.select("page_id", "position", "date", "review_type", "header", "rating",
                          "status", "review_text")


def ingest_review_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserts the current version of every review into the reviews table.

    The tables live in the shared checkpoint folder, under a namespace derived
    from ``data_dir``; malformed pages go to the rejects table next to it.
    """
    return ingest_pages(_pages(spark, data_dir),
                        snapshots.dataset_table(spark, data_dir, "reviews"),
                        snapshots.dataset_table(spark, data_dir, "review_page_rejects"))


def earliest_review_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The oldest publication date among current reviews, with review counts."""
    cur = current_reviews(clean_records(raw_records(parse_pages(_pages(spark, data_dir)))))
    return cur.agg(F.min("date").alias("earliest_date"),
                   F.count(F.lit(1)).alias("n_reviews"),
                   F.count_if(F.col("date").isNull()).alias("n_undated"))


def ingested_distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """From stored pages to insight in one run: ingest, then the most distinctive words."""
    from contrail.plans import text_mining as tm
    current = ingest_review_pages(spark, data_dir)
    stop = tables.stop_words(spark, data_dir)
    labelled = tm.labelled_rows(current.withColumnRenamed(KEY, "review_id"))
    return tm.distinctive_terms(tm.clean_word_counts(labelled, stop), 20)


def review_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and share of negative reviews of each month, over current reviews."""
    current = current_reviews(clean_records(raw_records(parse_pages(_pages(spark, data_dir)))))
    rated = F.count("rating")
    return (current.where(F.col("date").isNotNull())
            .groupBy(F.trunc("date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_reviews"), rated.alias("n_rated"), F.avg("rating").alias("mean_rating"),
                 F.try_divide(F.count_if(F.col("rating") < 7).cast("double"), rated).alias("negative_share")))
