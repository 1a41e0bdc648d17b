"""Reviews over time and across sources: how customers change them, and each review once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.cleaning import strip_quotes, trim_unicode
from contrail.plans import ingest as ig
from contrail.sources import snapshots, tables

VALUES = ["date", "header", "rating", "status", "review_text"]


def versions_of(cleaned: DataFrame) -> DataFrame:
    """One row for each run of equal values in a review's fetches.

    Fetches are put in the order of their time, whatever order they arrived in,
    then by page and place on it. Null equals null, and a return to earlier
    values is a new version. ``valid_to`` is when the next version was first seen.
    """
    fetches = Window.partitionBy(ig.KEY).orderBy("fetched_at", "page_id", "position")
    values = F.struct(*VALUES)
    runs = (cleaned.where(F.col(ig.KEY).isNotNull())
            .withColumn("_before", F.lag(values).over(fetches)).withColumn("_number", F.row_number().over(fetches))
            .where((F.col("_number") == 1) | ~values.eqNullSafe(F.col("_before"))))
    return runs.select(
        F.col(ig.KEY), F.row_number().over(fetches).cast("int").alias("version"), *VALUES,
        F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(fetches).alias("valid_to"),
        (F.col("rating") - F.lag("rating").over(fetches)).alias("rating_change"))


def one_of_each(reviews: DataFrame) -> DataFrame:
    """``(source, source_id, five values, n_copies)``: rows with equal values are one review.

    Quotes in headers and white space around texts don't count; null equals
    null. The copy that stays is the least by source, then id.
    """
    plain = reviews.withColumn("header", strip_quotes("header")).withColumn("review_text", trim_unicode("review_text"))
    groups = plain.groupBy(*VALUES).agg(F.min(F.struct("source", "source_id")).alias("_copy"), F.count("*").alias("n_copies"))
    return groups.select("_copy.source", "_copy.source_id", *VALUES, "n_copies")


def review_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each review across repeated fetches, with when it held."""
    return versions_of(ig.clean_records(ig.raw_records(ig.parse_pages(tables.review_pages(spark, data_dir)))))


def review_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported and the ingested reviews as one table that holds each review once."""
    exported = tables.reviews(spark, data_dir).select(F.lit("export").alias("source"), F.col("review_id").alias("source_id"), *VALUES)
    ingested = ig.ingest_review_pages(spark, data_dir).select(F.lit("pages").alias("source"), F.col(ig.KEY).alias("source_id"), *VALUES)
    return snapshots.write_next(one_of_each(exported.unionByName(ingested)), snapshots.dataset_table(spark, data_dir, "review_corpus"))
