"""Reviews that only malformed pages hold.

Ingestion pairs fields by their position on a page, so a page with a missing
rating is set aside whole. Its reviews can still be read one by one, each from
the article that holds it: no field can then slip to another review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans import ingest as ig
from contrail.sources import snapshots, tables
from contrail.sources.html import ARTICLES_TYPE, review_articles


def article_records(pages: DataFrame) -> DataFrame:
    """One uncleaned record for each whole review article of the malformed pages.

    Only malformed pages are read by article. A review without a rating has a
    null one.
    """
    parsed = ig.parse_pages(pages, keep=["html"])
    articles = parsed.where(~ig.well_formed(parsed)).select("page_id", "fetched_at", review_articles("html").alias("_a"))
    fields = ARTICLES_TYPE.fieldNames()
    zipped = F.arrays_zip(*[F.col(f"_a.{name}").alias(name) for name in fields])
    return articles.select("page_id", "fetched_at", F.posexplode(zipped).alias("position", "_r")).select(
        "page_id", "fetched_at", "position", F.lit(ig.REVIEW_TYPE).alias("review_type"), *[f"_r.{name}" for name in fields])


def missing_reviews(pages: DataFrame, known: DataFrame) -> DataFrame:
    """The latest article of every review of malformed pages whose key ``known`` lacks.

    Later is by time of fetch, then page id, then place on the page.
    """
    cleaned = ig.clean_records(article_records(pages)).join(known.select(ig.KEY), ig.KEY, "left_anti")
    rest = [c for c in ig.REVIEW_COLUMNS if c != ig.KEY]
    latest = F.max_by(F.struct(*rest), F.struct("fetched_at", "page_id", "position"))
    return cleaned.groupBy(ig.KEY).agg(latest.alias("_r")).select(ig.KEY, "_r.*").select(*ig.REVIEW_COLUMNS)


def recovered_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews that ingestion lacks because only malformed pages hold them, written to a table of their own."""
    known = ig.ingest_review_pages(spark, data_dir)
    found = missing_reviews(tables.review_pages(spark, data_dir), known)
    return snapshots.write_next(found, snapshots.dataset_table(spark, data_dir, "recovered_reviews"))
