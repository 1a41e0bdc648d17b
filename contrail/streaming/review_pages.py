"""Continuous ingestion of review pages as new fetches land.

A file stream with the declared page schema feeds ``foreachBatch``; every
micro-batch runs the same parse, reject and upsert steps as the batch job.
Both writes are idempotent (latest-fetch-wins upsert by review key; rejects
appended by page id), so a batch replayed after a failure, or pages arriving
in any order and in any number of batches, leave the same table: a late
fetch carrying an older version never overwrites a newer one. Progress lives
in the checkpoint folder, so a stopped stream resumes where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from contrail.plans.ingest import ingest_pages, stored_reviews
from contrail.sources import snapshots
from contrail.sources.tables import REVIEW_PAGES_SCHEMA, table_path

PAGE_FILES = "review_pages*.parquet"


def start_page_stream(spark: SparkSession, source: str, reviews_table: str, rejects_table: str,
                      checkpoint: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True,
                      file_pattern: str | None = None) -> StreamingQuery:
    """Starts the stream over Parquet page files under the folder ``source``.

    ``file_pattern`` (a glob on file names) restricts the stream to page files
    when the folder also holds other tables.

    With ``available_now`` the query processes what has landed (in batches of
    at most ``max_files_per_trigger`` files) and stops; otherwise it keeps
    running and picks up new files as they arrive.
    """
    reader = spark.readStream.schema(REVIEW_PAGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    pages = reader.parquet(source)

    def merge(batch: DataFrame, batch_id: int) -> None:
        ingest_pages(batch, reviews_table, rejects_table)

    writer = pages.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def page_source(spark: SparkSession, data_dir: str) -> tuple[str, str | None]:
    """(folder, file pattern) to stream the page table of ``data_dir`` from.

    A file stream watches a folder. A page table written by Spark is a folder
    of part files and is streamed as it is; a single page file is streamed by
    watching the input folder for files named like it, so further page files
    landing beside it are picked up too.
    """
    path = table_path(data_dir, "review_pages")
    fs, p, _ = snapshots._fs(spark, path)
    if fs.getFileStatus(p).isDirectory():
        return path, None
    return data_dir, PAGE_FILES


def ingest_review_pages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the stored pages into the streamed reviews table and returns the table.

    Reruns resume from the checkpoint and add only fetches not yet seen.
    """
    reviews = snapshots.dataset_table(spark, data_dir, "reviews_streamed")
    rejects = snapshots.dataset_table(spark, data_dir, "review_page_rejects_streamed")
    checkpoint = snapshots.dataset_table(spark, data_dir, "_stream_checkpoints/review_pages")
    source, pattern = page_source(spark, data_dir)
    query = start_page_stream(spark, source, reviews, rejects, checkpoint, file_pattern=pattern)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return stored_reviews(spark, reviews)
