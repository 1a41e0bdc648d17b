"""Loading the tabular exports: declared schemas, validation, quarantine, merge.

Both loaders read with a declared schema (no inference), split the rows into
valid ones and a quarantine of invalid ones, and write the valid rows to a
table in the shared checkpoint folder. Writing is versioned (see
``contrail.sources.snapshots``), so a job that dies mid-write leaves the
previous table in place and a rerun over the same input gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.labels import sentiment
from contrail.sources import snapshots, tables

BOOKING_KEY = "booking_id"
REVIEW_KEY = "review_id"

# Options of the review table's text form: a headed CSV in which 'NA' stands
# for a missing value, an empty text stays an empty quoted string, and quotes
# are doubled so that multi-line and quoted texts read back intact. Spark trims
# the whitespace around CSV values by default; texts are kept as they are.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "NA",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


# ---------------------------------------------------------------- bookings

def valid_booking(df: DataFrame):
    """A booking row is valid when it has an id and a 0/1 outcome."""
    return F.col(BOOKING_KEY).isNotNull() & F.col("booking_complete").isin(0, 1)


def split_bookings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantine) after collapsing rows equal in every column.

    ``dropDuplicates()`` over all columns is one shuffle with map-side partial
    de-duplication, so a row repeated many times is collapsed before it moves.
    """
    distinct = raw.dropDuplicates()
    ok = valid_booking(distinct)
    return distinct.where(ok), distinct.where(~F.coalesce(ok, F.lit(False)))


def merge_bookings(valid: DataFrame, table: str) -> DataFrame:
    """Upserts valid rows into the booking table by ``booking_id``.

    The tie-break orders by every other column, so the merge is deterministic
    and merging the same rows again changes nothing.
    """
    rest = [c for c in valid.columns if c != BOOKING_KEY]
    return snapshots.upsert_latest(valid, table, [BOOKING_KEY], rest)


def load_booking_rows(raw: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Validates, quarantines and merges ``raw``; returns the booking table."""
    valid, bad = split_bookings(raw)
    snapshots.write_next(bad, quarantine)
    return merge_bookings(valid, table)


def load_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean booking table: one row per booking, extra source columns kept."""
    raw = tables.read_with_extras(spark, tables.table_path(data_dir, "bookings"),
                                  tables.BOOKINGS_SCHEMA)
    return load_booking_rows(raw,
                             snapshots.dataset_table(spark, data_dir, "bookings_clean"),
                             snapshots.dataset_table(spark, data_dir, "bookings_quarantine"))


# ---------------------------------------------------------------- review export

def split_reviews(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantine): rows with a null or repeated ``review_id`` are quarantined.

    Repeated ids are found by an aggregation (partial counts before the
    shuffle) and removed by an anti join on the id, which adaptive execution
    can split when one id holds many rows.
    """
    keyed = raw.where(F.col(REVIEW_KEY).isNotNull())
    repeated = (keyed.groupBy(REVIEW_KEY).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select(REVIEW_KEY))
    valid = keyed.join(repeated, REVIEW_KEY, "left_anti")
    bad = raw.where(F.col(REVIEW_KEY).isNull()).unionByName(
        keyed.join(repeated, REVIEW_KEY, "left_semi"))
    return valid, bad


def label_reviews(valid: DataFrame) -> DataFrame:
    """Adds ``sentiment``: negative below a rating of 7, positive from 7, null unrated."""
    return valid.withColumn("sentiment", sentiment("rating", 7.0))


def write_text_table(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_text_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Reads the headed CSV form back with the declared schema (never inferred).

    Multi-line CSV files are not split, so parallelism comes from the number
    of part files the write produced.
    """
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def load_review_rows(raw: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Validates and labels ``raw``, writes the labelled table in text form and
    returns it read back."""
    valid, bad = split_reviews(raw)
    snapshots.write_next(bad, quarantine)
    labelled = label_reviews(valid)
    vs = snapshots.versions(raw.sparkSession, table, committed=False)
    target = snapshots.version_path(table, (vs[-1] if vs else 0) + 1)
    write_text_table(labelled, target)
    return read_text_table(raw.sparkSession, target, labelled.schema)


def load_review_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled review table, one row per valid review id."""
    raw = tables.read_with_extras(spark, tables.table_path(data_dir, "reviews"),
                                  tables.REVIEWS_SCHEMA)
    return load_review_rows(raw,
                            snapshots.dataset_table(spark, data_dir, "reviews_labelled"),
                            snapshots.dataset_table(spark, data_dir, "reviews_quarantine"))
