"""Declared schemas of the input tables and readers that enforce them.

Reading with a declared schema (never inference) keeps types stable across
files and lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REVIEW_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("html", T.StringType()),
])

REVIEWS_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("review_type", T.StringType()),
    T.StructField("header", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("review_text", T.StringType()),
])

BOOKINGS_SCHEMA = T.StructType([
    T.StructField("booking_id", T.LongType()),
    T.StructField("num_passengers", T.LongType()),
    T.StructField("sales_channel", T.StringType()),
    T.StructField("trip_type", T.StringType()),
    T.StructField("purchase_lead", T.LongType()),
    T.StructField("length_of_stay", T.LongType()),
    T.StructField("flight_hour", T.LongType()),
    T.StructField("flight_day", T.StringType()),
    T.StructField("route", T.StringType()),
    T.StructField("booking_origin", T.StringType()),
    T.StructField("wants_extra_baggage", T.IntegerType()),
    T.StructField("wants_preferred_seat", T.IntegerType()),
    T.StructField("wants_in_flight_meals", T.IntegerType()),
    T.StructField("flight_duration", T.DoubleType()),
    T.StructField("booking_complete", T.IntegerType()),
])

BOOKING_TIMES_SCHEMA = T.StructType([
    T.StructField("booking_id", T.LongType()),
    T.StructField("booked_at", T.TimestampNTZType()),
])

STOP_WORDS_SCHEMA = T.StructType([T.StructField("word", T.StringType())])

SCHEMAS = {
    "review_pages": REVIEW_PAGES_SCHEMA,
    "reviews": REVIEWS_SCHEMA,
    "bookings": BOOKINGS_SCHEMA,
    "booking_times": BOOKING_TIMES_SCHEMA,
    "stop_words": STOP_WORDS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Reads ``<data_dir>/<name>.parquet`` with its declared schema."""
    schema = schema or SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_with_extras(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads Parquet, casting the declared columns and carrying any extra columns.

    Declared columns must be present; they are cast to the declared type (a
    value that does not fit fails the job rather than being silently nulled).
    Extra source columns keep their position and values.
    """
    df = spark.read.parquet(path)
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{path}: missing declared columns {missing}")
    declared = {f.name: f.dataType for f in schema.fields}
    cols = []
    for name in df.columns:
        if name in declared and df.schema[name].dataType != declared[name]:
            cols.append(F.col(name).cast(declared[name]).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All booking columns of the file, those beyond the declared ones included."""
    return read_with_extras(spark, table_path(data_dir, "bookings"), BOOKINGS_SCHEMA)


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")


def review_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_pages")


def booking_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "booking_times")
