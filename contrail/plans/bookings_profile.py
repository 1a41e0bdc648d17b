"""Profiles of the booking table: what the columns hold before any model sees them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.numeric import is_nonfinite, log_offset
from contrail.operators.distribution import equal_width_histogram, gaussian_density
from contrail.operators import profile
from contrail.plans.loading import load_bookings
from contrail.sources import tables

ID_COLUMN = "booking_id"
OUTCOME = "booking_complete"
NUMERIC_MEASURES = ("purchase_lead", "flight_hour", "flight_duration", "length_of_stay",
                    "num_passengers")


def discrete_columns(df: DataFrame, exclude=(ID_COLUMN, *NUMERIC_MEASURES)) -> list[str]:
    return [c for c in df.columns if c not in exclude]


def booking_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every value of every non-numeric booking column, smallest first."""
    df = tables.bookings(spark, data_dir)
    return profile.value_counts(df, discrete_columns(df))


def booking_missing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per column (null, or NaN in floating columns) and in total."""
    return profile.missing_counts(tables.bookings(spark, data_dir))


def booking_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, each column's type and an example value."""
    return profile.table_profile(tables.bookings(spark, data_dir)).select(
        F.col("position").cast("int"), "column", "type", "n_rows", "example")


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheap distinct-count estimates of every booking column."""
    return profile.column_cardinality(tables.bookings(spark, data_dir))


def lead_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lead per outcome in 30 shared equal-width bins."""
    df = tables.bookings(spark, data_dir).select(OUTCOME, "purchase_lead")
    return equal_width_histogram(df, "purchase_lead", bins=30, group=[OUTCOME]).select(
        OUTCOME, "bin", "center", "count")


def lead_time_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian density of ln(purchase_lead + 1) per outcome on 512 points."""
    df = tables.bookings(spark, data_dir).select(
        OUTCOME, log_offset("purchase_lead", 1.0).alias("value"))
    return gaussian_density(df, "value", OUTCOME)


def flight_duration_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian density of ln(flight_duration) per outcome on 512 points."""
    df = tables.bookings(spark, data_dir).select(
        OUTCOME, log_offset("flight_duration", 0.0).alias("value"))
    return gaussian_density(df, "value", OUTCOME)


def nonfinite_log_rows(df: DataFrame, columns=("length_of_stay", "purchase_lead"),
                       offset: float = 0.5, how: str = "any") -> DataFrame:
    """Rows whose ``ln(x + offset)`` is infinite or NaN in any (or all) of ``columns``."""
    out = df
    flags = []
    for c in columns:
        out = out.withColumn(f"log_{c}", log_offset(c, offset))
        flags.append(is_nonfinite(f"log_{c}"))
    cond = flags[0]
    for f in flags[1:]:
        cond = (cond | f) if how == "any" else (cond & f)
    return out.where(cond)


def nonfinite_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bookings whose log stay or log lead time is not finite."""
    df = tables.bookings(spark, data_dir).dropDuplicates()
    out = nonfinite_log_rows(df.select(ID_COLUMN, "length_of_stay", "purchase_lead"))
    return out.select(ID_COLUMN, "length_of_stay", "purchase_lead", "log_length_of_stay",
                      "log_purchase_lead")


def route_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markets (route and booking origin) ranked by the share of bookings completed.

    Markets are counted per distinct rate first, so the running count behind
    the rank covers rates and not markets.
    """
    market = load_bookings(spark, data_dir).groupBy("route", "booking_origin").agg(
        F.count(F.lit(1)).alias("n_bookings"), F.count_if(F.col(OUTCOME) == 1).alias("n_complete"))
    market = market.withColumn("completion_rate", F.col("n_complete") / F.col("n_bookings"))
    higher = Window.orderBy(F.desc("completion_rate")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = market.groupBy("completion_rate").count().select(
        "completion_rate", (F.coalesce(F.sum("count").over(higher), F.lit(0)) + 1).cast("int").alias("rank"))
    return market.join(ranks, "completion_rate").select(
        "route", "booking_origin", "n_bookings", "n_complete", "completion_rate", "rank")
