"""Table profiling: value frequencies, missing cells, types and cardinality.

Every profile is one or two aggregate passes over the table; per-column work
is expressed as an unpivot so that a wide table still needs a single scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOATING = (T.DoubleType, T.FloatType)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value, n, rank): frequency of every value, null being a value.

    Values are cast to text; ``rank`` orders a column's values by n ascending,
    then value ascending with null first. Partial counts combine map-side, so
    the shuffle carries at most one row per distinct value per task.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("_cv")).select("_cv.column", "_cv.value")
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column").orderBy(F.asc("n"), F.asc_nulls_first("value"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def missing_counts(df: DataFrame, total_label: str = "(all)") -> DataFrame:
    """(column, n_missing): null cells, plus NaN in floating columns, and a total row."""
    aggs = []
    for f in df.schema.fields:
        miss = F.col(f.name).isNull()
        if isinstance(f.dataType, FLOATING):
            miss = miss | F.isnan(F.col(f.name))
        aggs.append(F.count_if(miss).alias(f.name))
    row = df.agg(*aggs)
    long = row.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column"), F.col(f.name).cast("bigint").alias("n_missing"))
        for f in df.schema.fields])).alias("_m")).select("_m.column", "_m.n_missing")
    total = row.select(F.lit(total_label).alias("column"),
                       sum((F.col(f.name) for f in df.schema.fields), F.lit(0)).cast("bigint")
                       .alias("n_missing"))
    return long.unionByName(total)


def table_profile(df: DataFrame) -> DataFrame:
    """(position, column, type, n_rows, example): one aggregate pass.

    The example is the column's smallest non-null value as text, which is
    repeatable, unlike "the first row".
    """
    fields = df.schema.fields
    row = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.min(F.col(f.name)).cast("string").alias(f"_e{i}") for i, f in enumerate(fields)])
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
                 F.lit(f.dataType.simpleString()).alias("type"), F.col("_n").alias("n_rows"),
                 F.col(f"_e{i}").alias("example"))
        for i, f in enumerate(fields)])).alias("_p")).select("_p.*")


def column_cardinality(df: DataFrame, rsd: float = 0.02, exact_below: int = 1000) -> DataFrame:
    """(column, n_rows, approx_distinct) with HyperLogLog++ estimates.

    ``rsd`` is the estimator's relative standard deviation, so 0.02 keeps
    estimates within 5% with about 99% probability. Columns whose estimate is
    below ``exact_below`` are recounted exactly in a second pass, which is
    cheap because their distinct sets are small; nulls are not counted.
    """
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.approx_count_distinct(c, rsd).alias(f"_a{i}") for i, c in enumerate(cols)]).first()
    n_rows = row["_n"]
    est = {c: row[f"_a{i}"] for i, c in enumerate(cols)}
    small = [c for c in cols if est[c] < exact_below]
    if small:
        exact = df.agg(*[F.count_distinct(c).alias(f"_x{i}") for i, c in enumerate(small)]).first()
        for i, c in enumerate(small):
            est[c] = exact[f"_x{i}"]
    spark = df.sparkSession
    return spark.createDataFrame([(c, n_rows, int(est[c])) for c in cols],
                                 "column string, n_rows bigint, approx_distinct bigint")
