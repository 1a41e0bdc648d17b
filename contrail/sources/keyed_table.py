"""A Parquet table with one row for each key, where a batch rewrites only the partitions it touches.

Rows are partitioned by a hash of their key. A batch is first merged with the
rows of its partitions and written beside the table; then those partitions are
replaced by Spark's dynamic partition overwrite. If a job dies between the two,
the next call replaces them again from the merged batch, so nothing is lost.
One job may write at a time, and none should read meanwhile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.sources.snapshots import version_path, versions

PARTITIONS = 64
PARTITION = "key_hash"


def read_keyed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of the table at ``path``; none if it was never written."""
    replace_pending(spark, path)
    if not versions(spark, f"{path}/replaced"):
        return spark.createDataFrame([], schema)
    return _rows(spark, path, schema).select(*schema.names)


def _rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    stored = T.StructType([*schema.fields, T.StructField(PARTITION, T.IntegerType())])
    return spark.read.schema(stored).parquet(f"{path}/rows")


def replace_pending(spark: SparkSession, path: str) -> None:
    """Put the last merged batch in its place, unless that was done."""
    merged = versions(spark, f"{path}/merged")
    if merged and merged[-1] not in versions(spark, f"{path}/replaced"):
        batch = spark.read.parquet(version_path(f"{path}/merged", merged[-1]))
        (batch.repartition(PARTITION).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PARTITION).parquet(f"{path}/rows"))
        spark.range(1).write.mode("overwrite").parquet(version_path(f"{path}/replaced", merged[-1]))


def upsert_keyed(new_rows: DataFrame, path: str, key: Sequence[str], order: Sequence[str],
                 partitions: int = PARTITIONS) -> DataFrame:
    """Merge ``new_rows`` into the table: one row per key, the one with the greatest ``order`` stays.

    Partitions without a change are left as they are, so merging a batch again
    writes nothing. DataFrames read before a change can't be read after it.
    Keys aren't null, and ``partitions`` must stay the same for a table.
    """
    spark, schema = new_rows.sparkSession, new_rows.schema
    replace_pending(spark, path)
    hashed = F.pmod(F.xxhash64(*key), F.lit(partitions)).cast("int")
    rest = [c for c in schema.names if c not in key]
    latest = F.max_by(F.struct(*rest), F.struct(*order)).alias("_row")

    def one_per_key(rows: DataFrame) -> DataFrame:
        return rows.groupBy(PARTITION, *key).agg(latest).select(*key, "_row.*", PARTITION).select(*schema.names, PARTITION)

    fresh = one_per_key(new_rows.withColumn(PARTITION, hashed)).persist()
    merged = fresh
    if versions(spark, f"{path}/replaced"):
        stored = _rows(spark, path, schema)
        known = stored.select(*key, F.struct(*order).alias("_known"))
        changed = fresh.join(known, list(key), "left").where(F.col("_known").isNull() | (F.struct(*order) > F.col("_known")))
        touched = [r[0] for r in changed.select(PARTITION).distinct().collect()]
        merged = one_per_key(stored.unionByName(fresh).where(F.col(PARTITION).isin(touched))) if touched else None
    if merged is not None:
        number = (versions(spark, f"{path}/merged", committed=False) or [0])[-1] + 1
        merged.write.parquet(version_path(f"{path}/merged", number))
    fresh.unpersist()
    return read_keyed(spark, path, schema)
