"""Reproducible stratified splits and cross-validation folds.

Rows are ordered within each stratum by a seeded hash of their id
(``md5("<seed>:<id>")``, then the id), which is a uniformly random
permutation that does not depend on partitioning or on the engine. Positions
in that order give exact sizes: the first ``floor(p * m)`` rows train, and
fold ``(position - 1) % v`` balances folds to within one row.

A plain window over the stratum would send a whole class to one task. The
position is instead computed as a bucket offset plus a rank within the
bucket, where the bucket is the hash's leading hex digits (so bucket order
is hash order): per-bucket counts are a small table, and the ranking window
is partitioned by (stratum, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_HEX_DIGITS = 3  # 4096 ordered buckets per stratum


def seeded_key(id_col: str, seed: int) -> Column:
    """Hex md5 of '<seed>:<id>'; ordering by it is a seeded random permutation."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def stratified_positions(df: DataFrame, strata: Sequence[str], id_col: str, seed: int,
                         position_col: str = "_position", size_col: str = "_size") -> DataFrame:
    """Adds the 1-based position of each row in its stratum's seeded order and the
    stratum size."""
    digest = seeded_key(id_col, seed)
    keyed = df.withColumn("_bucket", F.conv(F.substring(digest, 1, BUCKET_HEX_DIGITS), 16, 10).cast("int"))
    counts = keyed.groupBy(*strata, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    w = Window.partitionBy(*strata).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.withColumn("_offset", F.coalesce(F.sum("_bn").over(w), F.lit(0)))
                     .withColumn(size_col, F.sum("_bn").over(Window.partitionBy(*strata)))
                     .drop("_bn"))
    # Digests don't compress, so rows move to their bucket first and get theirs there.
    placed = keyed.repartition(*strata, "_bucket").withColumn("_key", digest)
    local = F.row_number().over(Window.partitionBy(*strata, "_bucket").orderBy("_key", id_col))
    ranked = placed.withColumn("_local", local)
    out = ranked.join(F.broadcast(offsets), [*strata, "_bucket"])  # strata x 4096 rows at most
    return (out.withColumn(position_col, F.col("_offset") + F.col("_local"))
               .drop("_key", "_bucket", "_offset", "_local"))


def stratified_split(df: DataFrame, strata: str, id_col: str, seed: int = 122,
                     prop: float = 0.75) -> DataFrame:
    """Adds ``split``: 'train' for exactly floor(prop * m) rows of each stratum of m rows."""
    pos = stratified_positions(df, [strata], id_col, seed)
    train = F.col("_position") <= F.floor(F.col("_size") * F.lit(prop))
    return (pos.withColumn("split", F.when(train, F.lit("train")).otherwise(F.lit("test")))
               .drop("_position", "_size"))


def stratified_folds(df: DataFrame, strata: str, id_col: str, seed: int = 125,
                     folds: int = 10) -> DataFrame:
    """Adds ``fold`` in 0..folds-1; within a stratum fold sizes differ by at most one."""
    pos = stratified_positions(df, [strata], id_col, seed)
    return (pos.withColumn("fold", ((F.col("_position") - 1) % folds).cast("int"))
               .drop("_position", "_size"))
