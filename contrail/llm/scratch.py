"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from contrail.session import shared_dir


class Scratch:
    """Parquet tables of one run, below ``spark.checkpoint.dir``.

    Saving a table cuts its lineage: a later failure rereads files instead of
    repeating the work. ``discard`` deletes only tables this object wrote.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = shared_dir(spark, f"{job}-{uuid.uuid4().hex}")
        self.tables = 0

    def save(self, table: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``table`` and return a reader of the written copy."""
        path = f"{self.root}/{self.tables}"
        self.tables += 1
        writer = table.write.partitionBy(*partition_by) if partition_by else table.write
        writer.parquet(path)
        saved = self.spark.read.schema(table.schema).parquet(path)
        saved.scratch_path = path
        return saved

    def discard(self, saved: DataFrame) -> None:
        """Delete a table written by ``save`` that nothing will read again."""
        path = getattr(saved, "scratch_path", None)
        if path is None or not path.startswith(self.root):
            raise ValueError("only tables saved by this object can be discarded")
        jvm = self.spark._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
