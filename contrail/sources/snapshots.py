"""Versioned Parquet tables for upserts without a table format.

A table is a folder of immutable versions ``<table>/version=<n>/``. A write
never touches an existing version: it writes version n + 1, and readers take
the highest version whose ``_SUCCESS`` marker exists, so a job that dies while
writing leaves the previous version in place. An upsert reads the current
version, merges the new rows and writes the result as the next version.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import shared_dir

VERSION_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def versions(spark: SparkSession, path: str, committed: bool = True) -> list[int]:
    """Version numbers of the table at ``path``, ascending; also those of failed writes if not ``committed``."""
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if not committed or fs.exists(marker):
                out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/{VERSION_PREFIX}{version:08d}"


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest committed version, or None for a table never written."""
    vs = versions(spark, path)
    return spark.read.parquet(version_path(path, vs[-1])) if vs else None


def write_next(df: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Writes ``df`` as the next version and returns a reader of it.

    A write that failed leaves a folder without a marker; its number is not used again.
    """
    spark = df.sparkSession
    vs = versions(spark, path, committed=False)
    target = version_path(path, (vs[-1] if vs else 0) + 1)
    out = df.repartition(partitions) if partitions else df
    out.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def saved(table: DataFrame) -> DataFrame:
    """A written copy of ``table`` for this run, so that several passes don't repeat its shuffles."""
    path = shared_dir(table.sparkSession, "contrail-saved", uuid.uuid4().hex)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def upsert_latest(new_rows: DataFrame, path: str, key: Sequence[str],
                  order: Sequence[str]) -> DataFrame:
    """Merges ``new_rows`` into the table: one row per key, the greatest ``order`` wins.

    Rows already in the table compete on the same terms, so replaying rows
    that were merged before changes nothing. The merge is one aggregation with
    map-side partial results (``max_by`` over a struct), which handles a key
    holding many versions without sorting it.
    """
    spark = new_rows.sparkSession
    current = read_current(spark, path)
    merged = new_rows if current is None else current.unionByName(new_rows)
    cols = merged.columns
    rest = [c for c in cols if c not in key]
    best = merged.groupBy(*key).agg(
        F.max_by(F.struct(*rest), F.struct(*order)).alias("_row"))
    return write_next(best.select(*key, "_row.*").select(*cols), path)


def append_rows(new_rows: DataFrame, path: str, key: Sequence[str]) -> DataFrame:
    """Adds rows whose key is not yet in the table (an idempotent append)."""
    spark = new_rows.sparkSession
    current = read_current(spark, path)
    if current is None:
        return write_next(new_rows.dropDuplicates(list(key)), path)
    fresh = new_rows.dropDuplicates(list(key)).join(current.select(*key), list(key), "left_anti")
    return write_next(current.unionByName(fresh), path)


def dataset_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Location of table ``name`` derived from input folder ``data_dir``.

    Tables live under the shared checkpoint folder, one namespace per input
    folder, so jobs over different inputs never mix their tables.
    """
    tag = hashlib.md5(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return shared_dir(spark, "contrail-tables", tag, name)
