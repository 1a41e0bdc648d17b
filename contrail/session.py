"""Session helpers: building a local session and locating shared storage."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def local_session(app: str = "contrail", cores: int = 8, shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the settings the jobs assume (AQE on, UTC, UI off).

    On a cluster, build the session with the cluster's own settings instead; the
    jobs only need ``spark.checkpoint.dir`` to name a shared folder.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir is not None:
        ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, or None when unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Use the session's checkpoint folder; set one only when none is set.

    The fallback is ``fallback`` when given (tests pass a scratch folder), else a
    folder below the session's warehouse directory, which a cluster keeps on
    shared storage because managed tables live there.
    """
    current = checkpoint_dir(spark)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    if fallback is None:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        fallback = f"{warehouse}/contrail-checkpoints"
    if "://" not in fallback or fallback.startswith("file:"):
        os.makedirs(fallback.removeprefix("file:"), exist_ok=True)
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder (see ``ensure_checkpoint_dir``)."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return "/".join([base, *parts]) if parts else base
