"""Session helpers: the settings every chatlens job relies on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC for every date function, adaptive execution
# for skewed joins and small shuffles, dynamic partition overwrite so that
# rewriting one month never removes the others.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs need to a session someone else built."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "chatlens") -> SparkSession:
    """A local session for tests and single-machine runs (UI off, UTC)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts, staging and job output, from ``spark.checkpoint.dir``.

    On a cluster a missing setting is an error, because no folder of one machine
    would do.  A local session without the setting gets a fresh folder below the
    system's temporary one.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="chatlens-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint root for one job run."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def stored(df, name: str):
    """Write ``df`` to a new folder below the checkpoint root and read it back, so that it is computed once."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread_for_cpu(df, min_tasks: int | None = None):
    """Spread rows over at least ``min_tasks`` tasks before CPU-heavy per-row work.

    Large inputs already arrive in many splits and pass through unchanged.
    A small or single-split input (one Parquet row group is one task) would
    run regex-heavy or Python-backed expressions on one core; it is
    round-robin repartitioned instead, which Spark keeps deterministic on
    retry.
    """
    if df.isStreaming:
        return df
    target = min_tasks or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def observed_count(observation, name: str, fallback) -> int:
    """A count collected by ``observation``, or ``fallback.count()`` if it was never filled.

    Adaptive execution may replace an empty branch, together with the node
    that collects its metrics, by an empty relation; the fallback counts the
    same rows explicitly.
    """
    try:
        value = observation.get.get(name)
    except Exception:
        value = None
    return int(value) if value is not None else fallback.count()
