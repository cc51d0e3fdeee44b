"""Session set-up and the shared folders the jobs write to.

Jobs never pick a machine-local folder. Lineage cuts and job outputs go under the shared
folder the cluster names in ``spark.checkpoint.dir``; only tests and local runs set one
themselves, and only where it is unset.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", partitions: int = 8, checkpoint_dir: str | None = None,
                  app_name: str = "trackflow") -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE with skew splitting, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Checkpoint files the jobs write are removed once nothing refers to them.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.conf.get(CHECKPOINT_CONF, None):
        spark.conf.set(CHECKPOINT_CONF, checkpoint_dir)
    return spark


def use_utc(spark: SparkSession) -> SparkSession:
    """Post times, batch stamps and display dates are all UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: name a shared folder for job outputs and lineage cuts"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


@contextmanager
def shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query that runs inside as soon as it ends.

    Spark would keep these until the driver happens to collect its garbage, so a job of many
    steps would hold those of all steps on disk.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def stored(rows: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the shared folder, without the shuffle files behind them.

    They no longer depend on what they came from.
    """
    shared_dir(rows.sparkSession)
    with shuffles_deleted(rows.sparkSession):
        return rows.select("*").checkpoint()


#: The folders that run_dir() gave out in this process.
_run_dirs: set[str] = set()


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, under the shared folder."""
    path = f"{shared_dir(spark)}/trackflow/{name}/{uuid.uuid4().hex}"
    _run_dirs.add(path)
    return path


def remove_run_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that run_dir() gave out in this process, once no result is read from it."""
    if path not in _run_dirs:
        raise ValueError(f"not a folder of this run: {path}")
    _run_dirs.remove(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def scratch_dirs(spark: SparkSession) -> Iterator[None]:
    """Delete at the end all folders that run_dir() gave out inside; results must be written elsewhere by then."""
    before = set(_run_dirs)
    yield
    for path in _run_dirs - before:
        remove_run_dir(spark, path)
