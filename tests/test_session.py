"""Rows that are stored between the steps of a job."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from trackflow.operators.tables import archive_batches
from trackflow.session import SHUFFLE_CLEANUP_CONF, stored


def _shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {n for n in names if n.startswith("shuffle_")}


def _left_since(spark, before: set[str]) -> set[str]:
    """Shuffle files that are still there after a while."""
    end = time.time() + 10
    while _shuffle_files(spark) - before and time.time() < end:
        time.sleep(0.1)
    return _shuffle_files(spark) - before


def test_archived_batches_leave_no_shuffle_files(spark, scratch):
    before = _shuffle_files(spark)
    rows = spark.range(1000).groupBy((F.col("id") % 10).cast("string").alias("batch")).count()
    archive_batches(rows, f"{scratch}/archive")
    assert _left_since(spark, before) == set()
    assert spark.read.parquet(f"{scratch}/archive").count() == 10


def test_stored_rows_leave_no_shuffle_files(spark):
    before, setting = _shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP_CONF)
    rows = spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count()
    kept = stored(rows)
    assert _left_since(spark, before) == set()
    assert sorted(map(tuple, kept.collect())) == [(k, 100) for k in range(10)]
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == setting
