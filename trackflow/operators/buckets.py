"""A stored keyed table of which a load rewrites only the parts that it touches.

Post ids grow with time, so a bucket holds the ids that share their high bits: with the
default, those of about 19 hours. New posts fall into the last buckets, and a load reads and
writes these alone. Rows keep their batch stamp and line number, so batches can come in any
order or twice.

    <path>/data/<version>/bucket=<n>/   the rows of a bucket as of a load
    <path>/log/                         which version of which bucket each load wrote

A load writes new folders and then logs them, so readers see all of it or nothing, and one that
breaks off leaves the table as it was. One load may run at a time. The list of buckets, which
grows with the time that the table spans and not with its posts, is read on the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackflow.operators.tables import latest_per_key
from trackflow.schemas import FACT_COLUMNS, TYPED_LINE
from trackflow.session import shared_dir

#: Low bits of a post id that its bucket leaves out; ids hold milliseconds above bit 22.
BUCKET_BITS = 48

LOG = T.StructType([T.StructField("bucket", T.LongType()), T.StructField("version", T.StringType())])


def _bucket(post_id: Column | str) -> Column:
    return F.shiftright(post_id, BUCKET_BITS).cast("bigint")


def create_table(spark: SparkSession, path: str) -> None:
    """An empty table in a folder that holds none yet."""
    spark.createDataFrame([], LOG).write.parquet(f"{path}/log")


def _versions(spark: SparkSession, path: str) -> dict[int, str]:
    """The version of every bucket that readers see."""
    log = spark.read.schema(LOG).parquet(f"{path}/log")
    return {r["bucket"]: r["version"] for r in log.groupBy("bucket").agg(F.max("version").alias("version")).collect()}


def _read(spark: SparkSession, path: str, versions: dict[int, str]) -> DataFrame:
    folders = [f"{path}/data/{version}/bucket={bucket}" for bucket, version in sorted(versions.items())]
    return spark.read.schema(TYPED_LINE).parquet(*folders) if folders else spark.createDataFrame([], TYPED_LINE)


def merge_batches(lines: DataFrame, path: str) -> list[int]:
    """Merge typed batch lines into the table at ``path``; returns the buckets written.

    Each post keeps its line from the greatest stamp, then line number, whether that was stored
    before or is new. Lines without a post id are left out.
    """
    spark = lines.sparkSession
    shared_dir(spark)
    columns = [f.name for f in TYPED_LINE.fields]
    new = latest_per_key(lines.select(*columns).filter("id_tweet is not null")).checkpoint()
    touched = sorted(r[0] for r in new.select(_bucket("id_tweet")).distinct().collect())
    if not touched:
        return []
    versions = _versions(spark, path)
    number = 1 + max((int(v.split("-")[0]) for v in versions.values()), default=0)
    version = f"{number:012d}-{uuid.uuid4().hex}"
    stored = _read(spark, path, {b: versions[b] for b in touched if b in versions})
    merged = latest_per_key(stored.unionByName(new)).withColumn("bucket", _bucket("id_tweet"))
    merged.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{path}/data/{version}")
    spark.createDataFrame([(b, version) for b in touched], LOG).coalesce(1).write.mode("append").parquet(f"{path}/log")
    return touched


def read_table(spark: SparkSession, path: str, since_id: int | None = None) -> DataFrame:
    """The table, one row per post with its ``batch``, without a shuffle; ``since_id`` reads only buckets with later posts."""
    versions = _versions(spark, path)
    if since_id is not None:
        versions = {b: v for b, v in versions.items() if b >= since_id >> BUCKET_BITS}
    rows = _read(spark, path, versions).select(*FACT_COLUMNS, "batch")
    return rows if since_id is None else rows.filter(F.col("id_tweet") > F.lit(since_id))


def newest_id(spark: SparkSession, path: str) -> int | None:
    """The greatest stored post id, from the last bucket alone; null for an empty table."""
    versions = _versions(spark, path)
    last = {b: versions[b] for b in [max(versions)]} if versions else {}
    return _read(spark, path, last).agg(F.max("id_tweet")).first()[0]


def replaced_folders(spark: SparkSession, path: str) -> list[str]:
    """Bucket folders that later loads replaced; they can be deleted once no reader that began earlier is left."""
    log = spark.read.schema(LOG).parquet(f"{path}/log")
    current = log.groupBy("bucket").agg(F.max("version").alias("version"))
    old = log.join(current, ["bucket", "version"], "left_anti").orderBy("version", "bucket").collect()
    return [f"{path}/data/{r['version']}/bucket={r['bucket']}" for r in old]
