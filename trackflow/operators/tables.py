"""The keyed fact table on plain Parquet: append, upsert by key, batch archive, batch CSV.

There is no MERGE on Parquet, so the table is kept as an archive of batch partitions and
resolved to one row per key when it is read. Writing a batch uses dynamic partition
overwrite, so a rerun replaces exactly its own batch. No job overwrites a path it reads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackflow.schemas import FACT, FACT_COLUMNS, TYPED_LINE
from trackflow.session import shuffles_deleted

BATCH_STAMP = "yyyyMMddHHmmss"

# Options that make a batch CSV read back as written: UTF-8, comma, header, quotes doubled,
# edge spaces kept.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "nullValue": "",
    "emptyValue": "",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS][.SSS]",
    "enforceSchema": "true",
    "mode": "PERMISSIVE",
}


def append_rows(*frames: DataFrame) -> DataFrame:
    """Union by column name; a column only some frames have is added at the end, null elsewhere."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def latest_per_key(rows: DataFrame, key: str = "id_tweet", order: tuple[str, ...] = ("batch", "line_no")) -> DataFrame:
    """One row per key: the greatest ``order`` wins.

    ``row_number() = 1`` is planned with a partial group limit before the shuffle, so a key
    holding a large share of the rows is cut down on the map side.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def upsert_by_key(lines: DataFrame, key: str = "id_tweet") -> DataFrame:
    """Typed batch lines merged so each key keeps its line from the greatest stamp, then line number.

    Stamps are 14-digit text, so text order is time order. Identical lines collapse, and the
    result does not depend on the order the batches are given in.
    """
    latest = latest_per_key(lines.filter(F.col(key).isNotNull()), key)
    return latest.select(*FACT_COLUMNS, "batch")


def fact_table(lines: DataFrame) -> DataFrame:
    """The keyed fact table: 22 typed columns, one row per post id."""
    return upsert_by_key(lines).select(*FACT_COLUMNS)


def merge_tables(newer: DataFrame, older: DataFrame, key: str = "id_tweet") -> DataFrame:
    """Two keyed tables as one; where both have a key, the row of ``newer`` stays."""
    return newer.unionByName(older.join(newer.select(key), key, "left_anti"))


def high_water_mark(fact: DataFrame) -> DataFrame:
    """The cursor for the next fetch: the greatest stored post id, null when the table is empty."""
    return fact.agg(F.max("id_tweet").cast("bigint").alias("since_id"))


def stamp_of(ts_col: Column | str) -> Column:
    """A batch stamp ``yyyyMMddHHmmss`` of a timestamp, in the session zone (UTC)."""
    return F.date_format(ts_col, BATCH_STAMP)


# ---------------------------------------------------------------- archive


def archive_batches(lines: DataFrame, root: str) -> None:
    """Write rows under one partition per batch stamp; rewriting a stamp replaces only that partition."""
    writer = lines.select("*").hint("rebalance", "batch").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    with shuffles_deleted(lines.sparkSession):
        writer.partitionBy("batch").parquet(root)


def read_archive(spark: SparkSession, root: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """The archive read back, ``batch`` as 14-digit text; a stamp range prunes partitions."""
    df = spark.read.schema(TYPED_LINE).option("basePath", root).parquet(root)
    if first is not None:
        df = df.filter(F.col("batch") >= F.lit(first))
    if last is not None:
        df = df.filter(F.col("batch") <= F.lit(last))
    return df.select("batch", "line_no", *FACT_COLUMNS)


# ---------------------------------------------------------------- batch CSV


def to_batch_columns(fact: DataFrame) -> DataFrame:
    """Fact rows in file order, column 2 named ``text`` as in the file header, mode last."""
    return fact.select(*FACT_COLUMNS).withColumnRenamed("text_tweet", "text")


def write_batch_csv(fact: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace the batch file at ``path``: UTF-8, comma, header, 22 columns, quotes doubled.

    The batch is a folder of part files, each with the header, written in parallel; read
    it back as one dataset. ``single_file=True`` writes one part file, which is only right
    for a bounded batch such as one fetched page (at most 100 posts): it goes through one
    task.
    """
    out = to_batch_columns(fact)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_batch_csv(spark: SparkSession, path: str) -> DataFrame:
    """A written batch file read back with the fact schema, header skipped, bound by position."""
    file_schema = T.StructType(
        [f if f.name != "text_tweet" else T.StructField("text", f.dataType, True) for f in FACT.fields]
    )
    df = spark.read.schema(file_schema).options(**CSV_READ_OPTIONS).csv(path)
    return df.withColumnRenamed("text", "text_tweet").select(*FACT_COLUMNS)

