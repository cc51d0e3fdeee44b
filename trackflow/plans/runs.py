"""Scheduled runs over single fetched pages, each building on the table that earlier runs left.

A lasting folder holds ``table``, the rows loaded before the first run, and ``archive``, one
partition for each page since, named by the page's fetch time. A run keeps the page's posts
newer than the cursor, enriches them, writes the batch file and its own archive partition,
and touches nothing else. The two parts are merged when the table is read.

:func:`catch_up` gives what all half-hourly runs in a row would, in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackflow.functions.text import post_id
from trackflow.operators.enrich import enrich_posts
from trackflow.operators.tables import (
    archive_batches,
    high_water_mark,
    latest_per_key,
    read_archive,
    stamp_of,
    upsert_by_key,
    write_batch_csv,
)
from trackflow.plans.history import history_lines
from trackflow.schemas import FACT, FACT_COLUMNS, TYPED_LINE
from trackflow.session import run_dir, shared_dir, stored, use_utc
from trackflow.sources import landed
from trackflow.sources.history import quarantine_lines, read_batch_lines
from trackflow.sources.posts import filter_since


def start_table(spark: SparkSession, history: DataFrame, folder: str) -> None:
    """Load archived batch lines into ``folder`` as the table that the runs add to; bad lines are set aside."""
    quarantine_lines(history).write.mode("overwrite").parquet(f"{folder}/quarantine")
    upsert_by_key(read_batch_lines(history)).write.mode("overwrite").parquet(f"{folder}/table")
    archive_batches(spark.createDataFrame([], TYPED_LINE), f"{folder}/archive")


def _loaded(spark: SparkSession, folder: str) -> DataFrame:
    """The rows from before the first run, each with the stamp of its batch."""
    return spark.read.schema(TYPED_LINE).parquet(f"{folder}/table").select(*FACT_COLUMNS, "batch")


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed fact table after all runs so far, and the stamp each row came with."""
    lines = _loaded(spark, folder).withColumn("run", F.lit(False)).unionByName(
        read_archive(spark, f"{folder}/archive").select(*FACT_COLUMNS, "batch", F.lit(True).alias("run"))
    )
    return latest_per_key(lines, order=("run", "batch")).select(*FACT_COLUMNS, "batch")


def _cursor(spark: SparkSession, folder: str, stamp: str) -> int | None:
    """The greatest post id in the table before the run of this stamp."""
    earlier = read_archive(spark, f"{folder}/archive").filter(F.col("batch") < F.lit(stamp))
    return high_water_mark(_loaded(spark, folder).select("id_tweet").union(earlier.select("id_tweet"))).first()["since_id"]


def _first_ok_page(pages: DataFrame) -> int | None:
    return pages.filter(F.col("status") == 200).agg(F.min("page_id").alias("p")).first()["p"]


def run_page(spark: SparkSession, root: str, folder: str, page_id: int | None = None) -> DataFrame:
    """Process one page (default the first good one); returns the batch's fact rows, possibly none.

    The cursor is the greatest post id that was in the table before the page was fetched, so a
    rerun finds the same posts again and replaces its own partition. A failed page or one
    without a match leaves the table and the archive as they are.
    """
    use_utc(spark)
    shared_dir(spark)
    pages = landed.read_post_pages(spark, root)
    if page_id is None:
        page_id = _first_ok_page(pages)
    page = pages.filter(F.col("page_id") == F.lit(page_id)).select("status", stamp_of("fetched_at").alias("stamp")).first()
    if page is None or page["status"] != 200:
        return spark.createDataFrame([], FACT)

    stamp = page["stamp"]
    posts = landed.read_posts(spark, root).filter(F.col("page_id") == F.lit(page_id))
    rows = enrich_posts(
        filter_since(posts, _cursor(spark, folder, stamp)), landed.read_tracks(spark, root), landed.read_feature_responses(spark, root)
    ).checkpoint()
    if rows.isEmpty():
        return rows
    write_batch_csv(rows, f"{folder}/batches/{stamp}.csv", single_file=True)

    # A page holds at most 100 posts, so numbering its lines in one window is bounded.
    line_no = F.row_number().over(Window.orderBy(F.col("id_tweet").desc())).cast("int")
    archive_batches(rows.select(F.lit(stamp).alias("batch"), line_no.alias("line_no"), *FACT_COLUMNS), f"{folder}/archive")
    return rows


def scheduled_page_run_job(spark: SparkSession, root: str, page_id: int | None = None, folder: str | None = None) -> DataFrame:
    """One scheduled run over a page. Without the folder of earlier runs, the history is loaded into a new one."""
    if folder is None:
        folder = run_dir(spark, "scheduled_page_run")
        start_table(spark, history_lines(spark, root), folder)
    return run_page(spark, root, folder, page_id)


def catch_up(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """All half-hourly runs over the pages under ``root``, in time order; returns the table after the last.

    A run loads the posts of its good pages with an id above all that the table held before
    it. Which track a post matches does not depend on the table, so all posts are matched
    once. A matched post either enters the table or lies below an id in it, so the cursor of a
    run is the greatest matched id of all runs before it, found from one row per run. Each run
    gets its own archive partition, which a repetition replaces.
    """
    use_utc(spark)
    shared_dir(spark)
    stamp = stamp_of(F.window("fetched_at", "30 minutes")["start"])
    pages = landed.read_post_pages(spark, root).filter("status = 200").select("page_id", stamp.alias("batch"))
    posts = landed.read_posts(spark, root).join(pages, "page_id")
    rows = stored(enrich_posts(posts, landed.read_tracks(spark, root), landed.read_feature_responses(spark, root)))
    delivered = posts.select(post_id("id").alias("id_tweet"), "batch").distinct().join(rows.select("id_tweet"), "id_tweet")

    start = high_water_mark(_loaded(spark, folder)).first()["since_id"]
    before = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    cursors = delivered.groupBy("batch").agg(F.max("id_tweet").alias("newest")).select(
        "batch", F.greatest(F.lit(start).cast("bigint"), F.max("newest").over(before)).alias("cursor")
    )
    new = delivered.join(cursors, "batch").filter(F.col("cursor").isNull() | (F.col("id_tweet") > F.col("cursor")))
    loaded = rows.join(new.groupBy("id_tweet").agg(F.min("batch").alias("batch")), "id_tweet")
    line_no = F.row_number().over(Window.partitionBy("batch").orderBy(F.col("id_tweet").desc())).cast("int")
    archive_batches(loaded.select("batch", line_no.alias("line_no"), *FACT_COLUMNS), f"{folder}/archive")
    return read_table(spark, folder)


def consecutive_scheduled_runs_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The table after all half-hourly runs. Without a started table, the history is loaded into a new one."""
    if folder is None:
        folder = run_dir(spark, "consecutive_scheduled_runs")
        start_table(spark, history_lines(spark, root), folder)
    return catch_up(spark, root, folder)
