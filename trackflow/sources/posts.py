"""Landed posts: the hashtag filter, the cursor filter, the per-run cap and de-duplication.

A post may land on several pages and as exact copies; rows with one id are the same post.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackflow.functions.text import clean_text, post_id
from trackflow.schemas import NOWPLAYING_TAG


def filter_hashtag(posts: DataFrame, tag: str = NOWPLAYING_TAG) -> DataFrame:
    """Rows whose hashtag list holds ``tag``, ignoring case. The text itself is not searched."""
    wanted = tag.lower()
    return posts.filter(
        F.coalesce(F.exists("entities.hashtags", lambda h: F.lower(h["tag"]) == F.lit(wanted)), F.lit(False))
    )


def one_per_post(posts: DataFrame, *columns: str) -> DataFrame:
    """One row per post id, typed as a 64-bit integer, with the chosen columns of its first page.

    All rows of one id carry the same post, so taking the smallest page is only for a
    deterministic pick. ``row_number() = 1`` is planned with a partial group limit before
    the shuffle, so the copies of a hot id are cut to one per task on the map side.
    """
    cols = [c for c in columns if c not in ("id", "page_id")]
    keyed = posts.select(post_id("id").alias("id"), "page_id", *cols)
    if not cols:
        return keyed.groupBy("id").agg(F.min("page_id").alias("page_id"))
    first = Window.partitionBy("id").orderBy(F.col("page_id").asc())
    return keyed.withColumn("_rn", F.row_number().over(first)).filter("_rn = 1").drop("_rn")


def nowplaying_posts(posts: DataFrame, tag: str = NOWPLAYING_TAG) -> DataFrame:
    """Distinct posts carrying the tag: id, the id as landed, text, creation text, author, entities."""
    tagged = filter_hashtag(posts, tag).withColumn("id_text", F.col("id"))
    return one_per_post(tagged, "id_text", "text", "created_at", "author_id", "entities")


def with_cleaned(posts: DataFrame) -> DataFrame:
    """Adds the search phrase of each post."""
    return posts.withColumn("cleaned", clean_text("text", "entities"))


def filter_since(posts: DataFrame, since_id: int | str | None) -> DataFrame:
    """Posts with an id strictly greater than the cursor, compared as 64-bit integers."""
    if since_id is None:
        return posts
    cursor = int(since_id)
    idc = F.col("id")
    typed = idc if dict(posts.dtypes)["id"] == "bigint" else post_id("id")
    return posts.filter(typed > F.lit(cursor).cast("bigint"))


def newest_posts(posts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` greatest post ids; Spark plans this as a top-k, not a global sort."""
    return posts.orderBy(F.col("id").desc()).limit(n)
