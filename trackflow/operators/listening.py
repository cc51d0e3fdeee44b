"""What accounts listen to: sessions of posts in a row, and weekly charts of songs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackflow.functions.text import parse_created_at


def listening_sessions(posts: DataFrame, matched: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Each account's posts in order of time, cut where more than ``pause_minutes`` pass between two.

    ``posts`` are distinct (``id, author_id, created_at``) and those without a readable time
    are left out; ``tracks`` lists the matched tracks in the order of the posts.

    Posts are first reduced to one row per account and time slot of the length of a pause. Two
    posts in one slot are always in one session, so only slots are compared with each other, and
    an account with very many posts has no more of these than its time span allows.
    """
    pause = pause_minutes * 60_000_000
    at = F.unix_micros("at")
    timed = posts.select("id", "author_id", parse_created_at("created_at").alias("at")).filter("at IS NOT NULL")
    found = timed.join(matched.select(F.col("id_tweet").alias("id"), "id_track"), "id", "left")
    played = F.when(F.col("id_track").isNotNull(), F.struct("at", "id", "id_track"))
    slots = found.groupBy("author_id", F.floor(at / F.lit(pause)).alias("slot")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("posts"),
        F.collect_list(played).alias("played"),
    )
    by_time = Window.partitionBy("author_id").orderBy("slot")
    waited = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_time))
    starts = slots.withColumn("starts", F.coalesce(waited > pause, F.lit(True)).cast("int"))
    numbered = starts.withColumn("session", F.sum("starts").over(by_time))
    sessions = numbered.groupBy("author_id", "session").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("posts").alias("posts"),
        F.array_sort(F.flatten(F.collect_list("played"))).alias("played"),
    )
    return sessions.select("author_id", "started_at", "ended_at", "posts", F.col("played.id_track").alias("tracks"))


def song_of_track(tracks: DataFrame) -> DataFrame:
    """``id_track, song, name``: tracks of one name and the same artists in order are one song, named by its smallest id."""
    keyed = tracks.select("id_track", "name", F.transform("artists", lambda a: a["id"]).alias("ids"))
    songs = keyed.groupBy(F.col("name").alias("title"), F.col("ids").alias("by")).agg(F.min("id_track").alias("song"))
    same = F.col("name").eqNullSafe(F.col("title")) & F.col("ids").eqNullSafe(F.col("by"))
    return keyed.join(songs, same).select("id_track", "song", "name")


def weekly_song_chart(posts: DataFrame, matched: DataFrame, tracks: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most posted songs of each UTC week (from Monday), with how they did before.

    ``last_week`` is the position of the calendar week before, ``peak`` the best one so far, and
    ``weeks`` counts the charts so far that the song was on.
    """
    week = F.to_date(F.date_trunc("week", parse_created_at("created_at")))
    dated = posts.select(F.col("id").alias("id_tweet"), week.alias("week")).filter("week IS NOT NULL")
    per_track = matched.join(dated, "id_tweet").groupBy("week", "id_track").agg(F.count(F.lit(1)).alias("posts"))
    per_song = per_track.join(song_of_track(tracks), "id_track").groupBy("week", "song", "name").agg(F.sum("posts").alias("posts"))
    ranked = Window.partitionBy("week").orderBy(F.col("posts").desc(), F.col("song"))
    chart = per_song.withColumn("position", F.row_number().over(ranked)).filter(F.col("position") <= k)
    career = Window.partitionBy("song").orderBy("week")
    before = F.when(F.date_add(F.lag("week").over(career), 7) == F.col("week"), F.lag("position").over(career))
    return chart.select(
        "week", "position", "song", "name", "posts", before.alias("last_week"),
        F.min("position").over(career).alias("peak"), F.row_number().over(career).alias("weeks"),
    )
