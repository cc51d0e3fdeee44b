"""Aggregations over posts, matches, the catalog and the fact table.

All are group-bys with map-side partial aggregation, so a hot key (one radio account, one
hit track) is reduced before the shuffle rather than landing whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackflow.functions.artists import unpack_pairs
from trackflow.functions.text import parse_created_at
from trackflow.sources.responses import FEATURES_BODY, with_parsed

AVERAGED = ["popularity", "danceability", "energy", "valence", "loudness", "tempo"]


def _ranked_top(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first n rows under ``order`` with ``rank`` 1..n; a top-k, the window sees n rows only."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _scalar(df: DataFrame, column: str):
    """One aggregated value; the aggregation runs distributed and one row reaches the driver."""
    return df.select(column).first()[0]


def distinct_artists(ids: str = "artists_id", names: str = "artists_name") -> Column:
    """A row's stored artists as (id, name) pairs, each id once, at its first position."""
    pairs = unpack_pairs(ids, names)
    id_list = F.transform(pairs, lambda p: p["id"])
    return F.filter(pairs, lambda p, i: F.array_position(id_list, p["id"]) == i + 1)


def artist_feature_averages(fact: DataFrame) -> DataFrame:
    """Per artist id: rows counted, its latest paired name and average track metrics."""
    rows = fact.select("id_tweet", *AVERAGED, F.explode(distinct_artists()).alias("a"))
    return rows.groupBy(F.col("a.id").alias("artist_id")).agg(
        F.max_by(F.col("a.name"), F.col("id_tweet")).alias("artist_name"),
        F.count(F.lit(1)).alias("posts"),
        *[F.avg(F.col(c).cast("double")).alias(f"avg_{c}") for c in AVERAGED],
    )


def metric_range_shares(spark: SparkSession, fact: DataFrame, metric: str = "danceability",
                        lo: float = 0.0, hi: float = 1.0, buckets: int = 5) -> DataFrame:
    """Share of distinct tracks per equal-width range of a metric; empty ranges show 0."""
    if hi <= lo or buckets < 1:
        raise ValueError("need lo < hi and at least one bucket")
    latest = fact.groupBy("id_track").agg(
        F.max_by(F.col(metric).cast("double"), F.col("id_tweet")).alias("v")
    ).filter(F.col("v").isNotNull() & F.col("id_track").isNotNull())
    raw = F.floor((F.col("v") - F.lit(lo)) * F.lit(buckets) / F.lit(hi - lo)) + 1
    counted = latest.select(F.least(F.greatest(raw, F.lit(1)), F.lit(buckets)).cast("int").alias("bucket")).groupBy(
        "bucket"
    ).agg(F.count(F.lit(1)).alias("tracks"))
    span = F.lit(float(hi - lo))
    edges = spark.range(1, buckets + 1).select(
        F.col("id").cast("int").alias("bucket"),
        (F.lit(float(lo)) + span * (F.col("id") - 1) / F.lit(buckets)).alias("lo_edge"),
        (F.lit(float(lo)) + span * F.col("id") / F.lit(buckets)).alias("hi_edge"),
    )
    joined = edges.join(counted, "bucket", "left").fillna(0, subset=["tracks"])
    total = F.sum("tracks").over(Window.partitionBy(F.lit(0)))
    return joined.select(
        "bucket", "lo_edge", "hi_edge", F.col("tracks").cast("bigint").alias("tracks"),
        F.try_divide(F.col("tracks").cast("double"), total.cast("double")).alias("share"),
    ).orderBy("bucket")


def top_artists_by_mentions(matched: DataFrame, tracks: DataFrame, n: int = 20) -> DataFrame:
    """The n artists credited on the most matched posts, each post counted once per artist."""
    credits = tracks.select("id_track", F.posexplode("artists").alias("pos", "a")).select(
        "id_track", F.col("a.id").alias("artist_id"), F.col("a.name").alias("artist_name")
    ).filter(F.col("artist_id").isNotNull())
    per_post = matched.select("id_tweet", "id_track").join(credits.select("id_track", "artist_id"), "id_track").select(
        "artist_id", "id_tweet"
    ).distinct()
    counts = per_post.groupBy("artist_id").agg(F.count(F.lit(1)).alias("posts"))
    names = credits.groupBy("artist_id").agg(F.min_by("artist_name", "id_track").alias("artist_name"))
    top = _ranked_top(counts, [F.col("posts").desc(), F.col("artist_id").asc()], n)
    return top.join(names, "artist_id", "left").select("rank", "artist_id", "artist_name", "posts").orderBy("rank")


def top_posting_accounts(posts: DataFrame, n: int = 20) -> DataFrame:
    """The n accounts with the most distinct posts, and their share of all of them."""
    counts = posts.groupBy("author_id").agg(F.count(F.lit(1)).alias("posts"))
    total = _scalar(posts.agg(F.count(F.lit(1)).alias("n")), "n") or 0
    top = _ranked_top(counts, [F.col("posts").desc(), F.col("author_id").asc()], n)
    share = F.try_divide(F.col("posts").cast("double"), F.lit(float(total)))
    return top.select("rank", "author_id", "posts", share.alias("share")).orderBy("rank")


def feature_coverage_by_batch(lines: DataFrame) -> DataFrame:
    """Per batch: good lines, distinct posts, and distinct posts with a line lacking features."""
    return lines.groupBy("batch").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("id_tweet").alias("distinct_posts"),
        F.count_distinct(F.when(F.col("danceability").isNull(), F.col("id_tweet"))).alias("no_feature_posts"),
    ).withColumn("share", F.try_divide(F.col("no_feature_posts").cast("double"), F.col("distinct_posts").cast("double")))


def history_duplicate_audit(history: DataFrame, lines: DataFrame, bad: DataFrame, fact_columns: list[str]) -> DataFrame:
    """Per batch stamp: good lines, distinct lines, posts an earlier batch loaded, bad lines."""
    stamps = history.select("batch").distinct()
    good = lines.groupBy("batch").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.struct(*fact_columns)).alias("distinct_lines"),
    )
    ids = lines.select("batch", "id_tweet").distinct()
    first_seen = ids.groupBy("id_tweet").agg(F.min("batch").alias("first_batch"))
    reloaded = (
        ids.join(first_seen, "id_tweet")
        .filter(F.col("first_batch") < F.col("batch"))
        .groupBy("batch")
        .agg(F.count(F.lit(1)).alias("reloaded_ids"))
    )
    bad_counts = bad.groupBy("batch").agg(F.count(F.lit(1)).alias("bad_lines"))
    out = stamps.join(good, "batch", "left").join(reloaded, "batch", "left").join(bad_counts, "batch", "left")
    return out.fillna(0, subset=["lines", "distinct_lines", "reloaded_ids", "bad_lines"]).select(
        "batch",
        F.col("lines").cast("bigint"),
        F.col("distinct_lines").cast("bigint"),
        F.col("reloaded_ids").cast("bigint"),
        F.col("bad_lines").cast("bigint"),
    )


def track_twin_groups(tracks: DataFrame) -> DataFrame:
    """Tracks sharing an exact title and the same artist ids in order, two or more per group.

    Counts, the group key and the top track are partial aggregates; only the id list itself
    is gathered, because it is the output.
    """
    keyed = tracks.select(
        "id_track", "name", "popularity", F.transform(F.coalesce("artists", F.array()), lambda a: a["id"]).alias("artist_ids")
    )
    groups = keyed.groupBy("name", "artist_ids").agg(
        F.count(F.lit(1)).alias("n_tracks"),
        F.min("id_track").alias("group_key"),
        F.sort_array(F.collect_list("id_track")).alias("ids"),
        F.min(F.struct(F.coalesce(-F.col("popularity"), F.lit(1)).alias("neg_pop"), F.col("id_track"))).getField(
            "id_track"
        ).alias("top_id"),
    )
    return groups.filter("n_tracks >= 2").select("group_key", "name", "n_tracks", "ids", "top_id")


def hashtag_counts(posts: DataFrame, exclude: str = "nowplaying") -> DataFrame:
    """Distinct posts per case-folded hashtag used alongside the main tag."""
    tags = posts.select("id", F.explode(F.coalesce("entities.hashtags", F.array())).alias("h")).select(
        "id", F.lower(F.col("h.tag")).alias("tag")
    )
    tags = tags.filter(F.col("tag").isNotNull() & (F.col("tag") != F.lit(exclude))).distinct()
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("posts"))


def post_day(created_text: str = "created_at") -> Column:
    """The UTC day of a post's creation text; null when it does not parse."""
    return F.to_date(parse_created_at(created_text))


def match_rate_daily(posts: DataFrame, matched: DataFrame) -> DataFrame:
    """Per UTC day of posting: NowPlaying posts, how many matched, and the rate."""
    days = posts.select("id", post_day().alias("day"))
    hits = matched.select(F.col("id_tweet").alias("id"), F.lit(1).alias("hit"))
    joined = days.join(hits, "id", "left")
    return joined.groupBy("day").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count("hit").alias("matched"),
    ).withColumn("rate", F.try_divide(F.col("matched").cast("double"), F.col("posts").cast("double")))


def track_mention_counts(posts: DataFrame, matched: DataFrame, tracks: DataFrame) -> DataFrame:
    """Matched posts per UTC day and track, with the track's name."""
    days = posts.select(F.col("id").alias("id_tweet"), post_day().alias("day"))
    per = matched.select("id_tweet", "id_track").join(days, "id_tweet").groupBy("day", "id_track").agg(
        F.count(F.lit(1)).alias("posts")
    )
    return per.join(tracks.select("id_track", "name"), "id_track", "left").select("day", "id_track", "name", "posts")


def fetch_status_summary(pages: DataFrame, posts: DataFrame) -> DataFrame:
    """Daily audit of page fetches and what they delivered, late posts included."""
    page_days = pages.select("page_id", "fetched_at", F.to_date("fetched_at").alias("day"), "status", "next_token")
    fetches = page_days.groupBy("day").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.coalesce(F.col("status") != 200, F.lit(True))).alias("failed"),
        F.count_if(F.col("next_token").isNotNull()).alias("truncated"),
    )
    delivered = posts.select(
        "page_id", F.col("id").try_cast("bigint").alias("id"), parse_created_at("created_at").alias("created_ts")
    ).join(page_days.select("page_id", "day", "fetched_at"), "page_id")
    late = F.col("created_ts") < F.col("fetched_at") - F.expr("INTERVAL 1 HOUR")
    post_counts = delivered.groupBy("day").agg(
        F.count(F.lit(1)).alias("post_rows"),
        F.count_distinct("id").alias("distinct_posts"),
        F.count_distinct(F.when(late, F.col("id"))).alias("late_posts"),
    )
    out = fetches.join(post_counts, "day", "left").fillna(0, subset=["post_rows", "distinct_posts", "late_posts"])
    return out.select(
        "day",
        *[F.col(c).cast("bigint").alias(c) for c in ["fetches", "failed", "truncated", "post_rows", "distinct_posts", "late_posts"]],
    )


def missing_feature_tracks(matched: DataFrame, dimension: DataFrame, features: DataFrame) -> DataFrame:
    """Matched tracks without features, whether they were ever requested and only failed."""
    per_track = matched.groupBy("id_track").agg(F.count_distinct("id_tweet").alias("posts"))
    missing = per_track.join(dimension.select(F.col("id").alias("id_track")), "id_track", "left_anti")
    requests = with_parsed(features, FEATURES_BODY).select(F.explode(F.split("ids", ",")).alias("id_track"), "ok")
    asked = requests.groupBy("id_track").agg(F.max(F.col("ok").cast("int")).alias("any_ok"))
    joined = missing.join(asked, "id_track", "left")
    return joined.select(
        "id_track",
        "posts",
        F.col("any_ok").isNotNull().alias("requested"),
        (F.col("any_ok").isNotNull() & (F.col("any_ok") == 0)).alias("failed_only"),
    )


def artist_weekly_mentions(posts: DataFrame, matched: DataFrame, tracks: DataFrame) -> DataFrame:
    """Matched posts per credited artist and UTC week (Monday start), with the week before.

    A post counts once per distinct artist id of its matched track; posts without a
    parseable time are left out. ``previous_posts`` is the same artist's count for the
    seven days before (0 when none), found by joining the counts to themselves shifted by
    a week, so no artist's history is gathered into one window.
    """
    weeks = posts.select(
        F.col("id").alias("id_tweet"), F.to_date(F.date_trunc("week", parse_created_at("created_at"))).alias("week")
    ).filter(F.col("week").isNotNull())
    credits = tracks.select("id_track", F.explode(F.coalesce("artists", F.array())).alias("a")).select(
        "id_track", F.col("a.id").alias("artist_id")
    ).filter(F.col("artist_id").isNotNull()).distinct()
    per_post = matched.select("id_tweet", "id_track").join(credits, "id_track").join(weeks, "id_tweet").select(
        "artist_id", "week", "id_tweet"
    ).distinct()
    counts = per_post.groupBy("artist_id", "week").agg(F.count(F.lit(1)).alias("posts"))
    before = counts.select(
        "artist_id", F.date_add("week", 7).alias("week"), F.col("posts").alias("previous_posts")
    )
    joined = counts.join(before, ["artist_id", "week"], "left").fillna(0, subset=["previous_posts"])
    return joined.select(
        "artist_id",
        "week",
        F.col("posts").cast("bigint").alias("posts"),
        F.col("previous_posts").cast("bigint").alias("previous_posts"),
        (F.col("posts") - F.col("previous_posts")).cast("bigint").alias("change"),
    )


def popularity_periods(observed: DataFrame) -> DataFrame:
    """``id_track, valid_from, valid_to, popularity`` from ``id_track, at, popularity``.

    Each unbroken run of equal values is a period; the last one of a track is open. Of several
    values at one instant the greatest counts, and rows with a null are left out. Runs are
    shortened day by day first, so a track that is seen all the time leaves few rows to order.
    """
    values = observed.dropna().groupBy("id_track", "at").agg(F.max("popularity").alias("popularity"))
    for keys in (["id_track", F.to_date("at")], ["id_track"]):
        before = F.lag("popularity").over(Window.partitionBy(*keys).orderBy("at"))
        values = values.withColumn("before", before).filter(~F.col("popularity").eqNullSafe(F.col("before"))).drop("before")
    following = F.lead("at").over(Window.partitionBy("id_track").orderBy("at"))
    return values.select("id_track", F.col("at").alias("valid_from"), following.alias("valid_to"), "popularity")
