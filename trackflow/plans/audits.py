"""Monitoring, audit and catalog jobs, each a function of (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.operators import analytics, sketches
from trackflow.operators.enrich import MATCHED_COLUMNS, PHRASE_COLUMNS, cleaned_nowplaying, feature_dimension
from trackflow.operators.graph import artist_components
from trackflow.operators.listening import listening_sessions, weekly_song_chart
from trackflow.operators.matching import candidate_counts, match_tracks, phrase_key
from trackflow.operators.rerank import tfidf_match
from trackflow.operators.similar import similar_tracks
from trackflow.operators.stopwords import remove_stop_words
from trackflow.operators.tables import BATCH_STAMP
from trackflow.operators.views import display_rows
from trackflow.plans.ingest import BEST_TRACK_PER_POST_SQL, NOWPLAYING_ROWS_SQL
from trackflow.plans.history import fact_from_history, history_lines, typed_lines
from trackflow.schemas import CHART_METRICS, FACT_COLUMNS
from trackflow.session import shared_dir, use_utc
from trackflow.sources import landed
from trackflow.sources.history import quarantine_lines
from trackflow.sources.posts import nowplaying_posts
from trackflow.sources.responses import search_items


def _matched(spark: SparkSession, root: str, columns: list[str] = PHRASE_COLUMNS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Distinct NowPlaying posts with their phrase, the catalog, and the matches."""
    posts = cleaned_nowplaying(landed.read_posts(use_utc(spark), root), columns=columns)
    tracks = landed.read_tracks(spark, root)
    return posts, tracks, match_tracks(posts, tracks)


# ---------------------------------------------------------------- posts and matches


def top_posting_accounts_job(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The accounts posting the most NowPlaying posts and their share."""
    return analytics.top_posting_accounts(nowplaying_posts(landed.read_posts(use_utc(spark), root)), n)


def hashtag_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Hashtags used alongside NowPlaying, counted over distinct posts."""
    return analytics.hashtag_counts(nowplaying_posts(landed.read_posts(use_utc(spark), root)))


def match_rate_daily_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of NowPlaying posts placed on a catalog track."""
    posts, _, matched = _matched(spark, root)
    return analytics.match_rate_daily(posts, matched)


def track_mention_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Matched posts per day and track."""
    posts, tracks, matched = _matched(spark, root)
    return analytics.track_mention_counts(posts, matched, tracks)


def artist_weekly_mentions_job(spark: SparkSession, root: str) -> DataFrame:
    """Matched posts per artist and week, with the change from the week before."""
    posts, tracks, matched = _matched(spark, root)
    return analytics.artist_weekly_mentions(posts, matched, tracks)


def weekly_song_chart_job(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The most posted songs of each week, all versions of a song taken together."""
    posts, tracks, matched = _matched(spark, root)
    return weekly_song_chart(posts, matched, tracks, k)


def listening_sessions_job(spark: SparkSession, root: str, pause_minutes: int = 30) -> DataFrame:
    """What each account played in a row."""
    posts, _, matched = _matched(spark, root)
    return listening_sessions(posts, matched, pause_minutes)


def top_artists_by_mentions_job(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The artists named on the most matched posts."""
    _, tracks, matched = _matched(spark, root, MATCHED_COLUMNS)
    return analytics.top_artists_by_mentions(matched, tracks, n)


def approx_top_tracks_job(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Most mentioned tracks from a one-pass frequent-items sketch."""
    _, _, matched = _matched(spark, root, MATCHED_COLUMNS)
    return sketches.approx_top_items(matched, "id_track", k).withColumnRenamed("est", "est_posts")


def approx_distinct_posters_daily_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct posting accounts per UTC day."""
    posts = nowplaying_posts(landed.read_posts(use_utc(spark), root)).withColumn("day", analytics.post_day())
    return sketches.approx_distinct_per_day(posts, "day", "author_id").withColumnRenamed("est", "est_accounts")


def missing_feature_tracks_job(spark: SparkSession, root: str) -> DataFrame:
    """Matched tracks lacking features, to request again."""
    _, _, matched = _matched(spark, root, MATCHED_COLUMNS)
    features = landed.read_feature_responses(spark, root)
    return analytics.missing_feature_tracks(matched, feature_dimension(features), features)


def fetch_status_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily audit of page fetches."""
    return analytics.fetch_status_summary(
        landed.read_post_pages(use_utc(spark), root), landed.read_posts(spark, root)
    )


def tfidf_rerank_match_job(spark: SparkSession, root: str) -> DataFrame:
    """Best track per NowPlaying post with candidates re-ranked by TF-IDF weights."""
    cleaned = cleaned_nowplaying(landed.read_posts(use_utc(spark), root), columns=MATCHED_COLUMNS)
    return tfidf_match(cleaned, landed.read_tracks(spark, root))


def remove_stop_words_job(spark: SparkSession, root: str) -> DataFrame:
    """NowPlaying phrases with English stop words removed, ready for matching."""
    cleaned = cleaned_nowplaying(landed.read_posts(use_utc(spark), root), columns=MATCHED_COLUMNS)
    return remove_stop_words(cleaned.select("id", "cleaned"), "cleaned")


def phrase_candidate_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct NowPlaying phrase: words, posts sharing it, and qualifying catalog titles
    and tracks. Long phrases that qualify many titles are what makes matching expensive."""
    cleaned = cleaned_nowplaying(landed.read_posts(use_utc(spark), root), columns=MATCHED_COLUMNS)
    keyed = cleaned.select(phrase_key("cleaned").alias("pkey")).filter(F.col("pkey") != "")
    posts = keyed.groupBy("pkey").agg(F.count(F.lit(1)).alias("posts"))
    counts = candidate_counts(keyed, landed.read_tracks(spark, root))
    return counts.join(posts, "pkey").select(
        F.col("pkey").alias("phrase"), "words", "posts", "candidate_titles", "candidate_tracks"
    )


# ---------------------------------------------------------------- the fact table


def artist_feature_averages_job(spark: SparkSession, root: str) -> DataFrame:
    """Per artist: loaded posts and average popularity and features."""
    return analytics.artist_feature_averages(fact_from_history(spark, root))


def metric_range_shares_job(spark: SparkSession, root: str, metric: str = "danceability",
                            lo: float = 0.0, hi: float = 1.0, buckets: int = 5) -> DataFrame:
    """Share of distinct tracks per range of a metric."""
    return analytics.metric_range_shares(spark, fact_from_history(spark, root), metric, lo, hi, buckets)


def approx_metric_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of each display metric."""
    return sketches.approx_quantiles(display_rows(fact_from_history(spark, root)), CHART_METRICS)


def sample_matches_for_review_job(spark: SparkSession, root: str, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """A uniform random sample of fact rows for checking matches by hand."""
    return sketches.bernoulli_sample(fact_from_history(spark, root), fraction, seed)


def feature_coverage_by_batch_job(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, how many distinct posts lack features."""
    return analytics.feature_coverage_by_batch(typed_lines(spark, root))


def history_duplicate_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: repeated lines, posts loaded before and bad lines."""
    history = history_lines(spark, root)
    return analytics.history_duplicate_audit(history, typed_lines(spark, root), quarantine_lines(history), FACT_COLUMNS)


# ---------------------------------------------------------------- the catalog


def track_twin_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Catalog tracks sharing title and artists under different ids."""
    return analytics.track_twin_groups(landed.read_tracks(spark, root))


def artist_collaboration_components_job(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of artist co-credit."""
    shared_dir(spark)
    return artist_components(landed.read_tracks(spark, root))


def track_popularity_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Each track's popularity over time, as recorded searches and archived batch lines show it."""
    searched = search_items(landed.read_search_responses(use_utc(spark), root)).select(
        "id_track", F.col("requested_at").alias("at"), "popularity"
    )
    stamp = F.try_to_timestamp("batch", F.lit(BATCH_STAMP))
    return analytics.popularity_periods(searched.union(typed_lines(spark, root).select("id_track", stamp.alias("at"), "popularity")))


def similar_sounding_tracks_job(spark: SparkSession, root: str) -> DataFrame:
    """For each track the 10 others that sound most like it."""
    return similar_tracks(feature_dimension(landed.read_feature_responses(use_utc(spark), root)), k=10)


# ---------------------------------------------------------------- the same results in DuckDB SQL

_TIMED_SQL = f"""
SELECT CAST(id AS BIGINT) AS id, first(author_id ORDER BY page_id) AS author_id,
    first(try_strptime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ') ORDER BY page_id) AS posted
FROM ({NOWPLAYING_ROWS_SQL}) GROUP BY id HAVING posted IS NOT NULL
"""

# Every account's posts, cut where more than 30 minutes pass between two.
LISTENING_SESSIONS_SQL = f"""
WITH timed AS ({_TIMED_SQL}), gaps AS (
    SELECT *, coalesce(posted - lag(posted) OVER w > INTERVAL 30 MINUTES, true) AS starts FROM timed
    WINDOW w AS (PARTITION BY author_id ORDER BY posted, id)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY author_id ORDER BY posted, id ROWS UNBOUNDED PRECEDING) AS session FROM gaps
)
SELECT author_id, min(posted) AS started_at, max(posted) AS ended_at, count(*) AS posts,
    coalesce(list(id_track ORDER BY posted, id) FILTER (id_track IS NOT NULL), []) AS tracks
FROM numbered LEFT JOIN ({BEST_TRACK_PER_POST_SQL}) ON id_tweet = id
GROUP BY author_id, session
"""

# The 20 most posted songs of each week, compared with all charts before.
WEEKLY_SONG_CHART_SQL = f"""
WITH songs AS (
    SELECT id_track, name, min(id_track) OVER (PARTITION BY name, list_transform(artists, lambda a: a.id)) AS song FROM tracks
), counts AS (
    SELECT CAST(date_trunc('week', posted) AS DATE) AS week, song, name, count(*) AS posts
    FROM ({_TIMED_SQL}) JOIN ({BEST_TRACK_PER_POST_SQL}) ON id_tweet = id JOIN songs USING (id_track) GROUP BY ALL
), chart AS (
    SELECT *, row_number() OVER (PARTITION BY week ORDER BY posts DESC, song) AS position FROM counts QUALIFY position <= 20
)
SELECT c.week, c.position, c.song, c.name, c.posts,
    max(p.position) FILTER (p.week = c.week - 7) AS last_week, min(p.position) AS peak, count(*) AS weeks
FROM chart c JOIN chart p ON p.song = c.song AND p.week <= c.week GROUP BY ALL
"""
