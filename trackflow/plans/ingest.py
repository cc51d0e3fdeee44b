"""Jobs over the landed posts, catalog and responses, each a function of (spark, root).

``root`` is the folder holding the landed tables as ``<name>.parquet``. Every job returns a
lazy DataFrame; jobs with side effects write under the session's shared folder first and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.functions.artists import pack_artist_ids, pack_artist_names
from trackflow.functions.text import entity_spans, has_latin_letter, parse_created_at, post_id, post_url
from trackflow.operators.confidence import match_confidence
from trackflow.operators.enrich import MATCHED_COLUMNS, attach_features, cleaned_nowplaying, enrich_from_searches, enrich_posts, feature_dimension
from trackflow.operators.matching import match_keyed, match_tracks
from trackflow.operators.tables import write_batch_csv
from trackflow.schemas import FACT_COLUMNS, FEATURE_NAMES
from trackflow.operators.lookups import id_batches, recorded_batched, recorded_each
from trackflow.session import run_dir, shared_dir, use_utc
from trackflow.sources import landed
from trackflow.sources.posts import filter_hashtag, filter_since, newest_posts, one_per_post, with_cleaned
from trackflow.sources.responses import (
    feature_rejects,
    read_audio_features,
    read_search_results,
    response_status,
)


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return landed.read_posts(use_utc(spark), root)


# ---------------------------------------------------------------- posts


def filter_nowplaying_job(spark: SparkSession, root: str) -> DataFrame:
    """Landed post rows carrying the NowPlaying hashtag in any case; copies kept."""
    return filter_hashtag(_posts(spark, root)).select("id", "page_id", "text", "created_at", "author_id")


def entity_spans_job(spark: SparkSession, root: str) -> DataFrame:
    """Each post's entity spans, ordered for right-to-left cutting."""
    posts = one_per_post(_posts(spark, root), "entities")
    return posts.select("id", entity_spans("entities").alias("spans"))


def clean_post_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Each post's search phrase: spans cut, non-ASCII deleted, symbol runs collapsed."""
    posts = with_cleaned(one_per_post(_posts(spark, root), "text", "entities"))
    return posts.select("id", "cleaned")


def parse_created_at_job(spark: SparkSession, root: str) -> DataFrame:
    """Each post's creation time as a UTC timestamp; other text forms give null."""
    posts = one_per_post(_posts(spark, root), "created_at")
    return posts.select("id", parse_created_at("created_at").alias("created_at"))


def post_url_job(spark: SparkSession, root: str) -> DataFrame:
    """Each post's permalink."""
    posts = one_per_post(_posts(spark, root).withColumn("id_text", F.col("id")), "id_text")
    return posts.select("id", post_url("id_text").alias("url_tweet"))


def filter_since_cursor_job(spark: SparkSession, root: str, since_id: str | None = "1750000000000000000") -> DataFrame:
    """Distinct posts newer than a cursor id, compared as 64-bit integers."""
    posts = one_per_post(_posts(spark, root), "text", "created_at")
    return filter_since(posts, since_id).select("id", "text", "created_at")


def newest_posts_job(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The n most recent distinct posts by id."""
    posts = one_per_post(_posts(spark, root), "text", "created_at")
    return newest_posts(posts, n).select("id", "text", "created_at")


def dedup_posts_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per post id with its first page, that page's fetch time and its delivery counts."""
    posts = _posts(spark, root)
    pages = landed.read_post_pages(spark, root).select("page_id", "fetched_at")
    per_post = (
        posts.select(post_id("id").alias("id"), "page_id", "text", "created_at", "author_id")
        .groupBy("id")
        .agg(
            F.min_by(F.struct("text", "created_at", "author_id"), F.col("page_id")).alias("p"),
            F.min("page_id").alias("first_page_id"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("page_id").alias("n_pages"),
        )
    )
    return per_post.join(pages, per_post["first_page_id"] == pages["page_id"], "left").select(
        "id",
        "p.text",
        "p.created_at",
        "p.author_id",
        "first_page_id",
        F.col("fetched_at").alias("first_fetched_at"),
        "n_rows",
        "n_pages",
    )


def drop_non_latin_posts_job(spark: SparkSession, root: str) -> DataFrame:
    """NowPlaying posts whose phrase keeps at least one Latin letter, ready for matching."""
    cleaned = cleaned_nowplaying(_posts(spark, root), columns=MATCHED_COLUMNS)
    return cleaned.filter(has_latin_letter("cleaned")).select("id", "cleaned")


# ---------------------------------------------------------------- matching and enrichment


def match_tracks_job(spark: SparkSession, root: str) -> DataFrame:
    """Best catalog track per NowPlaying post, by shared words."""
    cleaned = cleaned_nowplaying(_posts(spark, root), columns=MATCHED_COLUMNS)
    return match_tracks(cleaned, landed.read_tracks(spark, root))


def build_feature_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    """The audio-feature dimension, one row per track id, written keyed by id; rejects quarantined."""
    features = landed.read_feature_responses(use_utc(spark), root)
    out = run_dir(spark, "feature_dimension")
    feature_dimension(features).repartition("id").write.mode("overwrite").parquet(f"{out}/dimension")
    feature_rejects(features).write.mode("overwrite").parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/dimension").select("id", *FEATURE_NAMES)


def attach_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Matched posts left-joined to the feature dimension."""
    cleaned = cleaned_nowplaying(_posts(spark, root), columns=MATCHED_COLUMNS)
    matched = match_tracks(cleaned, landed.read_tracks(spark, root))
    dim = feature_dimension(landed.read_feature_responses(spark, root))
    return attach_features(matched.select("id_tweet", "id_track"), dim).select(
        "id_tweet", "id_track", *FEATURE_NAMES
    )


def enrich_posts_batch_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole batch job over all landed posts, written as one batch file and read back typed."""
    posts = _posts(spark, root)
    fact = enrich_posts(posts, landed.read_tracks(spark, root), landed.read_feature_responses(spark, root))
    out = run_dir(spark, "enrich_posts_batch")
    fact.write.mode("overwrite").parquet(f"{out}/fact")
    written = spark.read.parquet(f"{out}/fact")
    write_batch_csv(written, f"{out}/batch_csv")
    return written.select(*FACT_COLUMNS)


def pack_artists_job(spark: SparkSession, root: str) -> DataFrame:
    """Each catalog track's artists in the stored brace-wrapped form."""
    tracks = landed.read_tracks(spark, root)
    return tracks.select(
        "id_track",
        pack_artist_ids("artists").alias("artists_id"),
        pack_artist_names("artists").alias("artists_name"),
    )


# ---------------------------------------------------------------- responses


def read_search_results_job(spark: SparkSession, root: str) -> DataFrame:
    """Track items of usable search responses, one row per item with its rank."""
    return read_search_results(landed.read_search_responses(use_utc(spark), root))


def read_audio_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Feature elements of usable feature responses; invalid bodies quarantined."""
    features = landed.read_feature_responses(use_utc(spark), root)
    out = run_dir(spark, "read_audio_features")
    feature_rejects(features).select("response_id", "status", "body").write.mode("overwrite").parquet(
        f"{out}/rejects"
    )
    return read_audio_features(features)


def filter_ok_responses_job(spark: SparkSession, root: str) -> DataFrame:
    """Every recorded response and page fetch, flagged usable or reject."""
    return response_status(
        landed.read_search_responses(spark, root),
        landed.read_feature_responses(spark, root),
        landed.read_post_pages(spark, root),
    )


def match_agreement_with_service_job(spark: SparkSession, root: str) -> DataFrame:
    """The service's first hit against our matcher on the same phrase."""
    tracks = landed.read_tracks(spark, root)
    first_hits = read_search_results(landed.read_search_responses(spark, root)).filter("rank = 1")
    ours = match_keyed(first_hits.select("response_id", "q"), "response_id", "q", tracks)
    names = tracks.select(
        "id_track", "name", F.get(F.col("artists"), 0).getField("name").alias("first_artist")
    )
    theirs = first_hits.select(
        "response_id", "q", "id_track", "name", F.get(F.col("artists"), 0).getField("name").alias("first_artist")
    )
    joined = theirs.join(ours.select("response_id", F.col("id_track").alias("our_id_track")), "response_id", "left")
    joined = joined.join(
        names.select(
            F.col("id_track").alias("our_id_track"),
            F.col("name").alias("our_name"),
            F.col("first_artist").alias("our_first_artist"),
        ),
        "our_id_track",
        "left",
    )
    return joined.select(
        "response_id",
        "q",
        "id_track",
        "our_id_track",
        F.coalesce(F.col("our_id_track") == F.col("id_track"), F.lit(False)).alias("same_track"),
        F.coalesce(
            (F.col("our_name") == F.col("name")) & F.equal_null("our_first_artist", "first_artist"),
            F.lit(False),
        ).alias("same_title_artist"),
    )


def match_confidence_job(spark: SparkSession, root: str) -> DataFrame:
    """Every matched post with the probability that its track is right, the most doubtful first."""
    searches = landed.read_search_responses(spark, root)
    return match_confidence(cleaned_nowplaying(_posts(spark, root), columns=MATCHED_COLUMNS), landed.read_tracks(spark, root), searches)


def lookup_each_job(spark: SparkSession, root: str) -> DataFrame:
    """Each NowPlaying post's phrase with the recorded answer to a search for it."""
    posts = cleaned_nowplaying(_posts(spark, root), columns=MATCHED_COLUMNS).select("id", F.col("cleaned").alias("phrase"))
    return recorded_each(posts, "phrase", landed.read_search_responses(spark, root)).select("id", "phrase", "status", "body")


def lookup_batched_job(spark: SparkSession, root: str) -> DataFrame:
    """Lists of matched track ids, each with the features known for them as a response body."""
    dimension = feature_dimension(landed.read_feature_responses(spark, root))
    return recorded_batched(match_tracks_job(spark, root).select("id_track"), dimension)


def enrich_from_recorded_searches_job(spark: SparkSession, root: str) -> DataFrame:
    """NowPlaying posts with the track that the search service ranked first, written as a batch file."""
    path = run_dir(spark, "enrich_from_recorded_searches")
    searches, features = landed.read_search_responses(spark, root), landed.read_feature_responses(spark, root)
    enrich_from_searches(_posts(spark, root), searches, features).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    write_batch_csv(rows, f"{path}/batch.csv")
    return rows


def track_id_batches_job(spark: SparkSession, root: str, size: int = 100) -> DataFrame:
    """Distinct matched track ids as comma-joined request lists of at most ``size``."""
    shared_dir(spark)
    matched = match_tracks(cleaned_nowplaying(_posts(spark, root), columns=MATCHED_COLUMNS), landed.read_tracks(spark, root))
    return id_batches(matched.select("id_track"), size)


# ---------------------------------------------------------------- the same results in DuckDB SQL
#
# The same results stated in DuckDB SQL over the landed tables registered as views under
# their names; the tests compare the jobs with them.

_SPAN_LIST = """list_sort(list_concat(
        coalesce(list_transform(entities.hashtags, lambda x: {'start': x."start", 'end': x."end"}), []),
        coalesce(list_transform(entities.cashtags, lambda x: {'start': x."start", 'end': x."end"}), []),
        coalesce(list_transform(entities.mentions, lambda x: {'start': x."start", 'end': x."end"}), []),
        coalesce(list_transform(entities.urls, lambda x: {'start': x."start", 'end': x."end"}), [])
    ), 'DESC', 'NULLS LAST')"""

_CLEANED = """regexp_replace(regexp_replace(
        list_reduce(spans, lambda acc, s: CASE WHEN s."start" IS NULL OR s."end" IS NULL THEN acc
            ELSE substring(acc, 1, s."start") || substring(acc, s."end" + 2) END, text),
        '[^\\x00-\\x7F]', '', 'g'), '[^A-Za-z0-9]+', ' ', 'g')"""


def _tokens_sql(expr: str) -> str:
    return (
        "list_sort(list_distinct(list_filter(string_split_regex(lower(regexp_replace("
        f"coalesce({expr}, ''), '[^\\x00-\\x7F]', '', 'g')), '[^a-z0-9]+'), lambda w: w <> '')))"
    )


# Landed rows carrying the NowPlaying hashtag in any case.
NOWPLAYING_ROWS_SQL = """
SELECT id, page_id, text, created_at, author_id
FROM posts
WHERE coalesce(len(list_filter(entities.hashtags, lambda h: lower(h.tag) = 'nowplaying')) > 0, false)
"""

# Each post's entity spans, start then end descending.
POST_SPANS_SQL = f"""
SELECT CAST(id AS BIGINT) AS id, {_SPAN_LIST} AS spans
FROM (SELECT id, arg_min(entities, page_id) AS entities FROM posts GROUP BY id)
"""

# Each post's search phrase.
POST_PHRASES_SQL = f"""
WITH one_post AS (
    SELECT id, arg_min(text, page_id) AS text, arg_min(entities, page_id) AS entities FROM posts GROUP BY id
), spanned AS (
    SELECT id, text, {_SPAN_LIST} AS spans FROM one_post
)
SELECT CAST(id AS BIGINT) AS id, {_CLEANED} AS cleaned FROM spanned
"""

# Best catalog track per NowPlaying post, by brute force over all post and track pairs.
BEST_TRACK_PER_POST_SQL = f"""
WITH one_post AS (
    SELECT id, arg_min(text, page_id) AS text, arg_min(entities, page_id) AS entities
    FROM posts
    WHERE coalesce(len(list_filter(entities.hashtags, lambda h: lower(h.tag) = 'nowplaying')) > 0, false)
    GROUP BY id
), spanned AS (
    SELECT id, text, {_SPAN_LIST} AS spans FROM one_post
), phrases AS (
    SELECT CAST(id AS BIGINT) AS id, {_tokens_sql(_CLEANED)} AS ptoks FROM spanned
), catalog AS (
    SELECT id_track, popularity, {_tokens_sql("name")} AS ntoks,
           {_tokens_sql("array_to_string(list_transform(artists, lambda a: a.name), ' ')")} AS atoks
    FROM tracks
), candidates AS (
    SELECT p.id AS id_tweet, c.id_track, c.popularity,
           len(list_intersect(list_distinct(list_concat(c.ntoks, c.atoks)), p.ptoks)) AS score
    FROM phrases p JOIN catalog c ON len(c.ntoks) > 0 AND list_has_all(p.ptoks, c.ntoks)
)
SELECT id_tweet, id_track, CAST(score AS INTEGER) AS score
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id_tweet ORDER BY score DESC, popularity DESC NULLS LAST, id_track) AS rn
    FROM candidates
)
WHERE rn = 1
"""
