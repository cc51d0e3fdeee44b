"""From landed posts to fact rows: feature dimension, feature join and record assembly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackflow.functions.artists import pack_artist_ids, pack_artist_names
from trackflow.functions.text import parse_created_at, post_url
from trackflow.operators.matching import match_keyed, match_tracks
from trackflow.schemas import FACT, FEATURE_NAMES
from trackflow.session import stored
from trackflow.sources.posts import filter_hashtag, one_per_post, with_cleaned
from trackflow.sources.responses import first_results, read_audio_features


def feature_dimension(features: DataFrame) -> DataFrame:
    """One row per track id from all usable feature responses.

    When an id was fetched more than once, the row of the latest request wins, then the
    greater response id. Ids whose every request failed, or whose element was null, are
    absent. The partial group limit of ``row_number`` runs before the shuffle.
    """
    rows = read_audio_features(features)
    w = Window.partitionBy("id").orderBy(F.col("requested_at").desc(), F.col("response_id").desc())
    latest = rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    return latest.select("id", *FEATURE_NAMES)


def attach_features(matched: DataFrame, dimension: DataFrame) -> DataFrame:
    """Left join of matched posts to the dimension on ``id_track = id``.

    The dimension is unique by id, so the row count is the matched rows'. It is one row
    per catalog track, so it is sort-merge joined unless adaptive execution sees it small.
    """
    dim = dimension.withColumnRenamed("id", "id_track")
    return matched.join(dim, "id_track", "left")


PHRASE_COLUMNS = ["id", "id_text", "created_at", "author_id", "cleaned"]
# Enough for matching alone.
MATCHED_COLUMNS = ["id", "cleaned"]


def cleaned_nowplaying(posts: DataFrame, materialize: bool = True, columns: list[str] = PHRASE_COLUMNS) -> DataFrame:
    """Distinct NowPlaying posts with their search phrase: id, id as landed, creation text,
    author and phrase, or those of them that ``columns`` names.

    Texts are cleaned before the copies of a post are removed, so that neither texts nor
    entities are shuffled.

    Several consumers read these rows (the matcher twice, the record assembly, daily
    rates), each pruning other columns, so Spark could not share one computation. With
    ``materialize`` the narrow rows are checkpointed once into the shared folder, which also
    cuts the lineage back to the landed pages.
    """
    tagged = with_cleaned(filter_hashtag(posts)).withColumn("id_text", F.col("id"))
    cleaned = one_per_post(tagged, *columns).select(*columns)
    return stored(cleaned) if materialize else cleaned


def _packed(tracks: DataFrame) -> DataFrame:
    """Catalog tracks with the columns that a fact row stores."""
    return tracks.select(
        "id_track",
        "name",
        "popularity",
        pack_artist_ids("artists").alias("artists_id"),
        pack_artist_names("artists").alias("artists_name"),
    )


def assemble_fact(posts: DataFrame, matched: DataFrame, tracks: DataFrame, dimension: DataFrame) -> DataFrame:
    """The 22 fact columns, in stored order, mode last, narrowed to the stored types."""
    track_cols = _packed(tracks)
    post_cols = posts.select(
        F.col("id").alias("id_tweet"),
        F.col("cleaned").alias("text_tweet"),
        parse_created_at("created_at").alias("created_at"),
        post_url("id_text").alias("url_tweet"),
    )
    rows = attach_features(matched.select("id_tweet", "id_track"), dimension)
    joined = post_cols.join(rows, "id_tweet").join(track_cols, "id_track")
    return joined.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT.fields])


def enrich_posts(posts: DataFrame, tracks: DataFrame, features: DataFrame, **salting) -> DataFrame:
    """The whole batch job: filter, clean, match, attach features, assemble.

    One lazy plan; the only shuffles are de-duplication, the matcher and the joins.
    """
    cleaned = cleaned_nowplaying(posts)
    matched = match_tracks(cleaned, tracks, **salting)
    return assemble_fact(cleaned, matched, tracks, feature_dimension(features))


def rematch_fact(fact: DataFrame, tracks: DataFrame, dimension: DataFrame) -> DataFrame:
    """Fact rows matched again by their stored text, with the track that they had as ``old_id_track``.

    A row for which the catalog now gives another track takes all columns of that track, its
    features included; every other row stays as it is. So a second run changes nothing.
    """
    found = match_keyed(fact, "id_tweet", "text_tweet", tracks).select("id_tweet", F.col("id_track").alias("found"))
    moved = fact.select("id_tweet", "id_track").join(found, "id_tweet").filter(~F.col("found").eqNullSafe(F.col("id_track")))
    fresh = attach_features(moved.select("id_tweet", F.col("found").alias("id_track")), dimension).join(_packed(tracks), "id_track")
    of_track = [f for f in FACT.fields if f.name in fresh.columns and f.name != "id_tweet"]
    new = fresh.select("id_tweet", F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in of_track]).alias("new"))
    names = {f.name for f in of_track}
    columns = [
        F.when(F.col("new").isNotNull(), F.col("new")[f.name]).otherwise(F.col(f.name)).alias(f.name) if f.name in names else F.col(f.name)
        for f in FACT.fields
    ]
    return fact.join(new, "id_tweet", "left").select(*columns, F.col("id_track").alias("old_id_track"))


def enrich_from_searches(posts: DataFrame, searches: DataFrame, features: DataFrame) -> DataFrame:
    """The batch job with the search service's own ranking instead of the catalog matcher.

    A post gets the first track of the latest usable answer to exactly its phrase; posts whose
    phrase has none give no row. Tracks without features keep their row.
    """
    found = cleaned_nowplaying(posts).join(first_results(searches), F.col("cleaned") == F.col("q"))
    rows = found.select(
        F.col("id").alias("id_tweet"),
        F.col("cleaned").alias("text_tweet"),
        parse_created_at("created_at").alias("created_at"),
        post_url("id_text").alias("url_tweet"),
        "id_track",
        "name",
        "popularity",
        pack_artist_ids("artists").alias("artists_id"),
        pack_artist_names("artists").alias("artists_name"),
    )
    joined = attach_features(rows, feature_dimension(features))
    return joined.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT.fields])
