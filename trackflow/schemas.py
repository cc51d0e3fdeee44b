"""Declared schemas of every table the job reads or writes, and the metric lists.

Every reader in the package binds one of these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# ---------------------------------------------------------------- landed inputs

SPAN = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])

HASHTAG = T.StructType(
    [
        T.StructField("start", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
        T.StructField("tag", T.StringType()),
    ]
)

ENTITIES = T.StructType(
    [
        T.StructField("hashtags", T.ArrayType(HASHTAG)),
        T.StructField("cashtags", T.ArrayType(HASHTAG)),
        T.StructField(
            "mentions",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("start", T.IntegerType()),
                        T.StructField("end", T.IntegerType()),
                        T.StructField("username", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField(
            "urls",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("start", T.IntegerType()),
                        T.StructField("end", T.IntegerType()),
                        T.StructField("url", T.StringType()),
                        T.StructField("expanded_url", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)

POSTS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("author_id", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("entities", ENTITIES),
    ]
)

POST_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("query", T.StringType()),
        T.StructField("since_id", T.StringType()),
        T.StructField("max_results", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("result_count", T.IntegerType()),
        T.StructField("newest_id", T.StringType()),
        T.StructField("oldest_id", T.StringType()),
        T.StructField("next_token", T.StringType()),
    ]
)

ARTIST = T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())])

TRACKS = T.StructType(
    [
        T.StructField("id_track", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("popularity", T.IntegerType()),
        T.StructField("artists", T.ArrayType(ARTIST)),
        T.StructField("album_name", T.StringType()),
        T.StructField("release_date", T.StringType()),
    ]
)

RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("ids", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)
FEATURE_RESPONSES = RESPONSES

SEARCH_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("q", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# The 22 fields of a batch CSV line, in file order, as the header names them.
BATCH_FIELDS = [
    "id_tweet", "text", "created_at", "url_tweet", "id_track", "name", "popularity",
    "artists_id", "artists_name", "danceability", "energy", "key", "loudness",
    "speechiness", "acousticness", "instrumentalness", "liveness", "valence", "tempo",
    "duration_ms", "time_signature", "mode",
]

FACT_HISTORY = T.StructType(
    [T.StructField("batch", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(name, T.StringType()) for name in BATCH_FIELDS]
)

# ---------------------------------------------------------------- service payloads

CORRUPT = "_corrupt_record"

SEARCH_BODY = T.StructType(
    [
        T.StructField(
            "tracks",
            T.StructType(
                [
                    T.StructField(
                        "items",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("id", T.StringType()),
                                    T.StructField("name", T.StringType()),
                                    T.StructField("popularity", T.IntegerType()),
                                    T.StructField("artists", T.ArrayType(ARTIST)),
                                ]
                            )
                        ),
                    )
                ]
            ),
        ),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

FEATURE_FIELDS = [
    ("danceability", T.DoubleType()),
    ("energy", T.DoubleType()),
    ("key", T.IntegerType()),
    ("loudness", T.DoubleType()),
    ("mode", T.IntegerType()),
    ("speechiness", T.DoubleType()),
    ("acousticness", T.DoubleType()),
    ("instrumentalness", T.DoubleType()),
    ("liveness", T.DoubleType()),
    ("valence", T.DoubleType()),
    ("tempo", T.DoubleType()),
    ("duration_ms", T.IntegerType()),
    ("time_signature", T.IntegerType()),
]
FEATURE_NAMES = [name for name, _ in FEATURE_FIELDS]

# Whole numbers may be written with a fraction, as in 5.0, so all are parsed as doubles and cast later.
FEATURE_ELEMENT = T.StructType(
    [T.StructField("id", T.StringType())] + [T.StructField(n, T.DoubleType()) for n, _ in FEATURE_FIELDS]
)

FEATURES_BODY = T.StructType(
    [
        T.StructField("audio_features", T.ArrayType(FEATURE_ELEMENT)),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

# ---------------------------------------------------------------- the fact table

FACT = T.StructType(
    [
        T.StructField("id_tweet", T.LongType()),
        T.StructField("text_tweet", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("url_tweet", T.StringType()),
        T.StructField("id_track", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("popularity", T.IntegerType()),
        T.StructField("artists_id", T.StringType()),
        T.StructField("artists_name", T.StringType()),
        T.StructField("danceability", T.FloatType()),
        T.StructField("energy", T.FloatType()),
        T.StructField("key", T.IntegerType()),
        T.StructField("loudness", T.FloatType()),
        T.StructField("speechiness", T.FloatType()),
        T.StructField("acousticness", T.FloatType()),
        T.StructField("instrumentalness", T.FloatType()),
        T.StructField("liveness", T.FloatType()),
        T.StructField("valence", T.FloatType()),
        T.StructField("tempo", T.FloatType()),
        T.StructField("duration_ms", T.IntegerType()),
        T.StructField("time_signature", T.IntegerType()),
        T.StructField("mode", T.FloatType()),
    ]
)
FACT_COLUMNS = [f.name for f in FACT.fields]

# A typed batch line: where it came from, then the fact columns.
TYPED_LINE = T.StructType(
    [T.StructField("batch", T.StringType()), T.StructField("line_no", T.IntegerType())] + FACT.fields
)

# ---------------------------------------------------------------- the dashboard

DISPLAY = T.StructType(
    [
        T.StructField("id_tweet", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("url_tweet", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("artists_name", T.StringType()),
        T.StructField("popularity", T.IntegerType()),
        T.StructField("danceability", T.DoubleType()),
        T.StructField("energy", T.DoubleType()),
        T.StructField("key", T.IntegerType()),
        T.StructField("loudness", T.DoubleType()),
        T.StructField("speechiness", T.DoubleType()),
        T.StructField("acousticness", T.DoubleType()),
        T.StructField("instrumentalness", T.DoubleType()),
        T.StructField("liveness", T.DoubleType()),
        T.StructField("valence", T.DoubleType()),
        T.StructField("tempo", T.DoubleType()),
        T.StructField("duration_s", T.IntegerType()),
        T.StructField("time_signature", T.IntegerType()),
        T.StructField("mode", T.IntegerType()),
    ]
)
DISPLAY_COLUMNS = [f.name for f in DISPLAY.fields]

# The five columns the data view always shows, and the optional ones after them.
FIXED_DISPLAY = ["id_tweet", "created_at", "url_tweet", "name", "artists_name"]
OPTIONAL_DISPLAY = DISPLAY_COLUMNS[len(FIXED_DISPLAY):]
DEFAULT_SHOWN = ["popularity", "danceability", "energy", "duration_s"]

# The seven features stored on a 0 to 1 scale and shown as percentages.
PERCENT_FEATURES = [
    "danceability", "energy", "speechiness", "acousticness", "instrumentalness", "liveness", "valence",
]

# The 11 metrics a chart can rank by or plot.
CHART_METRICS = [
    "popularity", "danceability", "energy", "loudness", "speechiness", "acousticness",
    "instrumentalness", "liveness", "valence", "tempo", "duration_s",
]

# Hashtag that marks a post as a listening report, compared lower-cased.
NOWPLAYING_TAG = "nowplaying"

# Permalink prefix of a post; the word author is literal.
POST_URL_PREFIX = "https://twitter.com/author/status/"

# Number of ids one audio-feature request may carry.
FEATURE_REQUEST_LIMIT = 100
