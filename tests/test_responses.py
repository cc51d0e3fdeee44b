"""Service payloads: good, empty, cut-off and null bodies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from trackflow.operators.enrich import feature_dimension
from trackflow.sources.responses import body_is_valid, read_audio_features, read_search_results, response_status

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)
T1 = dt.datetime(2024, 1, 2, 10, 0, 0)

FEATURE = (
    '{"danceability": 0.5, "energy": 1.2e-05, "key": 5, "loudness": -3.5, "mode": 1, "speechiness": 0.1,'
    ' "acousticness": 0.2, "instrumentalness": 0, "liveness": 0.3, "valence": 0.4, "tempo": 120.0,'
    ' "type": "audio_features", "id": "%s", "duration_ms": 2000, "time_signature": 4}'
)


def test_feature_bodies(spark):
    # Made-up recorded responses: good, null element, cut off, failed, empty, and a refetch.
    rows = [
        (1, T0, "a,b", 200, '{"audio_features": [%s, null]}' % (FEATURE % "a")),
        (2, T0, "c", 200, '{"audio_features": [%s' % (FEATURE % "c")),
        (3, T0, "d", 500, '{"error": {"status": 500}}'),
        (4, T0, "e", 200, ""),
        (5, T1, "a", 200, '{"audio_features": [%s]}' % (FEATURE % "a").replace('"key": 5', '"key": 7')),
        (6, T0, "f", 200, '{"audio_features": null}'),
    ]
    df = spark.createDataFrame(rows, "response_id long, requested_at timestamp, ids string, status int, body string")
    elements = read_audio_features(df).collect()
    assert sorted((r.response_id, r.id) for r in elements) == [(1, "a"), (5, "a")]
    assert abs(elements[0].energy - 1.2e-05) < 1e-15
    dim = {r.id: r for r in feature_dimension(df).collect()}
    assert set(dim) == {"a"} and dim["a"].key == 7


def test_search_bodies_and_status(spark):
    item = '{"id": "%s", "name": "N", "popularity": 3, "explicit": false, "artists": [{"id": "x", "name": "X", "type": "artist"}]}'
    rows = [
        (1, T0, " q", 200, '{"tracks": {"items": [%s, %s], "total": 2}}' % (item % "t1", item % "t2")),
        (2, T0, "q", 200, '{"tracks": {"items": [], "total": 0}}'),
        (3, T0, "q", 200, '{"tracks": null}'),
        (4, T0, "q", 429, ""),
        (5, T0, "q", 200, '{"tracks": {"items": [%s' % (item % "t3")),
    ]
    df = spark.createDataFrame(rows, "response_id long, requested_at timestamp, q string, status int, body string")
    got = [(r.response_id, r.q, r.rank, r.id_track, [a.name for a in r.artists]) for r in read_search_results(df).collect()]
    assert sorted(got) == [(1, " q", 1, "t1", ["X"]), (1, " q", 2, "t2", ["X"])]
    empty_feats = spark.createDataFrame([], "response_id long, requested_at timestamp, ids string, status int, body string")
    pages = spark.createDataFrame([(9, 200), (10, 503)], "page_id long, status int")
    status = {(r.source, r.response_id): r.ok for r in response_status(df, empty_feats, pages).collect()}
    assert status == {
        ("search", 1): True, ("search", 2): True, ("search", 3): True, ("search", 4): False,
        ("search", 5): False, ("pages", 9): True, ("pages", 10): False,
    }


def test_any_json_document_is_valid_and_nothing_else(spark):
    # Bodies made up for the test.
    good = ['{"audio_features": [{"id": "a", "key": 5.0}]}', "[]", "{}", "1", ' {"a": 1} ']
    bad = ['{"a": 1} x', "{'a': 1}", "", '{"a": [1, ', "1, 2", None]
    rows = spark.createDataFrame([(b,) for b in good + bad], "body string")
    assert [r.ok for r in rows.select(body_is_valid("body").alias("ok")).collect()] == [True] * 5 + [False] * 6


def test_whole_numbers_with_a_fraction_are_read(spark):
    body = '{"audio_features": [{"id": "a", "key": 5.0, "duration_ms": 1000}]}'
    rows = spark.sql("select 1L response_id, timestamp'2024-01-01' requested_at, 'a' ids, 200 status").withColumn("body", F.lit(body))
    assert [(r.id, r.key, r.duration_ms) for r in read_audio_features(rows).collect()] == [("a", 5, 1000)]
