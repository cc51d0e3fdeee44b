"""Confidence in matched tracks: what is learned, and posts without any evidence."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from trackflow.operators.confidence import match_confidence
from trackflow.operators.matching import match_tracks
from trackflow.plans.ingest import match_confidence_job, match_tracks_job
from trackflow.schemas import SEARCH_RESPONSES, TRACKS

WORDS = ["amber", "birch", "cedar", "delta", "ember", "fjord", "grove", "heron"]
TITLES = [f"{a} {b}" for a in WORDS for b in WORDS if a < b]


def answer(number, phrase, *items, status=200):
    # Made up for the test: an answer of the search service.
    found = [{"id": f"x{number}", "name": name, "popularity": 1, "artists": [{"id": "a", "name": artist}]} for name, artist in items]
    body = json.dumps({"tracks": {"items": found}}) if status == 200 else ""
    values = {"response_id": number, "q": phrase, "status": status, "body": body}
    return tuple(values.get(f.name) for f in SEARCH_RESPONSES.fields)


@pytest.fixture(scope="module")
def tracks(spark):
    rows = [{"id_track": f"t{i:02}", "name": t, "popularity": 50, "artists": [{"id": "a", "name": f"singer{i}"}]} for i, t in enumerate(TITLES)]
    return spark.createDataFrame(rows, TRACKS)


def posts(spark, phrases):
    return spark.createDataFrame(list(enumerate(phrases)), "id long, cleaned string")


def test_learns_that_matches_without_the_artist_are_doubtful(spark, tracks):
    named = [f"{t} singer{i}" for i, t in enumerate(TITLES)]
    chatter = [f"{t} walk in the park today" for t in TITLES]
    # Only every second phrase was searched; the others are judged by what these teach.
    searched = [answer(i, named[i], (TITLES[i], f"singer{i}")) for i in range(0, len(TITLES), 2)]
    searched += [answer(100 + i, chatter[i], *([("other", "else")] if i % 4 else [])) for i in range(0, len(TITLES), 2)]
    searches = spark.createDataFrame([*searched, answer(999, "amber birch", status=500)], SEARCH_RESPONSES)
    rows = match_confidence(posts(spark, named + chatter + ["nothing here"]), tracks, searches).collect()
    assert {r.id_tweet for r in rows} == set(range(2 * len(TITLES)))
    assert all((r.confidence > 0.9) if r.id_tweet < len(TITLES) else (r.confidence < 0.1) for r in rows)
    assert [r.confidence for r in rows] == sorted(r.confidence for r in rows)


def test_no_searches_or_posts(spark, tracks):
    none = spark.createDataFrame([], SEARCH_RESPONSES)
    given = posts(spark, [*TITLES[:3], None])
    rows = match_confidence(given, tracks, none)
    assert [r.confidence for r in rows.collect()] == [None] * 3
    assert sorted(rows.drop("confidence").collect()) == sorted(match_tracks(given, tracks).collect())
    assert match_confidence(given.filter("false"), tracks, none).count() == 0


def test_every_matched_post_has_a_confidence(spark, small):
    rows = match_confidence_job(spark, small)
    assert sorted(rows.drop("confidence").collect()) == sorted(match_tracks_job(spark, small).collect())
    assert rows.filter(~F.coalesce(F.col("confidence").between(0, 1), F.lit(False))).count() == 0
