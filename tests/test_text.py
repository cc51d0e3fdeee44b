"""The post cleaner and its parts, on hand-made posts with known answers."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from trackflow.functions.text import clean_text, entity_spans, parse_created_at, post_url, tokens
from trackflow.schemas import ENTITIES

ENTITY_DDL = ENTITIES.simpleString()


def spans_entities(hashtags=(), cashtags=(), mentions=(), urls=()):
    def mk(spans, extra):
        return [dict(start=s, end=e, **{k: None for k in extra}) for s, e in spans] if spans is not None else None

    return {
        "hashtags": mk(hashtags, ["tag"]),
        "cashtags": mk(cashtags, ["tag"]),
        "mentions": mk(mentions, ["username"]),
        "urls": mk(urls, ["url", "expanded_url"]),
    }


# Made-up posts with the cleaner's expected output.
GOLDEN = [
    ("#NowPlaying Blue Bolt #rock", spans_entities(hashtags=[(0, 11), (22, 27)]), "Blue Bolt "),
    ("\U0001F3B5 #np Red Ring", spans_entities(hashtags=[(2, 5)]), " Red Ring"),
    ("#np Beyoncé – Déjà_Vu", spans_entities(hashtags=[(0, 3)]), "Beyonc Dj Vu"),
    ("go #np,now", spans_entities(hashtags=[(3, 6)]), "go now"),
    ("$AB @dj #np Hot Gear", spans_entities(hashtags=[(8, 11)], cashtags=[(0, 3)], mentions=[(4, 7)]), "Hot Gear"),
    ("ab #x cdefgh", spans_entities(hashtags=[(3, 5), (3, 5)]), "ab fgh"),
    ("#np 사랑", spans_entities(hashtags=[(0, 3)]), ""),
    ("R&amp;B don't", spans_entities(), "R amp B don t"),
    ("a b", None, "ab"),
    ("short #x", spans_entities(hashtags=[(50, 60)]), "short x"),
    ("no lists", {"hashtags": None, "cashtags": None, "mentions": None, "urls": None}, "no lists"),
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [(i, t, e) for i, (t, e, _) in enumerate(GOLDEN)]
    return spark.createDataFrame(rows, f"i int, text string, entities {ENTITY_DDL}")


def test_cleaner_golden_cases(golden):
    got = {r.i: r.cleaned for r in golden.select("i", clean_text("text", "entities").alias("cleaned")).collect()}
    assert got == {i: expected for i, (_, _, expected) in enumerate(GOLDEN)}


def test_cleaned_text_law(spark, small):
    from trackflow.plans.ingest import clean_post_text_job

    for r in clean_post_text_job(spark, small).collect():
        assert re.fullmatch(r"[A-Za-z0-9 ]*", r.cleaned)
        assert "  " not in r.cleaned


def test_spans_sorted_and_never_null(golden):
    rows = golden.select("i", entity_spans("entities").alias("s")).collect()
    by_id = {r.i: [(x.start, x.end) for x in r.s] for r in rows}
    assert by_id[4] == [(8, 11), (4, 7), (0, 3)]
    assert by_id[5] == [(3, 5), (3, 5)]
    assert by_id[8] == [] and by_id[10] == []


def test_parse_created_at(spark):
    df = spark.createDataFrame(
        [("2022-06-05T04:57:08.000Z",), ("Fri Jan 05 12:34:56 +0000 2024",), (None,), ("2024-02-30T01:00:00.000Z",),
         ("2024-01-05T12:34:56.789+02",), ("2024-01-05T12:34:56.7Z",), ("2024-01-05T12:34:56.789Z\n",)],
        "s string",
    )
    got = [r.t for r in df.select(F.date_format(parse_created_at("s"), "yyyy-MM-dd HH:mm:ss.SSS").alias("t")).collect()]
    assert got == ["2022-06-05 04:57:08.000"] + [None] * 6


def test_post_url_keeps_id_text(spark):
    df = spark.createDataFrame([("1533311900000000001",)], "id string")
    assert df.select(post_url("id")).first()[0] == "https://twitter.com/author/status/1533311900000000001"


def test_tokens_drop_non_ascii_inside_words(spark):
    df = spark.createDataFrame([("Ghost Señal - The THE the_x",), ("   ",)], "s string")
    got = [r.t for r in df.select(tokens("s").alias("t")).collect()]
    assert got == [["ghost", "seal", "the", "x"], []]
