"""The matcher against a brute-force version of its rule, including the salted path."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from trackflow.operators.enrich import cleaned_nowplaying
from trackflow.operators import matching
from trackflow.operators.matching import match_tracks
from trackflow.sources import landed


def _tokens(s: str) -> set[str]:
    s = "".join(ch for ch in s if ord(ch) < 128).lower()
    return {t for t in re.split("[^a-z0-9]+", s) if t}


def _brute_force(phrases: dict[int, str], tracks: list[dict]) -> dict[int, tuple[str, int]]:
    catalog = []
    for t in tracks:
        name = _tokens(t["name"])
        if not name:
            continue
        words = set(name)
        for a in t["artists"] or []:
            words |= _tokens(a["name"] or "")
        catalog.append((t["id_track"], t["popularity"], name, words))
    best = {}
    for pid, phrase in phrases.items():
        p = _tokens(phrase)
        top = None
        for tid, pop, name, words in catalog:
            if name <= p:
                key = (-len(words & p), -(pop if pop is not None else -1), tid)
                top = key if top is None or key < top else top
        if top:
            best[pid] = (top[2], -top[0])
    return best


@pytest.mark.parametrize("which", ["small", "odd"])
def test_matcher_equals_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    cleaned = cleaned_nowplaying(landed.read_posts(spark, root))
    phrases = {r.id: r.cleaned for r in cleaned.select("id", "cleaned").collect()}
    tracks = pq.read_table(f"{root}/tracks.parquet").to_pylist()
    got = {r.id_tweet: (r.id_track, r.score) for r in match_tracks(cleaned, landed.read_tracks(spark, root)).collect()}
    assert got == _brute_force(phrases, tracks)


def test_salted_join_gives_same_matches(spark, small):
    cleaned = cleaned_nowplaying(landed.read_posts(spark, small))
    tracks = landed.read_tracks(spark, small)
    plain = match_tracks(cleaned, tracks)
    # Every token with more than 3 phrases is treated as hot and spread over salts.
    salted = match_tracks(cleaned, tracks, rows_per_salt=3)
    assert sorted(plain.collect()) == sorted(salted.collect())


def test_ties_blank_phrases_and_artist_bonus(spark):
    # Made-up catalog: two twins of one title, a third credited to an artist the phrase names.
    tracks = spark.createDataFrame(
        [
            ("t2", "Blue Bolt", 50, [("a1", "Zed")]),
            ("t1", "Blue Bolt", 50, [("a2", "Kay")]),
            ("t3", "Blue Bolt", None, [("a3", "Ray Ban")]),
            ("t4", "Bolt", 99, [("a4", "Blue")]),
            ("t5", "", 100, []),
            ("t6", "Sun", None, None),
        ],
        "id_track string, name string, popularity int, artists array<struct<id:string,name:string>>",
    )
    posts = spark.createDataFrame(
        [(1, "blue bolt"), (2, "Blue Bolt by Ray"), (3, "   "), (4, "nothing here"), (5, "sun"), (6, "bolt")],
        "id bigint, cleaned string",
    )
    got = {r.id_tweet: (r.id_track, r.score) for r in match_tracks(posts, tracks).collect()}
    assert got == {1: ("t4", 2), 2: ("t3", 3), 5: ("t6", 1), 6: ("t4", 1)}


def test_candidate_counts_equal_brute_force(spark, small):
    from trackflow.plans.audits import phrase_candidate_counts_job

    tracks = pq.read_table(f"{small}/tracks.parquet").to_pylist()
    titles = {}
    for t in tracks:
        name = frozenset(_tokens(t["name"]))
        if name:
            titles[name] = titles.get(name, 0) + 1
    got = phrase_candidate_counts_job(spark, small).collect()
    assert got
    for r in got:
        words = set(r.phrase.split(" "))
        qualifying = [n for n in titles if n <= words]
        assert r.words == len(words)
        assert r.candidate_titles == len(qualifying)
        assert r.candidate_tracks == sum(titles[n] for n in qualifying)
    cleaned = cleaned_nowplaying(landed.read_posts(spark, small))
    nonblank = [c for c in (r.cleaned for r in cleaned.collect()) if _tokens(c)]
    assert sum(r.posts for r in got) == len(nonblank)


def test_rounds_and_crowded_titles_give_same_matches(spark, small, monkeypatch):
    cleaned = cleaned_nowplaying(landed.read_posts(spark, small))
    tracks = landed.read_tracks(spark, small)
    plain = sorted(match_tracks(cleaned, tracks).collect())
    monkeypatch.setattr(matching, "FIRST_PAIRS", 0.5)
    monkeypatch.setattr(matching, "MORE_PAIRS", 2)
    monkeypatch.setattr(matching, "TRACKS_IN_PLACE", 1)
    assert sorted(match_tracks(cleaned, tracks).collect()) == plain


def test_phrases_meet_few_of_a_crowded_titles_tracks(spark):
    # Made-up catalog: 300 tracks of one title, whose artists share one word and each have one of their own.
    rows = [(f"t{i:03}", "Love", i % 7, [(f"a{i}", f"The W{i}")]) for i in range(300)]
    tracks = spark.createDataFrame(rows, "id_track string, name string, popularity int, artists array<struct<id:string,name:string>>")
    phrases = spark.createDataFrame([("love",), ("love the",), ("love the w5",), ("love w8",)], "pkey string")
    every = matching.distinct_phrases(phrases).withColumn("least", F.lit(0.0))
    counts = matching._token_counts(every)
    anchors = matching._all_anchored(matching._catalog(tracks, None), counts)
    pairs = matching._held(every, anchors, matching._Salts(counts, matching.ROWS_PER_SALT), 3)
    # One row for the title and one for each artist word in the phrase, with a single track each.
    assert pairs.agg(F.count("*"), F.sum(F.size("tracks"))).first() == (8, 8)
    got = {r.pkey: (r.id_track, r.score) for r in matching.match_phrases(phrases, tracks).collect()}
    assert got == {"love": ("t006", 1), "love the": ("t006", 2), "love the w5": ("t005", 3), "love w8": ("t008", 2)}


def test_phrases_too_long_to_carry_give_same_matches(spark, small, monkeypatch):
    cleaned = cleaned_nowplaying(landed.read_posts(spark, small))
    tracks = landed.read_tracks(spark, small)
    plain = sorted(match_tracks(cleaned, tracks).collect())
    monkeypatch.setattr(matching, "CARRIED_TOKENS", 6)
    assert sorted(match_tracks(cleaned, tracks).collect()) == plain


def test_titles_that_lack_a_word_are_ruled_out_before_pairs_are_shuffled(spark):
    # Made-up titles that share one word, each with another one that a single phrase holds.
    words = [f"w{i}" for i in range(200)]
    tracks = spark.createDataFrame([(w, f"love {w}", 1, []) for w in words], "id_track string, name string, popularity int, artists array<struct<id:string,name:string>>")
    phrases = spark.createDataFrame([(f"love {w}",) for w in words], "pkey string")
    every = matching.distinct_phrases(phrases).withColumn("least", F.lit(0.0))
    titles = matching._titles(matching._catalog(tracks, None))
    # Anchored on the frequent word, every title meets every phrase.
    anchors = matching._anchored(titles, spark.createDataFrame([("love", 1), *((w, 200) for w in words)], "token string, n bigint"))
    salts = matching._Salts(matching._token_counts(every), matching.ROWS_PER_SALT)
    assert 200 <= matching._possible(every, anchors, salts, ["toks"]).count() < 200 * 200 / 10
    assert matching._held(every, anchors, salts, 2).count() == 200


def test_titles_tried_per_phrase_do_not_follow_the_catalog(spark, data_root):
    tried = []
    for size in ("sf0.01", "sf0.1"):
        root = f"{data_root}/{size}"
        phrases = cleaned_nowplaying(landed.read_posts(spark, root)).select(matching.phrase_key("cleaned").alias("pkey"))
        tried.append(matching.match_phrases(phrases, landed.read_tracks(spark, root)).agg({"tried": "avg"}).first()[0])
    assert tried[1] < 3 * tried[0]


def _one_letter_off(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))
