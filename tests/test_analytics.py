"""Aggregations, the component search and the sketches against exact answers."""

from __future__ import annotations

import collections

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from trackflow.operators import analytics, graph, sketches
from trackflow.operators.enrich import cleaned_nowplaying
from trackflow.operators.graph import artist_components
from trackflow.operators.matching import match_tracks
from trackflow.plans.history import fact_from_history
from trackflow.sources import landed

ARTISTS = "id_track string, name string, popularity int, artists array<struct<id:string,name:string>>"


def _union_find(edges_by_track, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for group in edges_by_track:
        for a in group[1:]:
            ra, rb = find(group[0]), find(a)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = collections.defaultdict(list)
    for n in nodes:
        comps[find(n)].append(n)
    return {n: (min(members), len(members)) for members in comps.values() for n in members}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_components_equal_union_find(spark, request, which):
    root = request.getfixturevalue(which)
    tracks = pq.read_table(f"{root}/tracks.parquet").to_pylist()
    groups = [[a["id"] for a in (t["artists"] or []) if a["id"] is not None] for t in tracks]
    nodes = {a for g in groups for a in g}
    expected = _union_find([g for g in groups if g], nodes)
    got = {r.artist_id: (r.component, r.size) for r in artist_components(landed.read_tracks(spark, root)).collect()}
    assert got == expected


def test_components_of_a_long_chain(spark):
    # Made-up catalog: a chain of 40 artists, each track crediting two neighbours.
    rows = [(f"t{i}", "x", 1, [(f"a{i:03d}", "n"), (f"a{i + 1:03d}", "n")]) for i in range(40)]
    rows.append(("solo", "y", 1, [("z", "n")]))
    got = {r.artist_id: (r.component, r.size) for r in artist_components(spark.createDataFrame(rows, ARTISTS)).collect()}
    assert got["a040"] == ("a000", 41) and got["z"] == ("z", 1)


def test_twin_groups(spark):
    rows = [
        ("b", "Song", 10, [("x", "X")]),
        ("a", "Song", 30, [("x", "X")]),
        ("c", "Song", 30, [("x", "X")]),
        ("d", "Song", 90, [("y", "Y")]),
        ("e", "song", 90, [("x", "X")]),
    ]
    out = analytics.track_twin_groups(spark.createDataFrame(rows, ARTISTS)).collect()
    assert [(r.group_key, r.n_tracks, r.ids, r.top_id) for r in out] == [("a", 3, ["a", "b", "c"], "a")]


def test_metric_range_shares(spark, small):
    fact = fact_from_history(spark, small)
    out = analytics.metric_range_shares(spark, fact, "danceability", 0.0, 1.0, 5).collect()
    assert [r.bucket for r in out] == [1, 2, 3, 4, 5]
    assert abs(sum(r.share for r in out) - 1.0) < 1e-9
    latest = fact.groupBy("id_track").agg(F.max_by("danceability", "id_tweet").alias("v")).filter("v is not null")
    assert sum(r.tracks for r in out) == latest.count()


def test_sketches_within_bounds(spark, small):
    posts = cleaned_nowplaying(landed.read_posts(spark, small))
    matched = match_tracks(posts, landed.read_tracks(spark, small)).cache()
    n = matched.count()
    exact = {r.id_track: r.c for r in matched.groupBy("id_track").agg(F.count("*").alias("c")).collect()}
    est = {r.id_track: r.est for r in sketches.approx_top_items(matched, "id_track", 20).collect()}
    assert len(est) <= 20
    assert all(t in est for t, c in exact.items() if c > n / 20)
    assert all(abs(est[t] - exact[t]) <= n / 1000 for t in est)

    days = posts.withColumn("day", analytics.post_day())
    approx = {r.day: r.est for r in sketches.approx_distinct_per_day(days, "day", "author_id").collect()}
    truth = {r.day: r.c for r in days.filter("day is not null").groupBy("day").agg(F.count_distinct("author_id").alias("c")).collect()}
    assert set(approx) == set(truth)
    assert all(abs(approx[d] - truth[d]) <= 0.05 * truth[d] for d in truth)


def test_quantiles_rank_error(spark, small):
    from trackflow.operators.views import display_rows

    display = display_rows(fact_from_history(spark, small))
    q = sketches.approx_quantiles(display, ["energy", "duration_s"]).collect()
    for metric in ["energy", "duration_s"]:
        values = sorted(r[0] for r in display.select(metric).collect() if r[0] is not None)
        for r in (x for x in q if x.metric == metric):
            at_or_below = sum(v <= r.value for v in values) / len(values)
            below = sum(v < r.value for v in values) / len(values)
            assert at_or_below >= r.q - 0.01 and below <= r.q + 0.01


def test_sample_size_bound(spark, small):
    fact = fact_from_history(spark, small)
    n = fact.count()
    k = sketches.bernoulli_sample(fact, 0.2, seed=3).count()
    assert abs(k - 0.2 * n) <= 4 * (n * 0.2 * 0.8) ** 0.5


def test_top_accounts_and_hashtags(spark, small):
    from trackflow.sources.posts import nowplaying_posts

    posts = nowplaying_posts(landed.read_posts(spark, small)).cache()
    top = analytics.top_posting_accounts(posts).collect()
    counts = collections.Counter(r.author_id for r in posts.select("author_id").collect())
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    assert [(r.author_id, r.posts) for r in top] == ranked
    assert abs(top[0].share - ranked[0][1] / sum(counts.values())) < 1e-12
    tags = {r.tag: r.posts for r in analytics.hashtag_counts(posts).collect()}
    assert "nowplaying" not in tags and all(t == t.lower() for t in tags)


def test_components_of_a_chain_and_of_stars(spark, monkeypatch):
    rounds, large_star = [], graph._large_star
    monkeypatch.setattr(graph, "_large_star", lambda edges: rounds.append(1) or large_star(edges))
    nodes = spark.range(0, 40).withColumnRenamed("id", "node")
    stars = [(1, 5), (6, 1), (9, 1), (20, 21), (21, 20), (30, 30), (None, 3)]
    got = graph.connected_components(nodes, spark.createDataFrame(stars, "u long, v long"))
    assert {r.node: r.component for r in got.collect()} == {n: {5: 1, 6: 1, 9: 1, 21: 20}.get(n, n) for n in range(40)}
    assert not rounds  # stars around their smallest node are finished
    chain = spark.createDataFrame([(i + 1, i) for i in range(10, 30)], "u long, v long")
    got = graph.connected_components(nodes, chain)
    assert {r.node: r.component for r in got.collect()} == {n: 10 if 10 <= n <= 30 else n for n in range(40)}
