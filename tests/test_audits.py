"""Audit and report jobs against brute-force versions computed with pandas."""

from __future__ import annotations

import collections
import datetime as dt
import json

import pandas as pd
import pyarrow.parquet as pq
import pytest

from trackflow.plans import audits, history, ingest


def _table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pandas()


def _iso(s):
    try:
        return dt.datetime.strptime(s, "%Y-%m-%dT%H:%M:%S.%fZ") if isinstance(s, str) and s.endswith("Z") and "T" in s else None
    except ValueError:
        return None


def test_dedup_posts(spark, small):
    posts = _table(small, "posts")
    posts["iid"] = posts["id"].astype("int64")
    got = {r.id: r for r in ingest.dedup_posts_job(spark, small).collect()}
    assert len(got) == posts["iid"].nunique()
    for iid, g in posts.groupby("iid"):
        r = got[iid]
        assert (r.n_rows, r.n_pages, r.first_page_id) == (len(g), g["page_id"].nunique(), g["page_id"].min())


def test_fetch_status_summary(spark, small):
    pages = _table(small, "post_pages")
    posts = _table(small, "posts")
    pages["day"] = pages["fetched_at"].dt.tz_convert("UTC").dt.date
    joined = posts.merge(pages[["page_id", "day", "fetched_at"]], on="page_id")
    joined["created"] = [_iso(s) for s in joined["created_at"]]
    expected = {}
    for day, g in pages.groupby("day"):
        d = joined[joined["day"] == day]
        late = {
            i for i, c, f in zip(d["id"], d["created"], d["fetched_at"])
            if c is not None and pd.Timestamp(c, tz="UTC") < f - pd.Timedelta(hours=1)
        }
        expected[day] = (len(g), int((g["status"] != 200).sum()), int(g["next_token"].notna().sum()),
                         len(d), d["id"].nunique(), len(late))
    got = {r.day: (r.fetches, r.failed, r.truncated, r.post_rows, r.distinct_posts, r.late_posts)
           for r in audits.fetch_status_summary_job(spark, small).collect()}
    assert got == expected


def test_feature_coverage_and_duplicate_audit(spark, small):
    lines = history.typed_lines(spark, small).toPandas()
    cov = {r.batch: r for r in audits.feature_coverage_by_batch_job(spark, small).collect()}
    for batch, g in lines.groupby("batch"):
        r = cov[batch]
        missing = g[g["danceability"].isna()]["id_tweet"].nunique()
        assert (r.lines, r.distinct_posts, r.no_feature_posts) == (len(g), g["id_tweet"].nunique(), missing)
    audit = {r.batch: r for r in audits.history_duplicate_audit_job(spark, small).collect()}
    raw = _table(small, "fact_history")
    assert set(audit) == set(raw["batch"])
    first = lines.groupby("id_tweet")["batch"].min()
    for batch, g in lines.groupby("batch"):
        ids = set(g["id_tweet"])
        assert audit[batch].reloaded_ids == sum(1 for i in ids if first[i] < batch)
        assert audit[batch].lines == len(g)
    bad = raw.groupby("batch").size() - lines.groupby("batch").size().reindex(raw["batch"].unique(), fill_value=0)
    assert all(audit[b].bad_lines == n for b, n in bad.items())


def test_top_artists_and_missing_features(spark, small):
    matched = ingest.match_tracks_job(spark, small).toPandas()
    tracks = _table(small, "tracks")
    credits = collections.defaultdict(set)
    names = {}
    for t in sorted(tracks.itertuples(), key=lambda t: t.id_track):
        for a in t.artists:
            credits[t.id_track].add(a["id"])
            names.setdefault(a["id"], a["name"])
    counts = collections.Counter()
    for tid in matched["id_track"]:
        for a in credits[tid]:
            counts[a] += 1
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = [(r.artist_id, r.artist_name, r.posts) for r in audits.top_artists_by_mentions_job(spark, small).collect()]
    assert got == [(a, names[a], n) for a, n in ranked]

    feats = _table(small, "feature_responses")
    have, asked, good = set(), collections.defaultdict(list), set()
    for f in feats.itertuples():
        try:
            body = json.loads(f.body) if f.status == 200 else None
        except ValueError:
            body = None
        ok = body is not None
        for i in f.ids.split(","):
            asked[i].append(ok)
        if ok:
            have |= {e["id"] for e in (body.get("audio_features") or []) if e}
    per_track = matched.groupby("id_track")["id_tweet"].nunique()
    expected = {t: (int(n), t in asked, t in asked and not any(asked[t])) for t, n in per_track.items() if t not in have}
    got = {r.id_track: (r.posts, r.requested, r.failed_only) for r in audits.missing_feature_tracks_job(spark, small).collect()}
    assert got == expected


@pytest.mark.parametrize("metric", ["danceability", "energy"])
def test_artist_averages(spark, small, metric):
    fact = history.fact_from_history(spark, small).toPandas()
    rows = collections.defaultdict(list)
    for r in fact.itertuples():
        ids = r.artists_id.strip("{}").split(",") if r.artists_id not in (None, "{}") else []
        for a in dict.fromkeys(ids):
            rows[a].append(getattr(r, metric))
    got = {r.artist_id: (r.posts, getattr(r, f"avg_{metric}")) for r in audits.artist_feature_averages_job(spark, small).collect()}
    assert set(got) == set(rows)
    for a, values in rows.items():
        vals = [float(v) for v in values if v is not None and v == v]
        assert got[a][0] == len(values)
        if vals:
            assert abs(got[a][1] - sum(vals) / len(vals)) < 1e-6
        else:
            assert got[a][1] is None


def test_artist_weekly_mentions(spark, small):
    matched = ingest.match_tracks_job(spark, small).toPandas()
    posts = _table(small, "posts")
    created = {int(i): _iso(c) for i, c in zip(posts["id"], posts["created_at"])}
    tracks = _table(small, "tracks")
    credits = {t.id_track: {a["id"] for a in t.artists if a["id"] is not None} for t in tracks.itertuples()}
    counts = collections.Counter()
    for pid, tid in zip(matched["id_tweet"], matched["id_track"]):
        c = created.get(int(pid))
        if c is None:
            continue
        week = (c - dt.timedelta(days=c.weekday())).date()
        for a in credits[tid]:
            counts[(a, week)] += 1
    got = {(r.artist_id, r.week): (r.posts, r.previous_posts, r.change)
           for r in audits.artist_weekly_mentions_job(spark, small).collect()}
    expected = {}
    for (a, week), n in counts.items():
        prev = counts.get((a, week - dt.timedelta(days=7)), 0)
        expected[(a, week)] = (n, prev, n - prev)
    assert got == expected
