"""The batch job against a plain-Python version of all its steps, and the ways to feed and extend it."""

from __future__ import annotations

import datetime as dt
import json
import re
import struct

import pyarrow.parquet as pq
import pytest
from test_matching import _brute_force

from trackflow.operators.analytics import popularity_periods
from trackflow.operators.enrich import enrich_from_searches, enrich_posts
from trackflow.operators.lookups import recorded_batched, recorded_each
from trackflow.operators.tables import high_water_mark, merge_tables
from trackflow.plans import ingest
from trackflow.plans.raw_pages import load_page_documents
from trackflow.plans.runs import catch_up, read_table, start_table
from trackflow.schemas import FACT, FACT_COLUMNS, FACT_HISTORY, FEATURE_NAMES, FEATURE_RESPONSES, POST_PAGES, POSTS, SEARCH_RESPONSES, TRACKS

KINDS = ("hashtags", "cashtags", "mentions", "urls")
TAGGED = {"hashtags": [{"start": 0, "end": 11, "tag": "NowPlaying"}]}


def _phrase(post: dict) -> str:
    text = post["text"]
    spans = [(s["start"], s["end"]) for k in KINDS for s in (post["entities"] or {}).get(k) or []]
    for start, end in sorted(spans, reverse=True):
        text = text[:start] + text[end + 1 :]
    return re.sub("[^A-Za-z0-9]+", " ", "".join(c for c in text if ord(c) < 128))


def _float(value):
    return None if value is None else struct.unpack("f", struct.pack("f", value))[0]


def _time(text: str | None):
    exact = re.fullmatch(r"[0-9]{4}(-[0-9]{2}){2}T([0-9]{2}:){2}[0-9]{2}[.][0-9]{3}Z", text or "")
    return dt.datetime.fromisoformat(text[:-1]) if exact else None


def _enriched(root: str) -> dict[int, tuple]:
    posts = {}
    for p in pq.read_table(f"{root}/posts.parquet").to_pylist():
        if any((h["tag"] or "").lower() == "nowplaying" for h in (p["entities"] or {}).get("hashtags") or []):
            posts[int(p["id"])] = p
    catalog = pq.read_table(f"{root}/tracks.parquet").to_pylist()
    tracks = {t["id_track"]: t for t in catalog}
    known = {}
    for r in sorted(pq.read_table(f"{root}/feature_responses.parquet").to_pylist(), key=lambda r: (r["requested_at"], r["response_id"])):
        try:
            elements = json.loads(r["body"])["audio_features"] if r["status"] == 200 else []
        except ValueError:
            elements = []
        known.update({e["id"]: e for e in elements if e})
    out = {}
    phrases = {i: _phrase(p) for i, p in posts.items()}
    for i, (track_id, _) in _brute_force(phrases, catalog).items():
        t, f, made = tracks[track_id], known.get(track_id, {}), posts[i]["created_at"]
        row = {
            "id_tweet": i, "text_tweet": phrases[i], "created_at": _time(made),
            "url_tweet": "https://twitter.com/author/status/" + posts[i]["id"], "id_track": track_id, "name": t["name"],
            "popularity": t["popularity"], "artists_id": "{" + ",".join(a["id"] for a in t["artists"]) + "}",
            "artists_name": "{" + ",".join(a["name"].replace(",", " ") for a in t["artists"]) + "}",
        }
        whole = ("key", "duration_ms", "time_signature")
        row |= {n: f.get(n) if n in whole else _float(f.get(n)) for n in FEATURE_NAMES}
        out[i] = tuple(row[c] for c in FACT_COLUMNS)
    return out


def test_batch_job_equals_plain_python(spark, data_root):
    root = f"{data_root}/sf0.001"
    got = {r.id_tweet: tuple(r) for r in ingest.enrich_posts_batch_job(spark, root).collect()}
    expected = _enriched(root)
    assert got and got.keys() == expected.keys()
    assert [(got[i], expected[i]) for i in got if got[i] != expected[i]] == []


def _post(number: int, page: int, text: str = "#NowPlaying Blue Bolt") -> dict:
    return {"id": str(number), "page_id": page, "text": text, "created_at": "2024-01-01T00:00:00.000Z", "entities": TAGGED}


@pytest.fixture()
def catalog(spark):
    return spark.createDataFrame([{"id_track": "t", "name": "Blue Bolt", "popularity": 5}], TRACKS)


def test_catch_up_takes_each_cursor_from_the_run_before(spark, scratch, catalog):
    # Made-up pages: 1 and 2 in one half-hour, 3 failed, 4 brings a late post, 5 matches nothing new.
    times = {1: (0, 5), 2: (0, 20), 3: (0, 40), 4: (1, 0), 5: (2, 0)}
    pages = [{"page_id": p, "status": 500 if p == 3 else 200, "fetched_at": dt.datetime(2024, 1, 1, *t)} for p, t in times.items()]
    posts = [_post(20, 1), _post(20, 1), _post(22, 2), _post(20, 2), _post(30, 3), _post(21, 4), _post(25, 4), _post(99, 4, "#NowPlaying x"), _post(25, 5), _post(26, 5)]
    spark.createDataFrame(posts, POSTS).write.parquet(f"{scratch}/posts.parquet")
    spark.createDataFrame(pages, POST_PAGES).write.parquet(f"{scratch}/post_pages.parquet")
    spark.createDataFrame([], FEATURE_RESPONSES).write.parquet(f"{scratch}/feature_responses.parquet")
    catalog.write.parquet(f"{scratch}/tracks.parquet")
    history = spark.createDataFrame([{"batch": "20230101000000", "line_no": 1, "id_tweet": "10"}], FACT_HISTORY)
    start_table(spark, history, f"{scratch}/runs")
    expected = {10: "20230101000000", 20: "20240101000000", 22: "20240101000000", 25: "20240101010000", 26: "20240101020000"}
    for _ in range(2):  # repeating the runs changes nothing
        catch_up(spark, scratch, f"{scratch}/runs")
        assert {r.id_tweet: r.batch for r in read_table(spark, f"{scratch}/runs").collect()} == expected


def test_page_documents_load_once_and_bad_ones_are_set_aside(spark, scratch, catalog):
    body = json.dumps({"data": [_post(1, 1), _post(2, 1)], "meta": {"result_count": 2}})
    documents = spark.createDataFrame([(1, body), (2, body[:-1]), (3, '{"meta": {}}'), (4, ""), (5, None)], "page_id long, body string")
    features = spark.createDataFrame([], FEATURE_RESPONSES)
    for _ in range(2):
        table = load_page_documents(spark, documents, catalog, features, scratch, "20240101000000")
        assert sorted(r.id_tweet for r in table.collect()) == [1, 2]
        aside = spark.read.parquet(f"{scratch}/quarantine/20240101000000").collect()
        assert sorted((r.page_id, r.body) for r in aside if r.page_id != 5) == [(2, body[:-1]), (4, "")]


def test_recorded_searches_answer_exact_phrases(spark):
    def answer(*names):
        return json.dumps({"tracks": {"items": [{"id": n, "name": n, "popularity": 1, "artists": [{"id": "a", "name": "A"}]} for n in names]}})

    at = dt.datetime(2024, 1, 1)
    rows = [(1, at, "Blue Bolt", 200, answer("old")), (2, at, "Blue Bolt", 200, answer("new", "other")), (3, at, "Blue Bolt", 500, "failed"),
            (4, at, "blue bolt", 200, answer("wrong")), (5, at, "Sun", 200, answer("sun")), (6, at, "Sun", 200, answer())]
    searches = spark.createDataFrame(rows, SEARCH_RESPONSES)
    posts = spark.createDataFrame([_post(1, 1), _post(2, 1, "#NowPlaying Sun"), _post(3, 1, "#NowPlaying Moon")], POSTS)
    got = enrich_from_searches(posts, searches, spark.createDataFrame([], FEATURE_RESPONSES)).collect()
    assert [(r.id_tweet, r.id_track, r.artists_name, r.energy) for r in got] == [(1, "new", "{A}", None)]
    asked = spark.createDataFrame([(1, "Blue Bolt"), (2, "Blue Bolt"), (3, "Moon")], "id long, phrase string")
    found = {r.id: (r.status, r.body) for r in recorded_each(asked, "phrase", searches).collect()}
    assert found == {1: (500, "failed"), 2: (500, "failed"), 3: (None, None)}


def test_recorded_lists_keep_order_and_gaps(spark):
    ids = spark.createDataFrame([("b",), ("a",), ("c",), ("a",)], "id string")
    known = spark.createDataFrame([("a", 0.5), ("c", None)], "id string, energy float")
    lists = recorded_batched(ids, known, size=2).orderBy("batch_no").collect()
    assert [(r.batch_no, r.ids, r.status) for r in lists] == [(1, "a,b", 200), (2, "c", 200)]
    assert [json.loads(r.body)["audio_features"] for r in lists] == [[{"id": "a", "energy": 0.5}, None], [{"id": "c", "energy": None}]]


def test_popularity_periods(spark):
    day = lambda d, h=0: dt.datetime(2024, 1, d, h)
    seen = [("t", day(1), 5), ("t", day(1, 2), 5), ("t", day(1, 3), 6), ("t", day(2), 6), ("t", day(3), 5), ("t", day(3), 4), ("u", day(1), None), (None, day(1), 1)]
    got = popularity_periods(spark.createDataFrame(seen, "id_track string, at timestamp, popularity int")).orderBy("valid_from").collect()
    assert [tuple(r) for r in got] == [("t", day(1), day(1, 3), 5), ("t", day(1, 3), day(3), 6), ("t", day(3), None, 5)]


def test_merged_tables_and_cursor(spark):
    table = lambda *rows: spark.createDataFrame([{"id_tweet": i, "name": n} for i, n in rows], FACT)
    merged = merge_tables(table((1, "new"), (2, "new")), table((2, "old"), (3, "old")))
    assert sorted((r.id_tweet, r.name) for r in merged.collect()) == [(1, "new"), (2, "new"), (3, "old")]
    assert high_water_mark(merged).first().since_id == 3 and high_water_mark(merged.limit(0)).first().since_id is None
