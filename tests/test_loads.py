"""What each load changed, metrics after it, rematching, sessions and charts, against DuckDB SQL and small cases."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from trackflow.operators.changes import metrics_by_load, table_changes
from trackflow.operators.enrich import feature_dimension, rematch_fact
from trackflow.operators.listening import listening_sessions, weekly_song_chart
from trackflow.plans import audits, history
from trackflow.schemas import FACT_COLUMNS, TYPED_LINE
from trackflow.sources import landed

POSTS = "id bigint, author_id string, created_at string"
MATCHED = "id_tweet bigint, id_track string"


def _plain(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_plain(v) for v in value)
    return value.replace(tzinfo=None) if getattr(value, "tzinfo", None) else value


@pytest.mark.parametrize("job, sql", [
    (history.fact_table_changes_job, history.TABLE_CHANGES_SQL),
    (history.global_metrics_by_load_job, history.METRICS_BY_LOAD_SQL),
    (audits.listening_sessions_job, audits.LISTENING_SESSIONS_SQL),
    (audits.weekly_song_chart_job, audits.WEEKLY_SONG_CHART_SQL),
])
def test_job_equals_sql(spark, small, job, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in ("posts", "tracks", "fact_history"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{small}/{table}.parquet'")
    expected = sorted((_plain(r) for r in con.execute(sql).fetchall()), key=repr)
    assert sorted((_plain(tuple(r)) for r in job(spark, small).collect()), key=repr) == expected


def _lines(spark, *rows):
    """Typed lines of (batch, line_no, id_tweet, id_track, popularity)."""
    given = spark.createDataFrame(rows, "batch string, line_no int, id_tweet bigint, id_track string, popularity int")
    return given.select(*[F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in TYPED_LINE])


def test_changes_and_metrics_of_reloaded_posts(spark):
    lines = _lines(
        spark,
        ("1", 1, 7, "a", 10), ("1", 2, 7, "a", 20), ("1", 3, 8, "a", None),  # two lines of one post: the last counts
        ("2", 1, 7, "a", 20),  # equal values
        ("3", 1, 7, "b", None), ("4", 1, 7, "a", 20), ("4", 2, 8, None, None),  # there and back again
    )
    changes = {(r.batch, r.id_tweet): (r.kind, r.changed) for r in table_changes(lines).collect()}
    assert changes == {
        ("1", 7): ("insert", []), ("1", 8): ("insert", []), ("3", 7): ("update", ["id_track", "popularity"]),
        ("4", 7): ("update", ["id_track", "popularity"]), ("4", 8): ("update", ["id_track"]),
    }
    metrics = [(r.batch, r.posts, r.tracks, r.avg_popularity) for r in metrics_by_load(lines).orderBy("batch").collect()]
    assert metrics == [("1", 2, 1, 20.0), ("2", 2, 1, 20.0), ("3", 2, 2, None), ("4", 2, 1, 20.0)]
    assert table_changes(lines.limit(0)).count() == metrics_by_load(lines.limit(0)).count() == 0


def test_changes_after_a_stamp(spark, small):
    every = history.fact_table_changes_job(spark, small)
    middle = sorted(r.batch for r in every.select("batch").distinct().collect())[10]
    later = history.fact_table_changes_job(spark, small, after=middle)
    assert later.count() == every.filter(F.col("batch") > middle).count() > 0


def test_rematch_replaces_wrong_tracks_once(spark, small):
    fact = history.fact_from_history(spark, small)
    tracks, dimension = landed.read_tracks(spark, small), feature_dimension(landed.read_feature_responses(spark, small))
    once = rematch_fact(fact, tracks, dimension).checkpoint()
    wrong = ~F.col("id_track").eqNullSafe(F.col("old_id_track"))
    assert once.count() == fact.count() and once.filter(wrong).count() > 0
    kept = once.filter(~wrong).select(*FACT_COLUMNS)
    assert kept.exceptAll(fact).isEmpty()
    names = once.filter(wrong).join(tracks.select("id_track", F.col("name").alias("title"), F.col("popularity").alias("now")), "id_track")
    assert names.filter("name = title AND popularity <=> now").count() == once.filter(wrong).count()
    features = once.filter(wrong).join(dimension.select(F.col("id").alias("id_track"), F.col("tempo").cast("float").alias("t")), "id_track", "left")
    assert features.filter("NOT tempo <=> t").isEmpty()
    twice = rematch_fact(once.select(*FACT_COLUMNS), tracks, dimension)
    assert twice.filter(wrong).isEmpty()


def test_sessions_end_after_more_than_the_pause(spark):
    times = {1: "10:00:00.000", 3: "10:30:00.000", 2: "10:30:00.000", 4: "11:00:00.001", 5: "11:10:00.000"}
    rows = [(i, "x", f"2024-01-01T{t}Z") for i, t in times.items()] + [(6, "x", "no time"), (7, "y", "2024-01-01T10:00:00.000Z")]
    matched = spark.createDataFrame([(1, "b"), (2, "a"), (3, "b"), (5, "b")], MATCHED)
    got = listening_sessions(spark.createDataFrame(rows, POSTS), matched).orderBy("author_id", "started_at").collect()
    assert [(r.author_id, r.posts, r.tracks) for r in got] == [("x", 3, ["b", "a", "b"]), ("x", 2, ["b"]), ("y", 1, [])]


def test_chart_joins_versions_and_remembers_positions(spark):
    tracks = spark.createDataFrame(
        [("a", "Sun", [("1", "X")]), ("b", "Sun", [("1", "X")]), ("c", "Sun", [("2", "Y")])],
        "id_track string, name string, artists array<struct<id:string,name:string>>",
    )
    played = [("2024-01-01", "b"), ("2024-01-07", "a"), ("2024-01-02", "c"), ("2024-01-08", "c"), ("2024-01-22", "b"), ("2024-01-22", "c")]
    posts = spark.createDataFrame([(i, "x", f"{day}T00:00:00.000Z") for i, (day, _) in enumerate(played)], POSTS)
    matched = spark.createDataFrame([(i, track) for i, (_, track) in enumerate(played)], MATCHED)
    got = [(str(r.week), *r[1:3], *r[4:]) for r in weekly_song_chart(posts, matched, tracks).orderBy("week", "position").collect()]
    assert got == [
        ("2024-01-01", 1, "a", 2, None, 1, 1), ("2024-01-01", 2, "c", 1, None, 2, 1), ("2024-01-08", 1, "c", 1, 2, 1, 2),
        ("2024-01-22", 1, "a", 1, None, 1, 2), ("2024-01-22", 2, "c", 1, None, 1, 3),
    ]
    assert weekly_song_chart(posts, matched, tracks, k=1).count() == 3
