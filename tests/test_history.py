"""Typing batch lines, the keyed table, the archive and the batch CSV."""

from __future__ import annotations

from pyspark.sql import functions as F

from trackflow.operators.tables import (
    append_rows,
    archive_batches,
    fact_table,
    read_archive,
    read_batch_csv,
    upsert_by_key,
    write_batch_csv,
)
from trackflow.schemas import BATCH_FIELDS, FACT_COLUMNS, FACT_HISTORY
from trackflow.sources.history import quarantine_lines, read_batch_lines


def line(batch, no, **fields):
    base = {f: "" for f in BATCH_FIELDS}
    base.update(
        id_tweet="1700000000000000001", text=" Blue, Bolt ", created_at="2023-10-10 05:32:22.000",
        url_tweet="u", id_track="t1", name='Say "hi", then\nbye', popularity="40", artists_id="{a1}",
        artists_name="{Earth  Wind}", danceability="0.516", energy="1.2e-05", key="5", loudness="-11.264",
        speechiness="0.1", acousticness="0.2", instrumentalness="0", liveness="0.3", valence="0.4",
        tempo="127.176", duration_ms="233812", time_signature="4", mode="1.0",
    )
    base.update(fields)
    return (batch, no, *[base[f] for f in BATCH_FIELDS])


def history_frame(spark, rows):
    return spark.createDataFrame(rows, FACT_HISTORY)


def test_typing_and_quarantine(spark):
    rows = [
        line("20231010060039", 1),
        line("20231010060039", 2, id_tweet="id_tweet", text="text"),  # a repeated header line
        line("20231010060039", 3, id_tweet="1700000000000000002", popularity="n/a"),
        line("20231010060039", 4, id_tweet="1700000000000000003", created_at="2023-02-30 10:00:00"),
        line("20231010060039", 5, id_tweet=""),
        line("20231010060039", 6, id_tweet="1700000000000000004", danceability="", mode=""),
        line("20231010060039", 7, id_tweet="1700000000000000005", created_at="2023-10-10"),
    ]
    hist = history_frame(spark, rows)
    good = {r.line_no: r for r in read_batch_lines(hist).collect()}
    bad = sorted(r.line_no for r in quarantine_lines(hist).collect())
    assert sorted(good) == [1, 6]
    assert bad == [2, 3, 4, 5, 7]
    first = good[1]
    assert first.text_tweet == " Blue, Bolt " and first.energy is not None and abs(first.energy - 1.2e-05) < 1e-12
    assert first.id_tweet == 1700000000000000001
    assert good[6].danceability is None and good[6].mode is None


def test_upsert_latest_batch_wins_and_is_order_free(spark):
    rows = [
        line("20231010060039", 1, popularity="10"),
        line("20231110060039", 3, popularity="30"),
        line("20231110060039", 2, popularity="20"),
        line("20231010060039", 1, id_tweet="1700000000000000009", popularity="5"),
        line("20231010060039", 2, id_tweet="1700000000000000009", popularity="5"),
    ]
    lines = read_batch_lines(history_frame(spark, rows))
    merged = {r.id_tweet: (r.batch, r.popularity) for r in upsert_by_key(lines).collect()}
    assert merged == {1700000000000000001: ("20231110060039", 30), 1700000000000000009: ("20231010060039", 5)}
    reversed_lines = read_batch_lines(history_frame(spark, list(reversed(rows))))
    again = upsert_by_key(reversed_lines.unionByName(lines))
    assert sorted(again.collect()) == sorted(upsert_by_key(lines).collect())


def test_ids_above_two_to_53_stay_apart(spark):
    rows = [line("20231010060039", 1, id_tweet="9007199254740993"), line("20231010060039", 2, id_tweet="9007199254740992")]
    got = sorted(r.id_tweet for r in fact_table(read_batch_lines(history_frame(spark, rows))).collect())
    assert got == [9007199254740992, 9007199254740993]


def test_batch_csv_round_trip(spark, scratch):
    rows = [
        line("20231010060039", 1),
        line("20231010060039", 2, id_tweet="1700000000000000002", text="", name="  edge  ", danceability=""),
    ]
    fact = fact_table(read_batch_lines(history_frame(spark, rows)))
    path = f"{scratch}/batch.csv"
    write_batch_csv(fact, path)
    write_batch_csv(fact, path)  # a rerun replaces the file
    back = read_batch_csv(spark, path)
    expected = fact.withColumn("text_tweet", F.when(F.col("text_tweet") == "", None).otherwise(F.col("text_tweet")))
    assert sorted(back.collect()) == sorted(expected.collect())
    header = spark.read.text(path).first()[0]
    assert header == ",".join(BATCH_FIELDS)


def test_archive_rewrite_replaces_only_its_batch(spark, scratch):
    rows = [line("20231010060039", 1), line("20231110060039", 1, id_tweet="1700000000000000002")]
    lines = read_batch_lines(history_frame(spark, rows))
    root = f"{scratch}/archive"
    archive_batches(lines, root)
    redo = read_batch_lines(history_frame(spark, [line("20231110060039", 1, id_tweet="1700000000000000003")]))
    archive_batches(redo, root)
    got = sorted((r.batch, r.id_tweet) for r in read_archive(spark, root).collect())
    assert got == [("20231010060039", 1700000000000000001), ("20231110060039", 1700000000000000003)]
    only = read_archive(spark, root, "20231101000000", "20231130235959")
    assert [r.batch for r in only.collect()] == ["20231110060039"]
    assert dict(read_archive(spark, root).dtypes)["batch"] == "string"


def test_append_adds_missing_column_at_end(spark):
    rows = [line("20231010060039", 1), line("20231210060039", 1)]
    lines = read_batch_lines(history_frame(spark, rows))
    older = lines.filter("batch < '20231115000000'").drop("mode")
    out = append_rows(older, lines.filter("batch >= '20231115000000'"))
    assert out.columns == older.columns + ["mode"]
    assert out.count() == 2
    assert sorted((r.batch, r.mode) for r in out.collect()) == [("20231010060039", None), ("20231210060039", 1.0)]


def test_load_history_reload_changes_nothing(spark, small):
    from trackflow.plans.history import fact_from_history, typed_lines

    lines = typed_lines(spark, small)
    once = fact_from_history(spark, small)
    twice = fact_table(lines.unionByName(lines))
    assert once.count() == lines.select("id_tweet").distinct().count()
    assert sorted(once.collect()) == sorted(twice.select(*FACT_COLUMNS).collect())
