"""Display projection, search, sort, paging, top-k and chart series."""

from __future__ import annotations

import math

import pytest

from trackflow.operators.views import (
    chart_series,
    choose_columns,
    display_rows,
    entry_counts,
    page_rows,
    search_rows,
    sort_rows,
    top_k,
)
from trackflow.plans.history import fact_from_history
from trackflow.schemas import CHART_METRICS, DISPLAY_COLUMNS, FACT


@pytest.fixture(scope="module")
def display(spark, small):
    return display_rows(fact_from_history(spark, small)).cache()


def test_display_golden_values(spark):
    import datetime as dt

    row = (
        1, "x", dt.datetime(2022, 6, 5, 4, 57, 8, 999000), "u", "t", "Wang Dang Doodle", 7, "{a}", "{a{b},c}",
        0.516, 0.36, 1, -11.264, 0.03, 0.5, 0.0, 0.1, 0.2, 127.176, 2500, 4, 1.0,
    )
    other = (2, *row[1:19], 3500, 4, 0.0)
    d = {r.id_tweet: r for r in display_rows(spark.createDataFrame([row, other], FACT)).collect()}
    r = d[1]
    assert r.created_at == "06/05/2022 04:57:08"
    assert r.artists_name == "ab,c"
    assert (r.danceability, r.energy, r.speechiness) == (51.6, 36.0, 3.0)
    assert (r.loudness, r.tempo) == (-11.264, 127.176)
    assert (d[1].duration_s, d[2].duration_s) == (2, 4)
    assert (d[1].mode, d[2].mode) == (1, 0)


def test_pages_cover_sorted_rows_once(display):
    total = display.count()
    keys = [("energy", "desc"), ("name", "asc")]
    full = [r.id_tweet for r in sort_rows(display, keys).orderBy("row_no").collect()]
    seen = []
    for page in range(1, math.ceil(total / 100) + 1):
        rows = page_rows(display, page, 100, keys).orderBy("row_no").collect()
        assert [r.row_no for r in rows] == list(range((page - 1) * 100 + 1, (page - 1) * 100 + 1 + len(rows)))
        seen += [r.id_tweet for r in rows]
    assert seen == full and len(set(seen)) == total


def test_nulls_last_and_id_tie_break(display):
    rows = sort_rows(display, [("danceability", "asc")]).orderBy("row_no").collect()
    values = [r.danceability for r in rows]
    non_null = [v for v in values if v is not None]
    assert values[: len(non_null)] == sorted(non_null)
    assert all(v is None for v in values[len(non_null):])
    for a, b in zip(rows, rows[1:]):
        if a.danceability == b.danceability:
            assert a.id_tweet < b.id_tweet


@pytest.mark.parametrize("by", ["id_tweet", *CHART_METRICS])
def test_top_k_equals_first_page(display, by):
    top = [r.id_tweet for r in top_k(display, by, 10, "desc").orderBy("position").collect()]
    page = [r.id_tweet for r in page_rows(display, 1, 10, [(by, "desc")]).orderBy("row_no").collect()]
    assert top == page


def test_search_words_anywhere_ignoring_case(display):
    hits = search_rows(display, "NEON harbor").collect()
    assert hits
    for r in hits:
        text = " ".join("" if v is None else str(v) for v in r).lower()
        assert "neon" in text and "harbor" in text
    assert search_rows(display, "   ").count() == display.count()


def test_search_numbers_as_plain_decimals(spark):
    import datetime as dt

    row = (5, "x", dt.datetime(2022, 6, 5), "u", "t", "N", 97, "{a}", "{a}",
           0.516, 0.00001, 1, -11.264, 0.03, 0.5, 0.0, 0.1, 0.2, 127.0, 2500, 4, 1.0)
    d = display_rows(spark.createDataFrame([row], FACT))
    assert search_rows(d, "51.6 -11.264 97 127").count() == 1
    assert search_rows(d, "e-").count() == 0


def test_choose_columns_order_and_validation(display):
    out = choose_columns(display, ["energy", "popularity"])
    assert out.columns == ["id_tweet", "created_at", "url_tweet", "name", "artists_name", "popularity", "energy"]
    with pytest.raises(ValueError):
        choose_columns(display, ["nope"])


def test_chart_series_shape_and_validation(display):
    top = top_k(display)
    out = chart_series(top, ["popularity", "energy"], "valence").collect()
    assert len(out) == 30
    assert {r.kind for r in out if r.metric == "valence"} == {"line"}
    assert all(r.label.endswith("...") for r in out if r.label is not None)
    with pytest.raises(ValueError):
        chart_series(top, ["energy"], "energy")


def test_entry_counts(display):
    r = entry_counts(display, "harbor", 1, 10).first()
    assert r.total == display.count()
    assert r.filtered == search_rows(display, "harbor").count()
    assert (r.first, r.last) == ((1, min(10, r.filtered)) if r.filtered else (0, 0))
    far = entry_counts(display, "harbor", 10_000, 10).first()
    assert (far.first, far.last) == (0, 0)


def test_display_columns(display):
    assert display.columns == DISPLAY_COLUMNS


def test_unpack_pairs_handles_empty_and_short_lists(spark):
    from trackflow.functions.artists import unpack_pairs

    df = spark.createDataFrame([("{a,b}", "{A}"), ("{}", "{}"), (None, None)], "i string, n string")
    got = [r.p for r in df.select(unpack_pairs("i", "n").alias("p")).collect()]
    assert [[(x.id, x.name) for x in p] if p is not None else None for p in got] == [[("a", "A"), ("b", None)], [], None]


def test_post_times_sort_below_seconds_and_deep_pages_agree(spark, monkeypatch):
    import datetime as dt

    from trackflow.operators import views

    start = dt.datetime(2022, 6, 5, 4, 57, 8)
    # Posts of one second, each later one with a smaller id.
    rows = [{"id_tweet": 100 - i, "created_at": start + dt.timedelta(milliseconds=i)} for i in range(60)]
    d = display_rows(spark.createDataFrame(rows, FACT), with_instant=True)
    by_time = [("created_at", "asc")]
    assert [r.id_tweet for r in sort_rows(d, by_time).orderBy("row_no").collect()] == list(range(100, 40, -1))
    near = page_rows(d, 2, 25, by_time).orderBy("row_no").collect()
    monkeypatch.setattr(views, "TOP_ROWS", 0)
    deep = page_rows(d, 2, 25, by_time).orderBy("row_no").collect()
    assert near == deep and [r.id_tweet for r in deep] == list(range(75, 50, -1))
    assert page_rows(d, 9, 25, by_time).count() == 0
