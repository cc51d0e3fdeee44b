"""The dashboard's queries as DataFrame operators: display projection, search, sort, paging,
column choice, top-k and chart series.

Only a page or the top k rows ever need to be small; everything before that stays
distributed. Global row numbers are assigned from a range-partitioned sort with
per-partition offsets, never by pulling all rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackflow.functions.artists import unpack_artist_text
from trackflow.functions.display import (
    duration_seconds,
    format_date,
    percent_scale,
    plain_number,
    round_metric,
    short_label,
)
from trackflow.schemas import (
    CHART_METRICS,
    DEFAULT_SHOWN,
    DISPLAY,
    DISPLAY_COLUMNS,
    FIXED_DISPLAY,
    OPTIONAL_DISPLAY,
    PERCENT_FEATURES,
)
from trackflow.session import shared_dir

PAGE_SIZES = (10, 25, 50, 100)
TOP_K_SIZES = (5, 10, 15, 20)
RANK_KEYS = ("id_tweet", *CHART_METRICS)
#: The stored post time, which sorts below the whole seconds that ``created_at`` shows.
INSTANT = "created_instant"
#: Pages that end after this row are cut from a distributed sort, not from one task's top rows.
TOP_ROWS = 10_000


def display_rows(fact: DataFrame, with_instant: bool = False) -> DataFrame:
    """The 19 display columns: dates formatted, braces removed, features scaled and rounded.

    ``with_instant`` adds the stored post time, which sorting by ``created_at`` needs; the
    sorted results leave it out again.
    """
    cols: dict[str, Column] = {
        "id_tweet": F.col("id_tweet"),
        "created_at": format_date("created_at"),
        "url_tweet": F.col("url_tweet"),
        "name": F.col("name"),
        "artists_name": unpack_artist_text("artists_name"),
        "popularity": F.col("popularity"),
        "key": F.col("key"),
        "loudness": round_metric("loudness"),
        "tempo": round_metric("tempo"),
        "duration_s": duration_seconds("duration_ms"),
        "time_signature": F.col("time_signature"),
        "mode": F.bround(F.col("mode").cast("double"), 0).cast("int"),
    }
    for feature in PERCENT_FEATURES:
        cols[feature] = percent_scale(feature)
    instant = [F.col("created_at").alias(INSTANT)] if with_instant else []
    return fact.select(*[cols[f.name].cast(f.dataType).alias(f.name) for f in DISPLAY.fields], *instant)


def _shown(display: DataFrame) -> list[str]:
    return [c for c in display.columns if c != INSTANT]


def choose_columns(display: DataFrame, shown: Sequence[str] = DEFAULT_SHOWN) -> DataFrame:
    """The five fixed columns and the chosen optional ones, in display order."""
    unknown = sorted(set(shown) - set(OPTIONAL_DISPLAY))
    if unknown:
        raise ValueError(f"unknown display columns: {unknown}; choose from {OPTIONAL_DISPLAY}")
    keep = [c for c in OPTIONAL_DISPLAY if c in set(shown)]
    extra = [c for c in display.columns if c not in DISPLAY_COLUMNS]
    return display.select(*extra, *FIXED_DISPLAY, *keep)


def _search_text(display: DataFrame) -> Column:
    """All 19 display values as text joined by single spaces; nulls as empty text."""
    parts = []
    for field in DISPLAY.fields:
        c = F.col(field.name)
        text = plain_number(c) if field.dataType.simpleString() == "double" else c.cast("string")
        parts.append(F.coalesce(text, F.lit("")))
    return F.lower(F.concat_ws(" ", *parts))


def search_predicate(display: DataFrame, text: str | None) -> Column:
    """True for rows holding every word of ``text`` somewhere, ignoring case."""
    words = (text or "").split()
    if not words:
        return F.lit(True)
    hay = _search_text(display)
    pred = F.lit(True)
    for word in words:
        pred = pred & hay.contains(F.lower(F.lit(word)))
    return pred


def search_rows(display: DataFrame, text: str | None) -> DataFrame:
    """Rows in which every word of ``text`` occurs, hidden columns included."""
    return display.filter(search_predicate(display, text))


def _normalize_keys(keys: Sequence[tuple[str, str]] | None) -> list[tuple[str, bool]]:
    keys = list(keys or [("id_tweet", "desc")])
    out = []
    for column, direction in keys:
        if column not in DISPLAY_COLUMNS:
            raise ValueError(f"cannot sort on {column!r}")
        d = direction.lower()
        if d not in ("asc", "desc"):
            raise ValueError(f"direction must be asc or desc, not {direction!r}")
        out.append((column, d == "asc"))
    return out


def sort_columns(keys: Sequence[tuple[str, str]] | None) -> list[Column]:
    """Sort expressions: nulls last either way, dates by instant, ties by id in the first direction."""
    norm = _normalize_keys(keys)
    exprs = []
    for column, ascending in norm:
        c = F.col(INSTANT if column == "created_at" else column)
        exprs.append(c.asc_nulls_last() if ascending else c.desc_nulls_last())
    first_ascending = norm[0][1]
    exprs.append(F.col("id_tweet").asc_nulls_last() if first_ascending else F.col("id_tweet").desc_nulls_last())
    return exprs


def number_rows(df: DataFrame, order: list[Column], out: str = "row_no") -> DataFrame:
    """A 1-based global position for every row under ``order``, computed without one big task.

    The sort range-partitions the rows; the sorted rows are checkpointed so the partition
    layout is fixed, each partition's size is counted (one small row per partition) and the
    running offsets are broadcast back.
    """
    shared_dir(df.sparkSession)
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    numbered = sorted_rows.join(F.broadcast(offsets), "_pid").withColumn(
        out, (F.col("_off") + local + 1).cast("bigint")
    )
    return numbered.drop("_pid", "_mid", "_off")


def sort_rows(display: DataFrame, keys: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Every display row with ``row_no`` 1..N giving its position under ``keys``."""
    numbered = number_rows(display, sort_columns(keys))
    return numbered.select("row_no", *_shown(display))


def page_rows(display: DataFrame, page: int = 1, size: int = 10, keys: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Rows at positions (page-1)*size+1 .. page*size under ``keys``.

    Near pages are planned as a top-k with offset, which holds all rows up to the page in one
    task; pages further back are cut from the numbered rows of a distributed sort.
    """
    if page < 1:
        raise ValueError("page starts at 1")
    if size not in PAGE_SIZES:
        raise ValueError(f"page size must be one of {PAGE_SIZES}")
    order = sort_columns(keys)
    start = (page - 1) * size
    if start + size > TOP_ROWS:
        numbered = number_rows(display, order)
        return numbered.filter(F.col("row_no").between(start + 1, start + size)).select("row_no", *_shown(display))
    window = display.orderBy(*order).offset(start).limit(size)
    position = F.row_number().over(Window.orderBy(*order))
    return window.withColumn("row_no", (position + F.lit(start)).cast("bigint")).select("row_no", *_shown(display))


def top_k(display: DataFrame, by: str = "id_tweet", k: int = 10, direction: str = "desc") -> DataFrame:
    """The first k rows by the id or one metric, with ``position`` 1..k; a top-k, not a sort."""
    if by not in RANK_KEYS:
        raise ValueError(f"rank by one of {RANK_KEYS}")
    if k not in TOP_K_SIZES:
        raise ValueError(f"k must be one of {TOP_K_SIZES}")
    order = sort_columns([(by, direction)])
    first = display.orderBy(*order).limit(k)
    position = F.row_number().over(Window.orderBy(*order)).cast("int")
    return first.withColumn("position", position).select("position", *_shown(display))


def chart_series(top: DataFrame, bars: Sequence[str] = ("popularity",), line: str | None = None) -> DataFrame:
    """Long chart data: one row per ranked row and chosen metric, labelled by short name."""
    bars = list(bars)
    chosen = bars + ([line] if line else [])
    unknown = [m for m in chosen if m not in CHART_METRICS]
    if unknown:
        raise ValueError(f"unknown metrics {unknown}; choose from {CHART_METRICS}")
    if line and line in bars:
        raise ValueError(f"{line!r} cannot be both a bar and the line")
    if len(set(bars)) != len(bars):
        raise ValueError("a metric is chosen twice")
    series = F.array(
        *[
            F.struct(
                F.lit(m).alias("metric"),
                F.lit("line" if m == line else "bar").alias("kind"),
                F.col(m).cast("double").alias("value"),
            )
            for m in chosen
        ]
    )
    return top.select(
        F.col("position").cast("int").alias("position"),
        short_label("name").alias("label"),
        F.inline(series),
    ).select("position", "label", "metric", "kind", "value")


def entry_counts(display: DataFrame, text: str | None = None, page: int = 1, size: int = 10) -> DataFrame:
    """Table size, rows kept by the search and the row range of a page, in one pass."""
    counts = display.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(search_predicate(display, text)).alias("filtered"),
    )
    first = F.lit((page - 1) * size + 1).cast("bigint")
    last = F.least(F.lit(page * size).cast("bigint"), F.col("filtered"))
    shown = first <= F.col("filtered")
    return counts.select(
        "total",
        "filtered",
        F.when(shown, first).otherwise(F.lit(0)).cast("bigint").alias("first"),
        F.when(shown, last).otherwise(F.lit(0)).cast("bigint").alias("last"),
    )
