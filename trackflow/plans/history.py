"""Jobs over the archived batch lines: typing, quarantine, the keyed fact table and its archive.

Each is a function of (spark, root), ``root`` holding ``fact_history.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.operators import buckets
from trackflow.operators.changes import AVERAGED, metrics_by_load, read_changes, table_changes, write_changes
from trackflow.operators.enrich import feature_dimension, rematch_fact
from trackflow.operators.tables import (
    append_rows,
    archive_batches,
    fact_table,
    high_water_mark,
    read_archive,
    read_batch_csv,
    upsert_by_key,
    write_batch_csv,
)
from trackflow.schemas import BATCH_FIELDS, FACT_COLUMNS
from trackflow.session import run_dir, use_utc
from trackflow.sources import landed
from trackflow.sources.history import quarantine_lines, read_batch_lines

# Default stamp range of a replay: November 2023.
REPLAY_FIRST = "20231101000000"
REPLAY_LAST = "20231130235959"
# Loads from this stamp on are merged into the bucketed table that the earlier ones fill.
MERGED_FROM = "20231230000000"
# Batches before this stamp were written before the mode column existed.
MODE_ADDED = "20231115000000"


def history_lines(spark: SparkSession, root: str) -> DataFrame:
    return landed.read_fact_history(use_utc(spark), root)


def typed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Good batch lines typed to the fact schema, with batch and line number."""
    return read_batch_lines(history_lines(spark, root))


def fact_from_history(spark: SparkSession, root: str) -> DataFrame:
    """The keyed fact table resolved from all archived lines (lazy, nothing written)."""
    return fact_table(typed_lines(spark, root))


def read_batch_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """Every good archived line typed by position; bad lines written to a quarantine."""
    out = run_dir(spark, "read_batch_csv")
    history = history_lines(spark, root)
    quarantine_lines(history).write.mode("overwrite").parquet(f"{out}/quarantine")
    return read_batch_lines(history)


def load_history(spark: SparkSession, history: DataFrame, out: str) -> DataFrame:
    """Type all lines, quarantine bad ones, write the keyed table; returns the table read back."""
    quarantine_lines(history).write.mode("overwrite").parquet(f"{out}/quarantine")
    fact_table(read_batch_lines(history)).repartition("id_tweet").write.mode("overwrite").parquet(f"{out}/table")
    return spark.read.parquet(f"{out}/table").select(*FACT_COLUMNS)


def load_history_table_job(spark: SparkSession, root: str) -> DataFrame:
    """All archived batch lines loaded into the keyed fact table: latest batch wins per post id."""
    return load_history(spark, history_lines(spark, root), run_dir(spark, "load_history_table"))


def reload_history_batches_job(spark: SparkSession, root: str, first: str = REPLAY_FIRST, last: str = REPLAY_LAST) -> DataFrame:
    """The fact table rebuilt from the archive partitions inside a stamp range only.

    The lines are first archived by stamp; the replay then reads only the partitions in the
    range, so lines outside it have no effect.
    """
    out = run_dir(spark, "reload_history_batches")
    history = history_lines(spark, root)
    raw_archive = f"{out}/raw_archive"
    history.hint("rebalance", "batch").write.mode("overwrite").partitionBy("batch").parquet(raw_archive)
    in_range = spark.read.schema(history.schema).option("basePath", raw_archive).parquet(raw_archive).filter(
        (F.col("batch") >= F.lit(first)) & (F.col("batch") <= F.lit(last))
    )
    return load_history(spark, in_range, f"{out}/replay")


def upsert_by_key_job(spark: SparkSession, root: str) -> DataFrame:
    """All typed batches merged by post id, with the stamp each row came from; written keyed."""
    out = run_dir(spark, "upsert_by_key")
    merged = upsert_by_key(typed_lines(spark, root))
    merged.repartition("id_tweet").write.mode("overwrite").parquet(f"{out}/table")
    return spark.read.parquet(f"{out}/table").select(*FACT_COLUMNS, "batch")


def bucketed_fact_table_job(spark: SparkSession, root: str, split: str = MERGED_FROM) -> DataFrame:
    """The fact table in buckets by post id: loads before ``split`` fill it, and the later ones rewrite only their buckets."""
    path = f"{run_dir(spark, 'bucketed_fact_table')}/table"
    lines = typed_lines(spark, root)
    buckets.create_table(spark, path)
    buckets.merge_batches(lines.filter(F.col("batch") < F.lit(split)), path)
    buckets.merge_batches(lines.filter(F.col("batch") >= F.lit(split)), path)
    return buckets.read_table(spark, path).select(*FACT_COLUMNS)


def archive_batch_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed lines kept under one partition per batch stamp, read back from the archive."""
    out = run_dir(spark, "archive_batch")
    archive_batches(typed_lines(spark, root), f"{out}/archive")
    return read_archive(spark, f"{out}/archive")


def append_batches_job(spark: SparkSession, root: str, split: str = MODE_ADDED) -> DataFrame:
    """Batches before ``split`` (written without mode) unioned by name with the later ones."""
    lines = typed_lines(spark, root)
    older = lines.filter(F.col("batch") < F.lit(split)).drop("mode")
    newer = lines.filter(F.col("batch") >= F.lit(split))
    return append_rows(older, newer)


def write_batch_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """The fact table written as one batch CSV and read back with the fact schema."""
    out = run_dir(spark, "write_batch_csv")
    write_batch_csv(fact_from_history(spark, root), f"{out}/batch.csv")
    return read_batch_csv(spark, f"{out}/batch.csv")


def scan_fact_table_job(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The stored fact table, every row and column: the bucketed one at ``table``, or else the history, loaded first."""
    if table is not None:
        return buckets.read_table(use_utc(spark), table).select(*FACT_COLUMNS)
    return load_history_table_job(spark, root)


def high_water_mark_job(spark: SparkSession, root: str) -> DataFrame:
    """The cursor for the next fetch: the greatest stored post id."""
    # The latest line of a post has the same id as all others, so nothing is resolved first.
    return high_water_mark(typed_lines(spark, root))


def fact_table_changes_job(spark: SparkSession, root: str, after: str | None = None) -> DataFrame:
    """Each load's inserted and changed posts, stored for readers that follow the table; ``after`` gives later loads only."""
    path = f"{run_dir(spark, 'fact_table_changes')}/changes"
    write_changes(table_changes(typed_lines(spark, root)), path)
    return read_changes(spark, path, after)


def global_metrics_by_load_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole table's size and average metrics after each load."""
    return metrics_by_load(typed_lines(spark, root))


def rematch_stored_posts_job(spark: SparkSession, root: str) -> DataFrame:
    """The loaded table matched again to today's catalog, written as a new table; archived batches stay."""
    fact = load_history_table_job(spark, root)
    dimension = feature_dimension(landed.read_feature_responses(spark, root))
    path = f"{run_dir(spark, 'rematch_stored_posts')}/table"
    rematch_fact(fact, landed.read_tracks(spark, root), dimension).write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- the same results in DuckDB SQL

_INT = "'[+-]?[0-9]+'"
_NUM = "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'"
_TIME = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,9})?'"
_KINDS = {
    "id_tweet": "BIGINT", "popularity": "INTEGER", "key": "INTEGER", "duration_ms": "INTEGER",
    "time_signature": "INTEGER", "created_at": "TIMESTAMP",
    **{f: "FLOAT" for f in ["danceability", "energy", "loudness", "speechiness", "acousticness",
                            "instrumentalness", "liveness", "valence", "tempo", "mode"]},
}


def _typed_sql(field: str) -> str:
    raw = f"nullif({field}, '')"
    kind = _KINDS.get(field)
    if kind is None:
        return raw
    pattern = {"BIGINT": _INT, "INTEGER": _INT, "FLOAT": _NUM, "TIMESTAMP": _TIME}[kind]
    return f"CASE WHEN regexp_full_match({raw}, {pattern}) THEN TRY_CAST({raw} AS {kind}) END"


def _typed_lines_sql() -> str:
    typed = ",\n    ".join(
        f"{_typed_sql(f)} AS {'text_tweet' if f == 'text' else f}" for f in BATCH_FIELDS
    )
    failed = " OR ".join(
        f"(nullif({f}, '') IS NOT NULL AND ({_typed_sql(f)}) IS NULL)" for f in BATCH_FIELDS if f in _KINDS
    )
    return f"""
SELECT batch, line_no,
    {typed},
    ({_typed_sql('id_tweet')}) IS NULL OR {failed} AS bad
FROM fact_history
"""


_FACT_LIST = ", ".join(FACT_COLUMNS)

# Good archived lines typed by position to the fact schema.
TYPED_LINES_SQL = f"SELECT batch, line_no, {_FACT_LIST} FROM ({_typed_lines_sql()}) WHERE NOT bad"

# The keyed fact table: per post id the line of the greatest stamp, then line number.
KEYED_FACT_SQL = f"""
SELECT {_FACT_LIST} FROM (
    SELECT *, row_number() OVER (PARTITION BY id_tweet ORDER BY batch DESC, line_no DESC) AS rn
    FROM ({TYPED_LINES_SQL})
) WHERE rn = 1
"""

# Per load and post its last line, if the post is new or differs from its last line of the load before.
TABLE_CHANGES_SQL = f"""
WITH last_lines AS (
    SELECT batch, {_FACT_LIST} FROM ({TYPED_LINES_SQL})
    QUALIFY row_number() OVER (PARTITION BY batch, id_tweet ORDER BY line_no DESC) = 1
), pairs AS (
    SELECT n.*, o.id_tweet IS NULL AS new,
        list_filter([{", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in FACT_COLUMNS[1:])}],
                    lambda c: c IS NOT NULL) AS differing
    FROM last_lines n LEFT JOIN last_lines o ON o.id_tweet = n.id_tweet
        AND o.batch = (SELECT max(b.batch) FROM last_lines b WHERE b.id_tweet = n.id_tweet AND b.batch < n.batch)
)
SELECT batch, CASE WHEN new THEN 'insert' ELSE 'update' END AS kind,
    CASE WHEN new THEN [] ELSE differing END AS changed, {_FACT_LIST}
FROM pairs WHERE new OR len(differing) > 0
"""

# The metrics of the whole table after each load, with the table built anew for each.
METRICS_BY_LOAD_SQL = f"""
WITH lines AS MATERIALIZED ({TYPED_LINES_SQL}), loads AS (SELECT DISTINCT batch FROM lines), tables AS (
    SELECT loads.batch AS load, lines.* FROM loads JOIN lines ON lines.batch <= loads.batch
    QUALIFY row_number() OVER (PARTITION BY loads.batch, id_tweet ORDER BY lines.batch DESC, line_no DESC) = 1
)
SELECT load AS batch, count(*) AS posts, count(DISTINCT id_track) AS tracks,
    {", ".join(f"avg(CAST({m} AS DOUBLE)) AS avg_{m}" for m in AVERAGED)}
FROM tables GROUP BY load
"""
