"""What each load did to the keyed table: its inserted and changed posts, and the table's metrics after it.

Both compare a post's line with the one that the load before left, in a window per post id.
A post has at most one row per load there, so no task holds more than the number of loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackflow.schemas import FACT_COLUMNS

AVERAGED = ["popularity", "danceability", "energy", "valence", "loudness", "tempo"]


def _with_before(lines: DataFrame, columns: list[str]) -> DataFrame:
    """One row per batch and post, its last line, with ``before``: the post's ``columns`` until then, null if it is new."""
    last = Window.partitionBy("batch", "id_tweet").orderBy(F.col("line_no").desc())
    rows = lines.select("batch", "line_no", "id_tweet", *columns).withColumn("_rn", F.row_number().over(last)).filter("_rn = 1")
    loads = Window.partitionBy("id_tweet").orderBy("batch")
    return rows.select("batch", "id_tweet", *columns, F.lag(F.struct(*columns)).over(loads).alias("before"))


def table_changes(lines: DataFrame) -> DataFrame:
    """``batch, kind, changed`` and the fact columns of every post that a load inserts or changes.

    ``lines`` are typed batch lines, loaded in the order of their stamps. ``changed`` names the
    columns whose values differ, two nulls being equal. A load of equal values gives no row.
    """
    values = [c for c in FACT_COLUMNS if c != "id_tweet"]
    differs = [F.when(~F.col(c).eqNullSafe(F.col("before")[c]), F.lit(c)) for c in values]
    new = F.col("before").isNull()
    rows = _with_before(lines, values).withColumn(
        "changed", F.when(new, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    )
    kind = F.when(new, F.lit("insert")).otherwise(F.lit("update"))
    return rows.filter(new | (F.size("changed") > 0)).select("batch", kind.alias("kind"), "changed", *FACT_COLUMNS)


def write_changes(changes: DataFrame, path: str) -> None:
    """Store changes in the order of their loads, so that a reader of the latest ones skips the other files."""
    changes.repartitionByRange("batch", "id_tweet").sortWithinPartitions("batch").write.parquet(path)


def read_changes(spark: SparkSession, path: str, after: str | None = None) -> DataFrame:
    """The stored changes, or only those of loads with a stamp greater than ``after``."""
    changes = spark.read.parquet(path)
    return changes if after is None else changes.filter(F.col("batch") > F.lit(after))


def _running(column: str, *keys: str) -> Column:
    upto = Window.partitionBy(*keys).orderBy("batch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(column).over(upto)


def metrics_by_load(lines: DataFrame) -> DataFrame:
    """Per load the number of posts and distinct tracks in the whole table after it, and its average metrics.

    A load adds only what it changes: new values less the replaced ones. These differences are
    summed per load first, so the running totals go over one row per load.
    """
    rows = _with_before(lines, ["id_track", *AVERAGED])

    def gain(name: str) -> list[Column]:
        now, old = F.col(name).cast("double"), F.col("before")[name].cast("double")
        value = F.coalesce(now, F.lit(0.0)) - F.coalesce(old, F.lit(0.0))
        return [
            F.sum(F.when(now.eqNullSafe(old), F.lit(0.0)).otherwise(value)).alias(f"sum_{name}"),
            F.sum(now.isNotNull().cast("bigint") - old.isNotNull().cast("bigint")).alias(f"n_{name}"),
        ]

    loads = rows.groupBy("batch").agg(
        F.count_if(F.col("before").isNull()).alias("posts"), *[c for name in AVERAGED for c in gain(name)]
    )
    moves = F.array(F.struct(F.col("id_track"), F.lit(1).alias("n")), F.struct(F.col("before.id_track").alias("id_track"), F.lit(-1).alias("n")))
    per_track = rows.select("batch", F.inline(moves)).filter("id_track IS NOT NULL").groupBy("id_track", "batch").agg(F.sum("n").alias("n"))
    held = per_track.select("batch", "n", _running("n", "id_track").alias("after"))
    tracks = held.groupBy("batch").agg(
        F.sum((F.col("after") > 0).cast("bigint") - (F.col("after") - F.col("n") > 0).cast("bigint")).alias("tracks")
    )
    totals = loads.join(tracks, "batch", "left").fillna(0, ["tracks"])
    averages = [
        F.when(_running(f"n_{name}") > 0, _running(f"sum_{name}") / _running(f"n_{name}")).alias(f"avg_{name}") for name in AVERAGED
    ]
    return totals.select("batch", _running("posts").alias("posts"), _running("tracks").alias("tracks"), *averages)
