"""What the trained text scorers share: bounded samples of labelled rows, and fitting in a Spark task."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fitted(docs: DataFrame, labels: DataFrame, fit: Callable[[pa.Array, pa.Array], bytes], max_rows: int) -> bytes | None:
    """``fit(texts, labels)`` run in one task over at most ``max_rows`` texts; None if no text is labelled.

    ``docs`` has ``key, text``, ``labels`` has ``key, label``. The labelled keys with the
    smallest hashes are taken, so reruns see the same sample in the same order. Keys are
    chosen before any text is read, and only the sample's texts are moved. Null keys and
    labels are left out. Of a repeated key its smallest label and text count.
    """
    known = labels.filter("label is not null and key is not null").groupBy("key").agg(F.min("label").alias("label"))
    known = known.join(docs.select("key"), "key", "left_semi")
    # Bounded by max_rows, so it can go to every task.
    chosen = F.broadcast(known.orderBy(F.xxhash64("key"), "key").limit(max_rows))
    rows = docs.select("key", "text").join(chosen, "key").groupBy("key").agg(F.min("text").alias("text"), F.min("label").alias("label"))

    def train(table: pa.Table) -> pa.Table:
        table = table.sort_by("key").combine_chunks()
        model = fit(table.column("text").combine_chunks(), table.column("label").combine_chunks())
        return pa.table({"model": pa.array([model], pa.binary())})

    done = rows.withColumn("all", F.lit(0)).groupBy("all").applyInArrow(train, "model binary").first()
    return None if done is None else bytes(done[0])
