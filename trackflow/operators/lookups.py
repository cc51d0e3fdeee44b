"""Enrichment through an external service: one request per distinct key, or one per id list.

The service is reached through a caller-supplied ``fetch`` function, so credentials and
clients stay out of DataFrames. Keys are de-duplicated before any request, requests run in
``mapInPandas`` tasks (the partition count bounds concurrency), and responses are written
to the shared folder before they are joined back: a retried task or a second action never
asks the service again for what is already stored.

Recorded responses can answer in the service's place, with joins and no request at all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.operators.views import number_rows
from trackflow.schemas import FEATURE_REQUEST_LIMIT
from trackflow.sources.responses import latest_response

Fetch = Callable[[str], tuple[int, str]]

RESPONSE_SCHEMA = "key string, status int, body string"
BATCH_RESPONSE_SCHEMA = "batch_no int, ids string, n_ids int, status int, body string"


def _call_each(fetch: Fetch) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            answers = [fetch(k) for k in pdf["key"]]
            yield pd.DataFrame(
                {
                    "key": pdf["key"].to_numpy(),
                    "status": pd.array([a[0] for a in answers], dtype="Int32"),
                    "body": [a[1] for a in answers],
                }
            )

    return run


def fetch_each(keys: DataFrame, fetch: Fetch, partitions: int = 8) -> DataFrame:
    """``key, status, body`` for every distinct non-null key of a one-column frame."""
    distinct = keys.toDF("key").filter(F.col("key").isNotNull()).distinct().repartition(partitions, "key")
    return distinct.mapInPandas(_call_each(fetch), RESPONSE_SCHEMA)


def lookup_each(spark: SparkSession, rows: DataFrame, key: str, fetch: Fetch, store: str, partitions: int = 8) -> DataFrame:
    """``rows`` with the ``status`` and ``body`` of one request per distinct ``key``.

    Responses are stored under ``store`` first, so the join reads them back instead of
    calling the service again.
    """
    fetch_each(rows.select(key), fetch, partitions).write.mode("overwrite").parquet(store)
    answers = spark.read.schema(RESPONSE_SCHEMA).parquet(store).withColumnRenamed("key", key)
    return rows.join(answers, key, "left")


def id_batches(ids: DataFrame, size: int = FEATURE_REQUEST_LIMIT) -> DataFrame:
    """Distinct ids as comma-joined lists of at most ``size``: ``batch_no, ids, n_ids``.

    Ids are numbered by a distributed sort, so each list is built from at most ``size`` rows
    and no task ever holds all ids.
    """
    distinct = ids.toDF("id").filter(F.col("id").isNotNull()).distinct()
    numbered = number_rows(distinct, [F.col("id").asc()])
    grouped = numbered.groupBy(((F.col("row_no") - 1) / size).cast("bigint").alias("chunk")).agg(
        F.array_join(F.sort_array(F.collect_list("id")), ",").alias("ids"),
        F.count(F.lit(1)).cast("int").alias("n_ids"),
    )
    return grouped.select((F.col("chunk") + 1).cast("int").alias("batch_no"), "ids", "n_ids")


def _call_batched(fetch: Fetch) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            answers = [fetch(ids) for ids in pdf["ids"]]
            yield pdf.assign(
                status=pd.array([a[0] for a in answers], dtype="Int32"),
                body=[a[1] for a in answers],
            )

    return run


def lookup_batched(spark: SparkSession, ids: DataFrame, fetch: Fetch, store: str,
                   size: int = FEATURE_REQUEST_LIMIT, partitions: int = 8) -> DataFrame:
    """One request per list of at most ``size`` distinct ids, kept with its status and body."""
    lists = id_batches(ids, size).repartition(partitions, "batch_no")
    lists.mapInPandas(_call_batched(fetch), BATCH_RESPONSE_SCHEMA).write.mode("overwrite").parquet(store)
    return spark.read.schema(BATCH_RESPONSE_SCHEMA).parquet(store)


def recorded_each(rows: DataFrame, key: str, responses: DataFrame) -> DataFrame:
    """``rows`` with the ``status`` and ``body`` that were recorded last for exactly their key.

    ``responses`` has ``q, requested_at, response_id, status, body``; failures and cut-off
    bodies are answers too. Both columns are null where no request was recorded.
    """
    answers = latest_response(responses, "q").select(F.col("q").alias(key), "status", "body")
    asked = rows.select(key).distinct().join(answers, key)
    return rows.join(asked, key, "left")


def recorded_batched(ids: DataFrame, dimension: DataFrame, size: int = FEATURE_REQUEST_LIMIT) -> DataFrame:
    """``batch_no, ids, status, body`` for lists of at most ``size`` distinct ids, answered from known features.

    A body holds one element per id in the list's order: the id's row of ``dimension`` as an
    object, or null. A list is gathered in one row, which its size bounds.
    """
    asked = id_batches(ids, size).select("batch_no", "ids", F.posexplode(F.split("ids", ",")).alias("at", "id"))
    known = dimension.select("id", F.struct(*dimension.columns).alias("features"))
    lists = asked.join(known, "id", "left").groupBy("batch_no", "ids").agg(
        F.array_sort(F.collect_list(F.struct("at", "features"))).alias("answers")
    )
    body = F.struct(F.transform("answers", lambda a: a["features"]).alias("audio_features"))
    return lists.select(
        "batch_no", "ids", F.lit(200).alias("status"), F.to_json(body, {"ignoreNullFields": "false"}).alias("body")
    )
