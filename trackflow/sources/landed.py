"""Readers of the landed input tables, each bound to its declared schema.

A declared schema lets Parquet prune nested fields and never costs an inference pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackflow import schemas

_TABLES = {
    "posts": schemas.POSTS,
    "post_pages": schemas.POST_PAGES,
    "tracks": schemas.TRACKS,
    "feature_responses": schemas.FEATURE_RESPONSES,
    "search_responses": schemas.SEARCH_RESPONSES,
    "fact_history": schemas.FACT_HISTORY,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table under ``root`` with its declared schema."""
    return spark.read.schema(_TABLES[name]).parquet(table_path(root, name))


def read_posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "posts")


def read_post_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "post_pages")


def read_tracks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tracks")


def read_feature_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feature_responses")


def read_search_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_responses")


def read_fact_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fact_history")
