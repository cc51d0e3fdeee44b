"""Loading search pages as the service delivers them into the keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.operators.enrich import enrich_posts
from trackflow.operators.tables import archive_batches, fact_table, read_archive
from trackflow.schemas import FACT_COLUMNS
from trackflow.session import use_utc
from trackflow.sources.pages import document_posts, unreadable_documents


def load_page_documents(spark: SparkSession, documents: DataFrame, tracks: DataFrame, features: DataFrame,
                        folder: str, stamp: str) -> DataFrame:
    """Enrich the posts of JSON documents (``page_id, body``) and load them; returns the whole table.

    ``folder`` is kept from load to load and ``stamp`` (yyyyMMddHHmmss) names this one, so that a
    repeated load replaces itself. Documents that aren't valid JSON are kept in a quarantine and
    give no posts; those without posts are no error.
    """
    use_utc(spark)
    unreadable_documents(documents).write.mode("overwrite").parquet(f"{folder}/quarantine/{stamp}")
    rows = enrich_posts(document_posts(documents), tracks, features)
    archive_batches(rows.select(F.lit(stamp).alias("batch"), F.lit(1).alias("line_no"), *FACT_COLUMNS), f"{folder}/archive")
    return fact_table(read_archive(spark, f"{folder}/archive"))
