"""Physical plan checks: pushdown, pruning, no cartesian products, top-k instead of sorts."""

from __future__ import annotations

import os

from trackflow.operators.enrich import enrich_posts
from trackflow.operators.views import display_rows, top_k
from trackflow.plans.history import fact_from_history
from trackflow.sources import landed
from trackflow.sources.posts import filter_since, one_per_post


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_job_has_no_python_or_cartesian(spark, small):
    fact = enrich_posts(landed.read_posts(spark, small), landed.read_tracks(spark, small),
                        landed.read_feature_responses(spark, small))
    text = plan(fact)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text


def test_scan_prunes_nested_columns(spark, small):
    posts = landed.read_posts(spark, small).select("id", "entities.hashtags")
    text = plan(posts)
    assert "mentions" not in text.split("ReadSchema")[1].split("\n")[0]


def test_top_k_is_not_a_global_sort(spark, small):
    text = plan(top_k(display_rows(fact_from_history(spark, small)), "energy", 10))
    assert "TakeOrderedAndProject" in text


def test_cursor_filter_reaches_no_udf(spark, small):
    posts = one_per_post(landed.read_posts(spark, small), "text")
    text = plan(filter_since(posts, "1750000000000000000"))
    assert "PythonUDF" not in text


def test_archive_range_prunes_partitions(spark, scratch):
    from trackflow.operators.tables import archive_batches, read_archive
    from trackflow.plans.history import typed_lines

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    archive_batches(typed_lines(spark, root), f"{scratch}/archive")
    text = plan(read_archive(spark, f"{scratch}/archive", "20231101000000", "20231130235959"))
    filters = text.split("PartitionFilters: [")[1].split("]")[0]
    assert "20231101000000" in filters and "20231130235959" in filters
