"""The table stored in buckets of post ids, against merging all lines at once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from trackflow.operators import buckets
from trackflow.operators.tables import upsert_by_key
from trackflow.plans.history import typed_lines


def files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(f"{path}/data") for f in names if f.endswith(".parquet")}


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_loads_in_any_order_equal_one_merge(spark, request, scratch, tables):
    lines = typed_lines(spark, request.getfixturevalue(tables)).cache()
    path = f"{scratch}/table"
    buckets.create_table(spark, path)
    assert buckets.read_table(spark, path).count() == 0 and buckets.newest_id(spark, path) is None
    later = lines.filter("batch >= '20231201000000'")
    for part in (later, lines.filter("batch < '20231201000000'"), later):
        buckets.merge_batches(part, path)
    expected = sorted(upsert_by_key(lines).collect(), key=repr)
    assert sorted(buckets.read_table(spark, path).collect(), key=repr) == expected
    newest = max(r.id_tweet for r in expected)
    assert buckets.newest_id(spark, path) == newest
    middle = sorted(r.id_tweet for r in expected)[len(expected) // 2]
    recent = buckets.read_table(spark, path, since_id=middle)
    assert sorted(recent.collect(), key=repr) == [r for r in expected if r.id_tweet > middle]
    lines.unpersist()


def test_a_load_rewrites_only_its_buckets(spark, small, scratch):
    lines = typed_lines(spark, small)
    path = f"{scratch}/table"
    buckets.create_table(spark, path)
    every = buckets.merge_batches(lines, path)
    before = files(path)
    new = lines.orderBy(F.desc("id_tweet")).limit(1).withColumns({"batch": F.lit("20240101000000"), "popularity": F.lit(7)})
    touched = buckets.merge_batches(new, path)
    assert len(every) > 50 and touched == every[-1:]
    assert {f.split("/")[-2] for f in files(path) - before} == {f"bucket={touched[0]}"} and before <= files(path)
    (replaced,) = buckets.replaced_folders(spark, path)
    assert replaced.endswith(f"bucket={touched[0]}") and os.path.isdir(replaced)
    table = buckets.read_table(spark, path)
    assert table.filter("batch = '20240101000000' and popularity = 7").count() == 1
    assert table.count() == lines.select("id_tweet").distinct().count()
    assert "Exchange" not in table._jdf.queryExecution().toString()
    assert buckets.merge_batches(lines.filter("false"), path) == []


def test_a_broken_load_leaves_the_table(spark, small, scratch):
    lines = typed_lines(spark, small)
    path = f"{scratch}/table"
    buckets.create_table(spark, path)
    buckets.merge_batches(lines.filter("batch < '20231101000000'"), path)
    before = sorted(buckets.read_table(spark, path).collect(), key=repr)
    # Made up for the test: a load that wrote its data and stopped before it was logged.
    lines.limit(5).withColumn("bucket", F.lit(1)).write.partitionBy("bucket").parquet(f"{path}/data/000000000002-broken")
    assert sorted(buckets.read_table(spark, path).collect(), key=repr) == before
    buckets.merge_batches(lines, path)
    assert sorted(buckets.read_table(spark, path).collect(), key=repr) == sorted(upsert_by_key(lines).collect(), key=repr)
