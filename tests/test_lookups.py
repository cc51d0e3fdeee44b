"""External lookups with a fake service that is a pure function of its request."""

from __future__ import annotations

from pyspark.sql import functions as F

from trackflow.operators.lookups import id_batches, lookup_batched, lookup_each


def make_fake_search():
    # Made-up service: status and body depend only on the key. Built in a function so
    # Python workers receive it by value rather than by module name.
    def fake_search(key: str) -> tuple[int, str]:
        return (200 if len(key) % 2 == 0 else 404), f"body:{key[::-1]}"

    return fake_search


def make_fake_features():
    def fake_features(ids: str) -> tuple[int, str]:
        return 200, "|".join(sorted(ids.split(",")))

    return fake_features


def test_lookup_each_equals_plain_join(spark, scratch):
    fake_search = make_fake_search()
    rows = spark.createDataFrame([(i, f"k{i % 7}") for i in range(50)] + [(99, None)], "id int, key string")
    got = lookup_each(spark, rows, "key", fake_search, f"{scratch}/answers")
    expected = {(i, k, *(fake_search(k) if k is not None else (None, None))) for i, k in rows.collect()}
    assert {tuple(r) for r in got.select("id", "key", "status", "body").collect()} == expected


def test_id_batches_law(spark):
    ids = spark.createDataFrame([(f"t{i % 250}",) for i in range(1000)] + [(None,)], "id string")
    out = id_batches(ids, 100).collect()
    assert sorted(r.batch_no for r in out) == list(range(1, len(out) + 1))
    flat = [x for r in out for x in r.ids.split(",")]
    assert sorted(flat) == sorted(f"t{i}" for i in range(250))
    assert all(1 <= r.n_ids <= 100 and r.n_ids == len(r.ids.split(",")) for r in out)


def test_lookup_batched(spark, scratch):
    fake_features = make_fake_features()
    ids = spark.createDataFrame([(f"t{i}",) for i in range(230)], "id string")
    out = lookup_batched(spark, ids, fake_features, f"{scratch}/batches").collect()
    assert len(out) == 3 and all(r.body == "|".join(sorted(r.ids.split(","))) for r in out)
    assert all(r.status == 200 for r in out)
