"""Nearest tracks by sound against brute force: exact in one cell, nearly so over many."""

from __future__ import annotations

import numpy as np
import pytest

from trackflow.operators import similar
from trackflow.operators.similar import SOUND, similar_tracks


def _dimension(spark, points, more=()):
    rows = [(f"t{i:04}", *map(float, p)) for i, p in enumerate(points)]
    return spark.createDataFrame([*rows, *more], "id string, " + ", ".join(f"{c} double" for c in SOUND))


def _points():
    rng = np.random.default_rng(5)
    points = rng.beta(2, 3, (1500, len(SOUND))).round(3)
    points[100:400] = points[7]  # one sound that very many tracks share
    points[400:420] = points[8]
    return points


def _distances(points):
    return np.sqrt(((points[:, None] - points) ** 2).sum(2))


def test_one_cell_equals_brute_force(spark):
    points = _points()
    lacking = [("x1", None, *[0.5] * 6), ("x2", float("nan"), *[0.5] * 6)]
    got = {(r.id, r.rank): (r.similar_id, r.distance) for r in similar_tracks(_dimension(spark, points, lacking), k=10).collect()}
    distance = _distances(points)
    np.fill_diagonal(distance, np.inf)
    want = {}
    for i, row in enumerate(distance):
        for rank, j in enumerate(np.lexsort((np.arange(len(row)), row))[:10], 1):
            want[f"t{i:04}", rank] = f"t{j:04}", pytest.approx(row[j], abs=1e-12)
    assert got == want


@pytest.mark.parametrize("reach,least", [(1.0, 1.0), (0.6, 0.9)])
def test_many_cells_find_nearly_all(spark, monkeypatch, reach, least):
    monkeypatch.setattr(similar, "CELL_POINTS", 150)
    points = _points()
    distance = _distances(points)
    np.fill_diagonal(distance, np.inf)
    tenth = np.sort(distance, axis=1)[:, 9]
    got = similar_tracks(_dimension(spark, points), k=10, reach=reach).collect()
    assert len({(r.id, r.similar_id) for r in got}) == len(got) == 10 * len(points)
    assert all(r.id != r.similar_id and r.distance == pytest.approx(distance[int(r.id[1:]), int(r.similar_id[1:])], abs=1e-12) for r in got)
    assert np.mean([r.distance <= tenth[int(r.id[1:])] + 1e-12 for r in got]) >= least


def test_few_tracks_get_all_others(spark):
    few = _dimension(spark, _points()[:4])
    assert similar_tracks(few).count() == 12
    assert similar_tracks(few.limit(1)).count() == similar_tracks(few.filter("false")).count() == 0
