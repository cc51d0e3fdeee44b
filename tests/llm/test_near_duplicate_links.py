"""The comparison of shingle sets within a cluster, against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from trackflow.llm import setjoin


def _classes(n: int, pairs) -> list[int]:
    label = list(range(n))
    for a, b in pairs:
        label = [label[a] if x == label[b] else x for x in label]
    return [label.index(x) for x in label]


@pytest.mark.parametrize("two_sides", [False, True])
def test_links_connect_what_all_pairs_connect(two_sides):
    rng = np.random.default_rng(3)
    bases = rng.integers(0, 1 << 63, (12, 30), dtype=np.uint64)
    sets = []
    for i in range(200):
        s = bases[i % 12].copy()
        changed = rng.integers(0, 7)
        s[:changed] = rng.integers(0, 1 << 63, changed, dtype=np.uint64)
        sets.append(np.unique(s))
    side = rng.integers(4, 6, len(sets)) if two_sides else None
    known = [set(s.tolist()) for s in sets]
    linked = {
        (a, b) for a in range(200) for b in range(a)
        if (not two_sides or side[a] != side[b]) and 100 * len(known[a] & known[b]) >= 80 * len(known[a] | known[b])
    }
    found = setjoin.connect(sets, 80, side)
    assert {(max(p), min(p)) for p in found} <= linked
    assert _classes(200, found) == _classes(200, linked)
