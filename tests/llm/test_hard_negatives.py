"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ledgerlens.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string"


def expected(rows, step):
    units = {i: ([math.floor(256 * float(np.float32(x))) for x in vector], label) for i, vector, label in rows
             if vector is not None and label is not None and all(x is not None and math.isfinite(x) for x in vector)}
    out = []
    for anchor, (own, label) in units.items():
        if anchor % step:
            continue
        scores = sorted((-sum(a * b for a, b in zip(own, other)), i) for i, (other, _) in units.items() if i != anchor)
        for positive, p in [(s, i) for s, i in scores if units[i][1] == label][:5]:
            near = [(s, i) for s, i in scores if units[i][1] != label and 80 * -positive <= 100 * -s <= 100 * -positive]
            out += [(anchor, p, rank, i, -positive, -s) for rank, (s, i) in enumerate(near[:5], 1)]
    return sorted(out)


def found(spark, rows, step):
    vectors = spark.createDataFrame([(*row, "own column") for row in rows], SCHEMA).repartition(3)
    return sorted(map(tuple, hard_negatives.hard_negatives(vectors, step).collect()))


@pytest.mark.parametrize("size", [3, 70])
def test_equals_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", 64 * 40)  # several blocks of anchors
    rng = np.random.default_rng(size)
    centres = rng.normal(size=(4, size))
    rows = [(i, (centres[rng.integers(4)] + rng.normal(size=size) * rng.choice([0, 0.3, 1])).tolist(), i % 3)
            for i in range(600)]
    rows += [(600, None, 1), (610, [1.0] * size, None), (620, [None] * size, 1), (630, [math.nan] * size, 1),
             (640, [math.inf] * size, 1), (650, [0.0] * size, 2), (660, [1.0], 0), (670, [], 0),
             (-10, [-1.0] * size, 1)]
    want = expected(rows, 10)
    assert len(want) > 500
    assert found(spark, rows + rows[:100], 10) == want


def test_small_tables(spark):
    assert found(spark, [], 10) == []
    assert found(spark, [(0, [1.0], 1)], 10) == []
    assert found(spark, [(0, [1.0], 1), (1, [1.0], 1), (2, [0.9], 2)], 10) == [(0, 1, 1, 2, 65536, 58880)]


def test_intervals_hold_every_score():
    rng = np.random.default_rng(1)
    values = (rng.normal(size=(300, 64)) * 256).astype(np.int32)
    turn = hard_negatives.rotation(64)
    none = np.zeros((300, 1), np.int64)
    anchors = hard_negatives.Anchors(np.arange(300), np.zeros(300), values, none, none)
    anchors.prepare(turn)
    turned = values @ turn
    along = (np.abs(turned).sum(1) / 8).astype(np.float32)
    rest = np.sqrt((turned ** 2).sum(1) - along ** 2).astype(np.float32)
    low, high = anchors.intervals(slice(0, 300), hard_negatives.packed_bits(turned >= 0), along, rest)
    scores = values.astype(np.int64) @ values.T
    assert (low <= scores).all() and (scores <= high).all()
