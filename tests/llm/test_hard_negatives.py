"""Hard negatives against a search over all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedmatch.llm import hard_negatives
from feedmatch.llm.hard_negatives import Block, choose_references, mine_hard_negatives

ROWS = "vec_id long, label int, embedding array<float>, window string"


def by_hand(rows, anchors, positives=5, negatives=10):
    found = []
    known = [(i, label, np.floor(256 * np.array(x, np.float32).astype(float))) for i, label, x in rows if label is not None and x is not None and None not in x and np.isfinite(x).all()]
    for own, label, x in known:
        if own % anchors:
            continue
        scored = sorted((-int(x @ y), i, other == label) for i, other, y in known if i != own and len(y) == len(x))
        for p, positive, _ in [s for s in scored if s[2]][:positives]:
            fits = [(-n, i) for n, i, same in scored if not same and 30 * p >= 100 * n >= 90 * p]
            found += [(own, positive, k + 1, i, -p, n) for k, (n, i) in enumerate(fits[:negatives])]
    return sorted(found)


@pytest.mark.parametrize("tile", [4, 1024])
def test_equals_a_search_over_all_rows(spark, monkeypatch, tile):
    monkeypatch.setattr(hard_negatives, "TILE", tile)
    monkeypatch.setattr(hard_negatives, "BATCH", 11)
    dice = np.random.default_rng(tile)
    centres = dice.normal(size=(5, 12))
    vectors = [(centres[k % 5] + dice.normal(size=12) * 1.2).tolist() for k in range(300)]
    rows = [(k, int(dice.integers(4)), x) for k, x in enumerate(vectors)]
    rows += [(k, k % 3, vectors[7]) for k in range(300, 360)]  # one vector many times: ties
    rows += [(360, None, vectors[0]), (370, 1, None), (380, 1, [None] * 12), (390, 1, [float("nan")] * 12), (400, 1, [float("inf")] * 12), (410, 2, [0.0] * 12), (420, 2, []), (430, 3, [])]
    rows += [(k, k % 2, [1.0 + k % 7, 2.0, 0.5]) for k in range(440, 470)]
    given = spark.createDataFrame([(*x, "clash") for x in rows], ROWS)
    found = mine_hard_negatives(given, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == by_hand(rows, 10)


def test_bounds_hold_every_score():
    dice = np.random.default_rng(3)
    vectors = np.floor(dice.normal(size=(400, 6)) * dice.choice([1, 50, 900], size=(400, 1))).astype(np.int64)
    block = Block(np.arange(400), np.zeros(400, np.int64), vectors, choose_references(vectors[:50]))
    scores, (low, high) = vectors @ block.vectors.T, block.bounds(vectors)
    assert (np.minimum.reduceat(scores, block.starts, axis=1) >= low).all() and (np.maximum.reduceat(scores, block.starts, axis=1) <= high).all()


def test_large_components_are_scored_exactly(spark):
    rows = [(0, 1, [2.0**20 + 1, 1.0]), (1, 1, [2.0**20 + 1, 3.0]), (2, 2, [2.0**19, 1.0]), (3, 2, [2.0**19 + 0.5, 0.0])]
    found = mine_hard_negatives(spark.createDataFrame([(*x, "") for x in rows], ROWS), F.col("vec_id") == 0)
    assert sorted(map(tuple, found.collect())) == [x for x in by_hand(rows, 100)]


def test_no_rows(spark):
    assert mine_hard_negatives(spark.createDataFrame([], ROWS), F.lit(True)).collect() == []
