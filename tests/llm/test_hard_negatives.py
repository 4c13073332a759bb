"""Hard negatives against scoring every pair."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from watershed.llm import hard_negatives
from watershed.llm.hard_negatives import best_rows, length_buckets, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, rank string, row_block int"


def by_all_pairs(rows, every, positives=5, negatives=3):
    """All scores, sorted and cut."""
    whole = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v, *_ in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a, (label, v) in whole.items():
        if a % every == 0:
            scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in whole.items() if i != a)
            for p, i, _ in [x for x in scored if x[2] == label][:positives]:
                fit = [(n, j) for n, j, other in scored if other != label and 50 * -p <= 100 * -n <= 95 * -p]
                out += [(a, i, k, j, -p, -n) for k, (n, j) in enumerate(fit[:negatives], 1)]
    return sorted(out)


def vectors(n, size, seed, spread=1.0):
    """Made-up vectors around a few centres, some repeated, of different lengths."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(4)]
    rows = []
    for i in range(n):
        centre, length = rng.choice(centres), rng.uniform(0.2, 1.5)
        v = [length * (c + rng.gauss(0, spread)) / math.sqrt(size) for c in centre]
        rows.append((i, rng.choice([0, 0, 0, 1, 2]), v if i % 9 else [0.25] * size, "x", 7))
    return rows


@pytest.mark.parametrize("size, spread", [(3, 0.3), (16, 1.0)])
def test_equals_scoring_all_pairs(spark, monkeypatch, size, spread):
    monkeypatch.setattr(hard_negatives, "BLOCK_NUMBERS", 100 * size)
    rows = vectors(400, size, seed=size, spread=spread)
    rows += [(400, None, [1.0] * size, None, None), (405, 1, None, None, None), (410, 1, [None] * size, None, None),
             (415, 1, [float("nan")] * size, None, None), (420, 1, [float("inf")] * size, None, None),
             (425, 1, [0.0] * size, None, None), (430, 9, [0.5] * size, None, None), (435, 1, [], None, None)]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 5 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = by_all_pairs(rows, 5)
    assert len(want) > 500 and sorted(map(tuple, found.collect())) == want


def test_repeated_rows_count_once(spark):
    rows = vectors(60, 4, seed=1)
    found = mine_hard_negatives(spark.createDataFrame(rows + rows[:30], SCHEMA), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == by_all_pairs(rows, 5)


def test_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).count() == 0


def test_coordinates_rule_rows_out():
    """In few dimensions most rows are never scored."""
    rng = np.random.default_rng(3)
    rows = np.floor(256 * rng.normal(size=(2000, 3)) * rng.uniform(0.1, 1, size=(2000, 1)))
    buckets = length_buckets(np.arange(2000), np.zeros(2000, int), rows)
    anchor = rows[0]
    least = np.sort(rows @ anchor)[-10]
    length, focus = float(np.sqrt(anchor @ anchor)), np.argsort(-np.abs(anchor))
    seen = [b.candidates(anchor, focus, length, least) for b in buckets]
    scored = sum(len(b.ids[x]) for b, x in zip(buckets, seen) if x is not None)
    assert scored < 400
    [(scores, _)] = best_rows(buckets, anchor, [(-np.inf, np.inf)], 10)
    assert scores.tolist() == np.sort(rows @ anchor)[::-1][:10].tolist()


def test_scores_that_would_be_inexact_are_refused(spark):
    rows = [(i, 1, [1e9, 1e9], None, None) for i in range(3)]
    with pytest.raises(Exception, match="too long for exact scores"):
        mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 2 == 0).collect()
