"""Hard-negative search against brute force on small made-up vectors."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from paisaje.llm import hard_negatives


def brute_force(rows: list[tuple], anchors: set[int]) -> set[tuple]:
    held = {}
    for key, vector, label in rows:
        if None not in (key, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            held.setdefault(key, (label, [math.floor(256 * x) for x in vector]))
    found = set()
    for a in anchors & set(held):
        scores = sorted((-sum(x * y for x, y in zip(held[a][1], v)), k) for k, (_, v) in held.items() if k != a)
        same = [(-s, k) for s, k in scores if held[k][0] == held[a][0]][:5]
        for positive, p in same:
            fits = [(-s, k) for s, k in scores if held[k][0] != held[a][0] and 80 * positive <= -100 * s <= 100 * positive][:5]
            found |= {(a, p, i + 1, k, positive, s) for i, (s, k) in enumerate(fits)}
    return found


@pytest.mark.parametrize("spread", [0.2, 3.0])
def test_negatives_match_brute_force(spark, monkeypatch, spread):
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(4)]
    rows = []
    for key in range(600):
        size = rng.choice([0.1, 1.0, 4.0])
        vector = [size * (x + rng.gauss(0, spread)) for x in rng.choice(centres)]
        rows.append((key, vector[:rng.choice([8, 8, 8, 5])], rng.randrange(3)))
    rows += [(k, rows[1][1], k % 2) for k in range(600, 800)]  # one vector many times
    rows += [(900, None, 1), (910, [1.0, None], 1), (920, [float("nan")] * 8, 1), (930, [float("inf")] * 8, 1),
             (940, rows[0][1], None), (None, rows[0][1], 1), (950, [0.0] * 8, 1), (960, [], 2), rows[10]]
    df = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, embedding array<float>, label int, score int")
    exact = [(r.vec_id, r.embedding, r.label) for r in df.collect()]
    got = hard_negatives.mine(df, F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in got.collect()} == brute_force(exact, set(range(0, 1000, 10)))


def test_pruning_keeps_every_row_that_reaches_the_cosine():
    import numpy as np

    rng = np.random.default_rng(1)
    rows = rng.normal(size=(2000, 16))
    rows[::2] = rows[0] + rng.normal(size=(1000, 16)) / 10
    lengths = np.linalg.norm(rows, axis=1)
    bucket = hard_negatives._Bucket(np.arange(2000), np.zeros(2000), rows, lengths)
    sizes = []
    for anchor in rows[:50]:
        direction = anchor / np.linalg.norm(anchor)
        reach = np.flatnonzero(rows @ direction / lengths >= 0.95)
        kept = bucket.feasible(direction, np.argsort(-np.abs(direction))[:4], 0.95)
        assert set(reach) <= set(kept)
        sizes.append(len(kept) - len(reach))
    assert sum(sizes) / len(sizes) < 500  # of 2,000 rows


def test_scores_beyond_a_double_stay_exact_and_an_empty_table_gives_no_rows(spark):
    df = spark.createDataFrame([(0, [1e7, 1.0], 1), (1, [1e7, 0.5], 1), (2, [1e7, 0.25], 2), (3, [1e30, 1.0], 3)],
                               "vec_id long, embedding array<double>, label int")
    found = [tuple(r) for r in hard_negatives.mine(df, F.col("vec_id") == 0).collect()]
    assert found == [(0, 1, 1, 2, 2560000000 ** 2 + 256 * 128, 2560000000 ** 2 + 256 * 64)]
    assert hard_negatives.mine(df.limit(0), F.col("vec_id") == 0).count() == 0
