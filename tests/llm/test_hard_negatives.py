"""Hard negatives against a comparison of every anchor with every row."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import hard_negatives

DICE = np.random.default_rng(4)
CENTRES = DICE.standard_normal((6, 8))
SCHEMA = "vec_id long, embedding array<double>, label string, angles string, score int, block int"


def made_up_vectors():
    x = CENTRES[DICE.integers(0, 6, 700)] + DICE.standard_normal((700, 8)) * 0.15
    x[100:180] = x[100]  # copies, so that many scores tie
    x[5], x[6] = 0, 3e5  # the second has scores beyond the exact range of a double
    rows = [(k, v.tolist(), str(DICE.integers(0, 3))) for k, v in enumerate(x)]
    odd = [(700, None, "1"), (701, [], "1"), (702, [1.0, None] * 4, "1"), (703, [float("nan")] * 8, "1"), (704, [float("inf")] * 8, "1"), (710, [0.5] * 8, None), (None, [0.5] * 8, "1"), (720, [1e30] * 8, "0")]
    return rows, odd + [(k, DICE.standard_normal(3).tolist(), "ab"[k % 2]) for k in range(800, 840)]


def expected(rows, anchors):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    x = np.floor(256 * np.array([r[1] for r in rows])).astype(np.int64).astype(object)
    out = set()
    for a in np.flatnonzero(ids % anchors == 0):
        score = x @ x[a]
        order = sorted(range(len(ids)), key=lambda k: (-score[k], ids[k]))
        for p in [k for k in order if labels[k] == labels[a] and k != a][:5]:
            found = [k for k in order if labels[k] != labels[a] and 80 * score[p] <= 100 * score[k] <= 100 * score[p]][:5]
            out |= {(ids[a], ids[p], rank, ids[n], score[p], score[n]) for rank, n in enumerate(found, 1)}
    return out


def test_mined_rows_match_brute_force(spark):
    rows, odd = made_up_vectors()
    table = spark.createDataFrame([(*r, "clash", 1, 2) for r in rows + odd + rows[:40]], SCHEMA)
    found = hard_negatives.mine(table, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == expected(rows, 10) | expected(odd[-40:], 10)
    assert hard_negatives.mine(table.where("vec_id = -1"), F.lit(True)).count() == 0


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_bounds_hold_and_skip_far_windows(spread):
    x = np.floor(256 * (CENTRES[np.arange(3000) % 6] + DICE.standard_normal((3000, 8)) * spread))
    directions = hard_negatives.spread_directions(x[:500])
    stored = hard_negatives.angles(x, directions)
    rows = hard_negatives.in_windows(np.arange(3000), np.zeros(3000, np.int64), x, stored)
    low, high = hard_negatives.score_bounds(x[:50], stored[:50], rows)
    score = x[:50] @ rows.vectors.T
    window = np.arange(3000) // hard_negatives.WINDOW
    assert (low[:, window] <= score).all() and (score <= high[:, window]).all()
    if spread < 0.1:
        best = score.max(axis=1)
        assert (high >= 0.8 * best[:, None]).mean() < 0.6
