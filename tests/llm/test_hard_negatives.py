"""Hard negatives against scoring all pairs."""

import math
import random

import numpy as np
import pytest

from urna.llm.hard_negatives import _Vectors, _Windows, hard_negatives, integer_vectors

SCHEMA = "vec_id bigint, label int, embedding array<float>, norm string"


def brute_force(rows, anchors, positives=5, negatives=10):
    best = lambda found, k: sorted(found, key=lambda f: (-f[0], f[1]))[:k]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = set()
    for a in anchors & rows.keys():
        label, vector = rows[a]
        scores = [(score(vector, v), i, lab) for i, (lab, v) in rows.items() if i != a]
        for p, positive, _ in best([s for s in scores if s[2] == label], positives):
            inside = [s for s in scores if s[2] != label and 30 * p <= 100 * s[0] <= 90 * p]
            out |= {(a, positive, rank, i, p, s) for rank, (s, i, _) in enumerate(best(inside, negatives), 1)}
    return out


def usable(rows):
    return {i: (lab, [math.floor(256 * x) for x in v]) for i, lab, v, _ in rows if None not in (i, lab, v) and all(x is not None and math.isfinite(x) for x in v)}


@pytest.mark.parametrize("spread", [0.1, 1.0])
def test_equals_scoring_all_pairs(spark, spread):
    r = random.Random(int(spread * 10))
    centres = [[r.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    near = lambda c: [float(np.float32(x + r.gauss(0, spread))) for x in c]
    rows = [(i, r.randrange(4), near(r.choice(centres)), "x") for i in range(1200)]
    rows += [(2000 + i, i % 3, rows[7][2], "x") for i in range(300)]
    rows += [(3000, None, [1.0], "x"), (3001, 1, None, "x"), (3002, 1, [float("nan")], "x"), (3003, 1, [None, 1.0], "x"), (None, 1, [1.0], "x")]
    rows += [(3004, 1, [0.0] * 6, "x"), (3005, 2, [], "x"), (3006, 2, [0.5, -0.25], "x"), (3007, 9, [1.0] * 6, "x"), (3008, 1, [float("inf")], "x")]
    anchors = set(range(0, 1200, 60)) | {2001, 3001, 3004, 3005, 3006, 3007}
    vectors = integer_vectors(spark.createDataFrame(rows + rows[:3], SCHEMA), "vec_id", "label", "embedding")
    got = hard_negatives(vectors, spark.createDataFrame([(a,) for a in anchors], "id bigint")).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == brute_force(usable(rows), anchors)


def test_no_vectors_give_no_rows(spark):
    none = integer_vectors(spark.createDataFrame([], SCHEMA), "vec_id", "label", "embedding")
    assert hard_negatives(none, none).collect() == []


def test_windows_bound_all_scores_and_leave_distant_ones_out():
    r = np.random.default_rng(2)
    vectors = np.floor(256 * np.repeat(np.eye(4), 600, axis=0) + r.normal(0, 8, (2400, 4))).astype(np.int64)
    norms = np.linalg.norm(vectors, axis=1)
    angles = np.arccos(np.clip(vectors @ np.eye(4) / norms[:, None], -1, 1))
    rows = _Vectors(np.arange(2400), np.zeros(2400, int), vectors, norms, angles)
    windows, some = _Windows(rows), rows.take(slice(0, 2400, 100))
    lower, upper = (np.repeat(b, windows.sizes, axis=1) for b in windows.bounds(some))
    scores, _ = windows.scores(some, np.ones((24, len(windows.sizes)), bool))
    assert (lower <= scores).all() and (scores <= upper).all()
    assert (upper < 0.5 * 256**2).mean() > 0.6
