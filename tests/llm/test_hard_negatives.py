"""Hard negatives against a plain search through all rows. Vectors and labels are made up for the tests."""

import math
import random

import pytest

from cloudtally.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(rows: list[tuple], every: int) -> set[tuple]:
    scaled = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows}
    out = set()
    for anchor, (vector, label) in scaled.items():
        if anchor % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, (v, other) in scaled.items() if i != anchor and len(v) == len(vector))
            for positive, i, _ in [s for s in scores if s[2] == label][:5]:
                near = [s for s in scores if s[2] != label and -50 * positive <= -100 * s[0] <= -95 * positive]
                out |= {(anchor, i, rank, n, -positive, -score) for rank, (score, n, _) in enumerate(near[:3], 1)}
    return out


@pytest.mark.parametrize("dimensions, scale", [(2, 1.0), (8, 1.0), (3, 2.0**15)])
def test_equals_plain_search(spark, monkeypatch, dimensions, scale):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 90)
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", 20)
    rng = random.Random(dimensions)
    # Few different values, so that many scores are equal.
    rows = [(i, [scale * rng.choice([-1.0, -0.25, 0.0, 0.3, 0.5, 1.0]) for _ in range(dimensions)], rng.choices([1, 2, 3], [8, 2, 1])[0]) for i in range(400)]
    got = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), 10).collect()
    assert {tuple(r) for r in got} == plain(rows, 10) and len(got) > 100


def test_threshold_ends_the_search_early():
    import numpy as np

    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4000, 2)).round(3) * 1000
    lists = hard_negatives.SortedLists(np.arange(4000), np.zeros(4000), vectors)
    found, scores = lists.search(np.array([900.0, 5.0]), np.ones(4000, dtype=bool), np.array([-np.inf]), np.array([np.inf]), 3)
    assert len(found) < 1000 and sorted(scores)[-3:] == sorted(vectors @ [900.0, 5.0])[-3:]


def test_odd_rows(spark):
    rows = [(i, [0.1 * i, 1.0], i % 2) for i in range(12)]
    odd = [(20, None, 1), (21, [None, 1.0], 1), (22, [float("nan"), 1.0], 1), (23, [float("inf"), 1.0], 0), (24, [1.0, 1.0], None), (None, [1.0, 1.0], 1),
           (25, [], 1), (26, [1.0, 1.0, 1.0], 0), (28, [1.0], 0)]
    df = spark.createDataFrame(rows + odd + rows[:5], SCHEMA).selectExpr("*", "vec_id AS block", "label AS vector", "label AS windows")
    got = {tuple(r) for r in hard_negatives.mine(df, 4).collect()}
    assert got == plain(rows, 4) and got
    assert hard_negatives.mine(df.limit(0), 4).count() == 0
