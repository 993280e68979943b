"""Uniform sharding: exact sizes, gapless slots, and rows dealt evenly."""

from collections import Counter

import numpy as np

from cloudtally.llm import sharding
from tests.llm.rows import odd_documents


def test_sizes_and_slots(spark):
    rows = spark.range(0, 5003, 1, 7).selectExpr("id AS doc_id", "id AS shard", "id AS `odd.name`")
    dealt = sharding.shard_rows(rows, shards=24).toPandas()
    assert sorted(dealt["doc_id"]) == list(range(5003))
    assert (dealt["doc_id"] == dealt["odd.name"]).all()
    sizes = dealt.groupby("shard")["slot"].agg(["count", "min", "max", "nunique"])
    assert set(sizes["count"]) <= {208, 209} and len(sizes) == 24
    assert (sizes["min"] == 0).all() and (sizes["max"] == sizes["count"] - 1).all() and (sizes["nunique"] == sizes["count"]).all()


def test_rows_are_spread_evenly(spark):
    dealt = sharding.shard_rows(spark.range(0, 20000, 1, 4).withColumnRenamed("id", "doc_id"), shards=10).toPandas()
    first = dealt[dealt["doc_id"] < 5000]
    # A quarter of each shard comes from the first quarter, give or take five standard deviations.
    assert all(abs(n - 500) < 90 for n in Counter(first["shard"]).values())
    assert abs(np.corrcoef(dealt["doc_id"], dealt["slot"])[0, 1]) < 0.05


def test_matrix_adds_up():
    rows = np.array([5, 0, 17, 300, 1])
    sizes = sharding.even_sizes(323, 7)
    matrix = sharding.CommunicationMatrix(rows, sizes, 1)
    counts, before = zip(*(matrix.row(p) for p in range(5)), strict=True)
    assert [c.sum() for c in counts] == rows.tolist()
    assert (sum(counts) == sizes).all()
    assert all((before[p] == sum(counts[:p], np.zeros(7, dtype=int))).all() for p in range(5))


def test_large_totals_stay_in_bounds():
    rng = np.random.default_rng(0)
    available = np.array([3_000_000_000, 5, 2_000_000_000])
    for taken in (0, 7, 2_500_000_000, 5_000_000_005):
        counts = sharding.draw(rng, available, taken)
        assert counts.sum() == taken and (counts >= 0).all() and (counts <= available).all()


def test_large_totals_follow_the_exact_law():
    rng = np.random.default_rng(0)
    available = np.array([3, 3_999_999_997])
    drawn = [sharding.draw(rng, available, 200_000_000)[0] for _ in range(20_000)]
    # Each of the three rows is taken with probability 1/20.
    assert abs(np.mean(np.array(drawn) == 0) - 0.95**3) < 0.012
    half = [sharding.hypergeometric(rng, 2_000_000_000, 2_000_000_000, 1_000_000) for _ in range(300)]
    assert abs(np.mean(half) - 500_000) < 150 and abs(np.std(half) / 500 - 1) < 0.2


def test_odd_rows(spark):
    docs = odd_documents(spark, "slot", "origin")
    dealt = sharding.shard_rows(docs, shards=4)
    assert dealt.count() == docs.count()
    assert {"origin", "shard", "slot"} <= set(dealt.columns)
    assert sharding.shard_rows(docs.limit(0)).count() == 0
