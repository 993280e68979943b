"""Source mixing: targets against a step-by-step redistribution, and words taken against targets."""

import pytest

from cloudtally.llm import mixing
from tests.llm.rows import documents, odd_documents, prose


def plain_targets(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    """Hand out by weight, clamp, and give the excess to the others until none is above its limit."""
    target, clamped = [0.0] * len(sizes), set()
    while len(clamped) < len(sizes):
        left = share * sum(sizes) - sum(most * sizes[i] for i in clamped)
        free = [i for i in range(len(sizes)) if i not in clamped]
        total = sum(weights[i] for i in free)
        above = {i for i in free if left * weights[i] / total > most * sizes[i]}
        for i in free:
            target[i] = min(left * weights[i] / total, most * sizes[i])
        if not above:
            break
        clamped |= above
    return target


@pytest.mark.parametrize("sizes", [[100, 100, 100, 100], [10, 500, 90, 0, 7, 1000], [5]])
def test_targets(spark, sizes):
    rows = [(f"s{i}" if i else None, s) for i, s in enumerate(sizes)]
    got = mixing.fill_targets(spark.createDataFrame(rows, "source string, source_size long"), (5.0, 2.0, 1.0), 1.5, 2.0).collect()
    order = sorted(range(len(sizes)), key=lambda i: (i == 0, f"s{i}"))
    weights = dict(zip(order, [5.0, 2.0, 1.0] * 2))
    want = plain_targets(sizes, [weights[i] for i in range(len(sizes))], 1.5, 2.0)
    assert {r["source"]: pytest.approx(r["target"]) for r in got} == {s: w for (s, _), w in zip(rows, want, strict=True)}


def test_words_taken_come_near_targets(spark):
    docs = documents(spark, [(i, prose(i, 20 + i % 60), f"s{i % 4}") for i in range(800)])
    plan = {r["source"]: r for r in mixing.plan_mix(docs).collect()}
    taken, copies = {}, {}
    for r in mixing.mix(docs).collect():
        taken[r["source"]] = taken.get(r["source"], 0) + len(r["text"].split())
        copies[r["doc_id"]] = copies.get(r["doc_id"], 0) + 1
    assert all(abs(taken[s] - p["target"]) <= 40 for s, p in plan.items())
    assert max(copies.values()) <= 2
    again = sorted(r["doc_id"] for r in mixing.mix(docs.repartition(7)).collect())
    assert again == sorted(i for i, n in copies.items() for _ in range(n))


def test_no_document_is_taken_more_often_than_allowed(spark):
    # One source reaches its limit. A third of its documents have no words.
    docs = documents(spark, [(i, prose(i, 5) if i % 3 else "", "a") for i in range(90)] + [(900 + i, prose(i, 400), "b") for i in range(9)])
    plan = {r["source"]: r for r in mixing.plan_mix(docs).collect()}
    assert plan["a"]["target"] == 2 * plan["a"]["source_size"]
    copies = {r["doc_id"]: r["count"] for r in mixing.mix(docs).groupBy("doc_id").count().collect()}
    assert {copies[i] for i in range(90)} == {2} and max(copies.values()) == 2


def test_odd_rows(spark):
    docs = odd_documents(spark, "source_size", "mix_plan", "copy")
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.where("source IS NULL").count() > 0
    assert mixing.mix(docs.limit(0)).count() == 0
