"""Removal of repeated passages against a plain search over all windows."""

import pytest

from cloudtally.llm import substrings
from tests.llm.rows import documents, odd_documents, prose


def plain_result(docs):
    first = {}
    split = [(i, (t or "").encode().split()) for i, t in docs]
    for i, words in split:
        for a in range(len(words) - 49):
            window = tuple(words[a : a + 50])
            first[window] = min(first.get(window, i), i)
    out = []
    for i, words in split:
        gone = {a + k for a in range(len(words) - 49) if first[tuple(words[a : a + 50])] < i for k in range(50)}
        out.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return sorted(out)


@pytest.mark.parametrize("crowded_above", [5000, 2])
def test_matches_plain_search(spark, monkeypatch, crowded_above):
    monkeypatch.setattr(substrings, "GROUP_SEGMENTS", crowded_above)
    passage = prose(99, 70)
    texts = {i: f"{prose(i, 30 + i)} {passage} {prose(i + 100, 20)}" for i in range(12)}
    texts |= {20: texts[3], 21: " ".join(passage.split()[:50]), 22: " ".join(passage.split()[:49]), 23: "a " * 200, 24: "a " * 60}
    got = sorted(tuple(r) for r in substrings.remove_repeats(documents(spark, texts)).collect())
    assert got == plain_result(texts.items())


def test_odd_rows(spark):
    docs = odd_documents(spark, "starts", "windows", "text_key")
    got = sorted(tuple(r) for r in substrings.remove_repeats(docs).collect())
    assert got == plain_result([(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()])
    assert substrings.remove_repeats(docs.limit(0)).count() == 0
