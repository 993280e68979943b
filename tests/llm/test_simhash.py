"""Near-duplicates by SimHash against a comparison of all pairs."""

import random
from itertools import combinations

import numpy as np
import xxhash

from cloudtally.llm import simhash
from cloudtally.llm.components import components
from tests.llm.rows import documents, odd_documents, prose


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int], bits: int) -> dict[int, int]:
    label = {i: i for i in prints}
    while True:
        new = {i: min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= bits) for i in prints}
        if new == label:
            return label
        label = new


def test_fingerprint_matches_definition():
    for text in ["", "One", "one two", "A b c d", prose(3, 200), prose(4, 70_000)[:9000]]:
        assert simhash.fingerprint(text.encode()) % 2**64 == plain_fingerprint(text)


def test_groups_match_all_pairs(spark):
    texts = {}
    for i in range(60):
        words = prose(i % 12, 400).split()
        if i >= 12:
            words[i * 5] = "changed"
        texts[i] = " ".join(words)
    docs = documents(spark, texts)
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    assert got == plain_components(prints, 2)
    assert len(set(got.values())) < 60
    kept = {r["doc_id"] for r in simhash.keep_first(docs).collect()}
    assert kept == set(got.values())


def test_every_choice_of_differing_bytes_leaves_a_key_whole():
    for bits in (0, 1, 2, 3):
        keys = simhash.key_positions(bits)
        assert all(len(key) == 7 - bits for key in keys)
        assert all(any(not set(differing) & set(key) for key in keys) for differing in combinations(range(8), bits))
    assert len(simhash.key_positions(2)) == 11


def test_pairs_that_share_a_key_but_too_few_bytes_are_not_linked():
    key = simhash.key_positions(2)[0]
    apart = sum(1 << 8 * i for i in range(8) if i not in key)  # one bit in each of three bytes
    values = np.array([0, apart, apart & -apart], dtype=np.uint64)
    assert simhash.close_pairs(np.zeros(3, dtype=int), values, 2).tolist() == [0, 0, 0]
    assert simhash.close_pairs(np.zeros(2, dtype=int), values[:2], 2).tolist() == [0, 1]


def test_index_links_a_dense_group_without_losing_any(spark):
    rng = random.Random(7)
    base = [rng.getrandbits(64) for _ in range(20)]
    prints = sorted({b ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for b in base for _ in range(12)} | set(base))
    signed = np.array(prints, dtype=np.uint64).view(np.int64).tolist()
    found = components(simhash.fingerprint_links(spark.createDataFrame([(s,) for s in signed], "fingerprint long")))
    groups = {r["node"] % 2**64: r["component"] for r in found.collect()}
    want = plain_components({p: p for p in prints}, 2)
    for a in prints:
        for b in base:
            assert (want[a] == want[b]) == (groups.get(a, a) == groups.get(b, b))


def test_components_of_a_chain(spark):
    chain = [(i, i + 1) for i in range(50)] + [(100, 101)]
    found = components(spark.createDataFrame(chain, "a long, b long")).collect()
    labels = {r["node"]: r["component"] for r in found}
    assert len({labels[i] for i in range(51)}) == 1
    assert labels[100] == labels[101] != labels[0]
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_odd_rows(spark):
    docs = odd_documents(spark, "fingerprint", "component_id")
    labels = simhash.near_duplicates(docs).collect()
    assert len(labels) == docs.count()
    by_id = {r["doc_id"]: r for r in labels}
    assert by_id[0]["fingerprint"] == by_id[1]["fingerprint"] == by_id[2]["fingerprint"] == 0
    assert by_id[2]["component_id"] == 0
    assert simhash.keep_first(docs).columns == docs.columns
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
