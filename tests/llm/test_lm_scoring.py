"""Language-model scores: unigram counts against plain Python, and better predictions from context."""

import random
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from cloudtally.llm import lm_scoring
from cloudtally.llm.suffix_model import SuffixModel, gram_codes
from cloudtally.llm.word_tree import branch, longer
from tests.llm.rows import documents, odd_documents, prose


def plain_scores(docs, train):
    words = {i: [*(t or "").encode().lower().split(), b"\n"] for i, t in docs}
    times = Counter(w for i, t in words.items() if train(i) for w in t)
    total, kinds = sum(times.values()), len(times)
    score = lambda w: log10((times.get(w, 0) + 0.5) / (total + 0.5 * (kinds + 1)))
    return {i: (len(t), sum(w in times for w in t), total, sum(map(score, t))) for i, t in words.items()}


@pytest.mark.parametrize("frequent", [1e-6, 0.01])
def test_base_score(spark, monkeypatch, frequent):
    monkeypatch.setattr(lm_scoring, "FREQUENT_WORD", frequent)
    texts = {i: prose(i, 40 + i) for i in range(60)} | {60: None, 61: "", 62: "Unseen UNSEEN"}
    scored = lm_scoring.score(documents(spark, texts), F.col("doc_id") % 3 != 0).collect()
    want = plain_scores(texts.items(), lambda i: i % 3 != 0)
    for r in scored:
        n, known, total, base = want[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (n, known, total)
        assert r["base_score"] == pytest.approx(base)
    assert len(scored) == len(texts)


def test_context_helps_on_held_out_texts(spark):
    """Two made-up languages with the same number of words: context tells which one a text is in."""
    words = [[f"{a}{b}{end}" for a in "bdfg" for b in "aeiou"] for end in ("ka", "mo")]
    texts = {i: " ".join(random.Random(i).choices(words[i % 2], k=80)) for i in range(300)}
    scored = lm_scoring.score(documents(spark, texts), F.col("doc_id") >= 60).where("doc_id < 60").collect()
    # Knowing the language halves the words to choose from, which saves log10(2) a word.
    assert np.mean([r["score"] - r["base_score"] for r in scored]) == pytest.approx(80 * log10(2), rel=0.1)


def test_next_word_probabilities_add_up(spark):
    """Made-up words with the same ending, each of which mostly has one other word after it."""
    vocabulary = [f"{a}{b}ing" for a in "bdfgklmn" for b in "aeiou"]
    after = dict(zip(vocabulary, vocabulary[1:] + vocabulary[:1]))
    texts = {}
    for i in range(200):
        draw, text = random.Random(i), [vocabulary[i % 40]]
        while len(text) < 60:
            text.append(after[text[-1]] if draw.random() < 0.8 else draw.choice(vocabulary))
        texts[i] = " ".join(text)
    _, tree, total, distinct = lm_scoring.learn(documents(spark, texts))
    values = {r["code"]: r["value"] for r in tree.collect()}
    times = Counter(w for t in texts.values() for w in (*t.encode().split(), lm_scoring.END))
    assert (sum(times.values()), len(times)) == (total, distinct)
    codes = lm_scoring.short_codes(lm_scoring.word_hashes([[w.encode() for w in vocabulary]]))  # the end is last
    share = np.array([times[w.encode()] for w in vocabulary] + [times[lm_scoring.END], 0]) + 0.5
    share /= total + 0.5 * (distinct + 1)

    def add_context(shares, context):
        """The shares of all words, and of unseen ones, after a context; unchanged if it is not in the tree."""
        own = values.get(int(branch(context, 0)), 0)
        return shares * 10 ** (own + np.array([values.get(int(branch(context, w)), 0) for w in codes] + [0]))

    for k in range(40):
        one = add_context(share, codes[k])
        assert one.sum() == pytest.approx(1)
        assert one[(k + 1) % 40] == pytest.approx(0.8, abs=0.1)
        assert add_context(one, longer(codes[k - 1], codes[k])).sum() == pytest.approx(1)


def test_tree_probabilities_add_up():
    texts = [bytes(random.Random(i).choices(b"abc", k=50)) for i in range(40)]
    codes, times = np.unique(gram_codes(texts, 2), return_counts=True)
    grams, counts = [], []
    for d in range(3):
        found, place = np.unique(codes & ((1 << 8 * (d + 1)) - 1), return_inverse=True)
        grams.append(found)
        counts.append(np.bincount(place, weights=times))
    tree = SuffixModel(2, grams, counts)
    shares = 10.0 ** tree.scores.reshape(-1, tree.width)
    unseen = 256 - (tree.width - 1)
    assert np.allclose(shares[:, :-1].sum(axis=1) + unseen * shares[:, -1], 1, atol=1e-4)
    long = b"abcab" * 2000
    assert tree.score([long])[0] == pytest.approx(sum(tree.score([long[:4096]])) * len(long) / 4096, rel=0.01)
    assert tree.score([]).tolist() == []


def test_odd_rows(spark):
    docs = odd_documents(spark, "row", "n_tokens")
    assert lm_scoring.score(docs, F.lit(True)).count() == docs.count()
    assert lm_scoring.score(docs, F.lit(False)).count() == docs.count()
    assert lm_scoring.score(docs.limit(0), F.lit(True)).count() == 0
