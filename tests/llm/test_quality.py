"""Rule votes, their label model, text statistics, and the trained classifier."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cloudtally.llm import quality_classifier, quality_rules, votes
from tests.llm.rows import documents, odd_documents, prose


def test_label_model_trusts_the_only_rule_that_sees_a_fault():
    patterns = [((1, 1, 1), 900), ((0, 1, 1), 80), ((1, 0, 0), 50), ((None, 1, None), 10), ((None, None, None), 5)]
    model = votes.fit(patterns, 3)
    good = {p: model.kinds(p)[0] for p, _ in patterns}
    assert good[1, 1, 1] > 0.9 and good[0, 1, 1] < 0.5 and good[1, 0, 0] < 0.1
    assert good[None, None, None] == pytest.approx(model.shares[0])
    assert votes.fit([], 3).shares[0] == pytest.approx(0.5)


@pytest.mark.parametrize("times", [1, 10, 10**6])
def test_label_model_does_not_depend_on_corpus_size(times):
    patterns = [((1, 1, 1), 900), ((0, 1, 1), 33), ((1, 0, 0), 20), ((1, 1, None), 40), ((1, 0, 1), 1)]
    model = votes.fit([(p, n * times) for p, n in patterns], 3)
    good = {p: round(model.kinds(p)[0], 6) for p, _ in patterns}
    assert good == {p: round(votes.fit(patterns, 3).kinds(p)[0], 6) for p, _ in patterns}
    # What one rule alone often objects to is a fault; a single objection may be an error.
    assert good[0, 1, 1] < 0.5 and good[1, 0, 0] < 0.5 < good[1, 0, 1]


def test_probability_column_matches_model(spark):
    model = votes.fit([((1, 1), 90), ((0, 1), 10), ((0, None), 5)], 2)
    rows = [(a, b) for a in (0, 1, None) for b in (0, 1, None)]
    df = spark.createDataFrame(rows, "a int, b int").withColumn("p", model.probability([F.col("a"), F.col("b")]))
    for r in df.collect():
        assert r["p"] == pytest.approx(model.kinds((r["a"], r["b"]))[0])


def plain_statistics(text):
    text = text or ""
    words = [w.decode() for w in text.encode().split()]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.encode().split()]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_statistics_match_definition(spark):
    docs = odd_documents(spark, "words", "n_words").unionByName(
        documents(spark, {50: "a b c a b c a", 51: "x\ny\nx\n\n \nx", 52: "### a|b <c> é*", 53: "b b b b b"}), allowMissingColumns=True
    )
    got = quality_rules.judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    want = [(r["doc_id"], *plain_statistics(r["text"])) for r in docs.select("doc_id", "text").collect()]
    assert sorted(map(tuple, got)) == sorted(want)
    assert quality_rules.judge(docs.limit(0)).count() == 0


def mixed_documents():
    """Clean prose, and three kinds of junk made up for the test; the label says which is which."""
    rows = {}
    for i in range(400):
        text, words = prose(i, 120 + i % 80), prose(i, 60).split()
        junk = {0: " ".join(w + "***" for w in words), 1: (" ".join(words[:20]).upper() + "!! ") * 4, 2: " | ".join(words)}
        rows[i] = (junk[i // 10 % 3], False) if i % 10 == 0 else (text, True)
    return rows


def test_rules_keep_prose_and_reject_junk(spark):
    rows = mixed_documents()
    judged = quality_rules.judge(documents(spark, {i: t for i, (t, _) in rows.items()})).collect()
    assert {r["doc_id"]: r["kept"] for r in judged} == {i: good for i, (_, good) in rows.items()}


def test_classifier_accuracy(spark):
    rows = mixed_documents()
    texts = {i: t for i, (t, _) in rows.items()}
    for i in range(1, 400, 10):
        texts[i] += " you idiot, you pathetic worthless loser. You stupid clown."
    docs = documents(spark, texts)
    kept = {r["doc_id"] for r in quality_classifier.keep_good(docs).collect()}
    good = {i for i, (_, g) in rows.items() if g and i % 10 != 1}
    assert len(kept ^ good) <= 8
    assert len(good - kept) <= 3


def test_abuse_in_a_language_without_a_word_list(spark):
    """Invented words stand for insults in an invented language, marked by its frequent word "und"; half is judged."""
    texts = {}
    for i in range(600):
        words = prose(i, 100).split()
        words[::10] = ["und"] * 10
        if i % 5 == 0:
            words[5::20] = [f"grumpf{end}" for end in ("a", "el", "ix", "o", "ung")]
        texts[i] = " ".join(words)
    docs = documents(spark, texts)
    judged = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int")
    kept = {r["doc_id"] for r in quality_classifier.keep_good(docs, judged).collect()}
    unjudged = range(300, 600)
    assert sum(i in kept for i in unjudged if i % 5 == 0) <= 2
    assert sum(i not in kept for i in unjudged if i % 5) <= 5


def test_insult_list_abstains_on_other_languages():
    none = quality_classifier.Evidence()
    votes_on = lambda text: {v(quality_classifier.describe(text.encode(), none)[1]) for v in quality_classifier.LABELLERS["free_of_abuse"]}
    assert votes_on("the house of the people is old") == {1, None}
    assert votes_on("das Haus und der Garten") == votes_on("дом и сад") == {None}
    assert votes_on("das ist ein idiot und ein moron") == {0, None}


def test_classifier_on_odd_rows(spark):
    docs = odd_documents(spark, "scores", "kept")
    assert quality_classifier.keep_good(docs).columns == docs.columns
    assert quality_classifier.keep_good(docs.limit(0)).count() == 0
