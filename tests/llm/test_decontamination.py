"""Benchmark search: planted items are found, near misses are not."""

from cloudtally.llm import decontamination
from tests.llm.rows import documents, odd_documents, prose


def items(spark, texts):
    return spark.createDataFrame(list(texts.items()), "item_id long, text string")


def test_finds_planted_items(spark):
    tests = {i: prose(500 + i, 8 + 9 * i) for i in range(12)}
    docs, planted = {}, set()
    for i in range(12):
        docs[i] = f"{prose(i, 3000)} {tests[i].upper()} {prose(i + 50, 400)}"
        planted.add((i, i))
    # One changed word breaks five shingles of a long item, which leaves more than 80%, and most of a short one.
    for i, stays in ((11, True), (1, False)):
        words = tests[i].split()
        words[len(words) // 2] = "changed"
        docs[20 + i] = f"{prose(i, 100)} {' '.join(words)} {prose(i, 100)}"
        planted |= {(20 + i, i)} if stays else set()
    docs[40] = " ".join(tests[10].split()[:40])
    docs[41] = prose(77, 5000)
    found = decontamination.contained_items(documents(spark, docs), items(spark, tests))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == planted
    clean = decontamination.remove_contaminated(documents(spark, docs), items(spark, tests))
    assert {r["doc_id"] for r in clean.collect()} == set(docs) - {d for d, _ in planted}


def test_short_items_inside_sentences(spark):
    tests = items(spark, {0: "Capital of Freedonia", 1: "Sylvania!", 2: prose(3, 12)})
    docs = documents(spark, {
        0: f"{prose(1, 60)} What is the capital of Freedonia? {prose(2, 60)}", 1: "Of Freedonia, the capital", 2: "In Sylvania.",
        3: f"{prose(3, 12)} The capital of Freedonia", 4: "capital of",
    })
    found = decontamination.contained_items(docs, tests).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 0), (2, 1), (3, 0), (3, 2)}


def test_odd_rows(spark):
    docs = odd_documents(spark, "item_id", "shingles")
    tests = items(spark, {0: None, 1: "", 2: "word", 3: prose(2, 80)})
    found = decontamination.contained_items(docs, tests).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(3, 2), (6, 3), (7, 3)}
    assert decontamination.remove_contaminated(docs, tests).columns == docs.columns
    assert decontamination.contained_items(docs.limit(0), tests).count() == 0
    assert decontamination.contained_items(docs, tests.limit(0)).count() == 0
