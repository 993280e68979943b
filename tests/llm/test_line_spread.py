"""Boilerplate lines: exact around the threshold, by number of sites and not of copies."""

from cloudtally.llm import line_spread
from tests.llm.rows import documents, odd_documents


def test_removes_lines_by_number_of_sites(spark):
    rows = []
    for site in range(40):
        lines = [f"own {site}", *(f" line {n} " for n in range(41) if site < n), "", f"{'repeated on one site' if site == 0 else 'x' * site}"]
        rows += [(site * 10 + copy, "\n".join(lines), f"s{site}") for copy in range(3)]
    cleaned = line_spread.remove_boilerplate(documents(spark, rows), min_sites=10).collect()
    left = {line.strip() for r in cleaned for line in r["text"].split("\n")}
    assert {f"line {n}" for n in range(1, 10)} <= left
    assert not {f"line {n}" for n in range(10, 41)} & left
    assert "repeated on one site" in left and "" in left
    assert {r["doc_id"]: r["removed_lines"] for r in cleaned}[390] == 1


def test_odd_rows(spark):
    docs = odd_documents(spark, "removed_lines", "boilerplate", "line")
    cleaned = line_spread.remove_boilerplate(docs, min_sites=2)
    texts = {r["doc_id"]: r["text"] for r in cleaned.collect()}
    assert texts[0] is None and texts[1] == "" and texts[2] == " \n\t "
    # Two documents on different sites hold the same single line.
    assert texts[6] == texts[7] == ""
    assert cleaned.count() == docs.count()
    assert line_spread.remove_boilerplate(docs.limit(0)).count() == 0
