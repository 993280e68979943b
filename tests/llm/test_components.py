"""Connected components of chains, rings and stars."""

import random

from cloudtally.llm import components


def test_ordered_chain_takes_few_rounds(spark, monkeypatch):
    rounds, store = [], components.stored

    def counting(df, name):
        rounds.append(name)
        return store(df, name)

    monkeypatch.setattr(components, "stored", counting)
    chain = [(i, i + 1) for i in range(1000)]
    star = [(5000, 5001 + i) for i in range(50)]
    ring = [(7000 + i, 7000 + (i + 1) % 30) for i in range(30)]
    links = chain + star + ring + [(9, 9), (1, 0)]
    random.Random(1).shuffle(links)
    got = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert set(got) == set(range(1001)) | set(range(5000, 5051)) | set(range(7000, 7030))
    for group in (range(1001), range(5000, 5051), range(7000, 7030)):
        assert len({got[i] for i in group}) == 1 and got[group[0]] in group
    assert rounds.count("members") <= 15
