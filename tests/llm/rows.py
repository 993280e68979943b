"""Small document tables that the tests of this folder build. All texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba ke li mo nu ra se ti vo za".split()


def prose(seed: int, words: int) -> str:
    """Invented sentences; the same seed gives the same text."""
    rng = random.Random(seed)
    made = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)]
    return " ".join(w + ("." if i % 9 == 8 else "") for i, w in enumerate(made)).capitalize() + "."


def documents(spark: SparkSession, texts: dict[int, str | None] | list[tuple], source: str | None = "a") -> DataFrame:
    """A documents table from ``{doc_id: text}`` or ``[(doc_id, text, source)]``."""
    rows = [(i, t, source) for i, t in texts.items()] if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, None, s, None) for i, t, s in rows], SCHEMA)


def odd_documents(spark: SparkSession, *clashing: str) -> DataFrame:
    """Nulls in every column but the id, empty, blank, tiny and very long texts, repeated rows, and extra columns."""
    long = prose(1, 30_000)
    texts = [None, "", " \n\t ", "word", long, long + " end", prose(2, 80), prose(2, 80), "é ü ß x", "a\x0bb\x0cc"]
    rows = [(i, t, None if i % 3 == 0 else f"s{i % 2}") for i, t in enumerate(texts)]
    df = documents(spark, rows + rows[3:8])
    for name in clashing:
        df = df.selectExpr("*", f"doc_id AS `{name}`")
    return df
