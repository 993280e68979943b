"""Judge documents by quality rules whose votes are weighed by estimated accuracy.

Instead of dropping a document as soon as one rule objects, each rule votes
for or against it or abstains, and the rules' accuracies, estimated over the
whole corpus, decide how much each vote counts. Only hard limits on length and
repetition reject by themselves. All steps are built-in column functions over
one row per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudtally.llm.corpus import read, stored, words
from cloudtally.llm.votes import fit_columns

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
KEEP_FROM = 0.5
WINDOW = 3
# Each rule compares a share with two limits: it votes for a document up to the first and against it from the second.
RULES = {
    "symbols": ("n_symbols", "n_words", 0.02, 0.1),
    "repetition": ("n_repeat_words", "n_words", 0.1, 0.3),
    "duplicate_lines": ("n_dup_lines", "n_lines", 0.1, 0.5),
    "capitals": ("n_capitals", "word_chars", 0.15, 0.3),
}
# Mean characters per word: votes for within the inner limits, against outside the outer ones.
WORD_LENGTH = (3.0, 4.0, 7.0, 10.0)


def count_only(text: Column, characters: str) -> Column:
    """How many characters of a text are in a regular-expression class."""
    return F.char_length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and counts that describe each text: words, their characters, symbols, capitals, lines, repetition.

    A word counts as repeated if it lies in a window of three words that the
    text holds twice or more. Windows are compared by a 64-bit hash within one
    text: sorted with their positions, equal windows are neighbours.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    split = docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        F.char_length(F.regexp_replace("text", r"[ \t-\r]+", "")).cast("long").alias("word_chars"),
        count_only(F.col("text"), "#*$%&|<>").alias("n_symbols"),
        count_only(F.col("text"), r"\p{Lu}").alias("n_capitals"),
        lines.alias("lines"),
        words(F.col("text")).alias("words"),
    )
    word = F.col("words")
    windows = F.transform(
        F.when(F.size(word) >= WINDOW, F.sequence(F.lit(0), F.size(word) - WINDOW)).otherwise(F.array().cast("array<int>")),
        lambda i: F.struct(F.xxhash64(*[F.get(word, i + k) for k in range(WINDOW)]).alias("window"), i.alias("at")),
    )
    placed = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_capitals",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(windows).alias("windows"),
    )
    window = F.col("windows")
    repeated = F.filter(
        window,
        lambda w, i: (w["window"] == F.get(window, i - 1)["window"]) | (w["window"] == F.get(window, i + 1)["window"]),
    )
    starts = placed.withColumn("starts", F.sort_array(F.transform(repeated, lambda w: w["at"]))).drop("windows")
    start = F.col("starts")
    new_words = F.transform(start, lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get(start, i + 1) - s, F.lit(WINDOW))))
    return starts.withColumn("n_repeat_words", F.aggregate(new_words, F.lit(0).cast("long"), lambda n, x: n + x)).drop("starts")


def votes() -> dict[str, Column]:
    """Each rule's vote on a row of text statistics: 1 for the document, 0 against it, null to abstain."""
    out = {}
    for name, (part, whole, good_to, bad_from) in RULES.items():
        share = F.try_divide(part, whole)
        out[name] = F.when(share <= good_to, 1).when(share >= bad_from, 0)
    lowest, low, high, highest = WORD_LENGTH
    length = F.try_divide("word_chars", "n_words")
    out["word_length"] = F.when(length.between(low, high), 1).when(~length.between(lowest, highest), 0)
    return out


def judge(docs: DataFrame) -> DataFrame:
    """Per document its text statistics, ``base_failed``, ``quality`` (probability of being good) and ``kept``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    text is an empty one: every rule abstains and the length limit rejects it.
    Repeated rows are judged one by one. An empty table gives no rows.
    """
    measured = stored(text_statistics(docs), "statistics")
    rules = votes()
    names = list(rules)
    voted = measured.withColumns(rules)
    model = fit_columns(voted, names)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = voted.withColumns({"base_failed": failed, "quality": model.probability([F.col(n) for n in names])})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= KEEP_FROM)).drop(*names)


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return judge(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )
