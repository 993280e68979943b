"""A text quality classifier trained on the votes of heuristic labellers.

Overlapping heuristic labellers vote on a bounded sample of documents. A label
model estimates their accuracies by expectation-maximisation and turns the
votes into posterior labels. These train a linear scorer over hashed features,
the document's words and the ranges its signals fall in, which then scores
every whole text of the corpus. The scorer also judges texts on which the
labellers abstain, by the words and signals they share with others.

There are two questions with a scorer each: is the text well formed, and is it
free of abuse? A document is kept if both answers are yes.

Abuse looks different in every language. A short list of insults covers
English; for the languages of texts that people have judged, the beginnings of
words that mark abusive texts are learned from a bounded sample of them. In a
language that neither covers, these labellers abstain unless they find abuse.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from math import log
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudtally.llm.corpus import read, read_if_present
from cloudtally.llm.votes import fit

# The scorers learn from at most this many documents; everything else covers the whole corpus.
SAMPLE_DOCUMENTS = 12_000
# Signs of abuse are learned from about this many judged texts at most.
JUDGED_TEXTS = 6_000
SEED = 31
BUCKETS = 1 << 18
# Labellers look at single signs and are often wrong, so their error rates are left to the votes.
LABELLERS_FIRM = 1e-3
STEPS = 150
KEEP_FROM = 0.5
SYMBOLS = b"#*$%&|<>{}\\^~=_@"
CAPITALS = bytes(range(65, 91))
LETTERS = CAPITALS + bytes(range(97, 123)) + bytes(range(128, 256))
ASCII = bytes(range(128))
PUNCTUATION = b".,;:!?\"'()[]"
# Common insults.
INSULTS = frozenset(
    b"asshole bastard bitch clown cretin cunt degenerate disgusting dumbass idiot imbecile loser lowlife moron "
    b"pathetic retard scum slut stupid subhuman trash vermin whore worthless".split()
)
# Frequent words of English, and of other languages in Latin script that English does not have.
ENGLISH = frozenset(b"and are for from have is of that the this to was with you".split())
NOT_ENGLISH = frozenset(
    "auf das der ein eine nicht und dans est les pas pour que une del el las los por che della il não uma een het och att".encode().split()
)
# Lengths in bytes of the word beginnings that are looked at.
BEGINNINGS = range(3, 9)
# A sign of abuse is in so many abusive texts, is so many times as frequent there as elsewhere, and gains so many nats.
LEAST_TEXTS, LEAST_RATIO, LEAST_GAIN = 5, 15.0, 12.0
# A language is covered if at least this share of a text's words is common in texts judged abusive.
COVERED_FROM = 0.1
# Limits of the ranges that a scorer tells apart for each signal.
RANGES = {
    "symbols": (0.02, 0.1, 0.3, 1.0),
    "capitals": (0.05, 0.15, 0.3, 0.6),
    "letters": (0.5, 0.7, 0.8, 0.9),
    "word_length": (3.0, 4.0, 7.0, 10.0),
    "repeated": (0.05, 0.2, 0.5, 0.8),
    "repeated_apart": (0.05, 0.2, 0.5, 0.8),
    "insults": (0.5, 1.5),
    "insult_share": (0.0005, 0.002),
    "english": (0.5,),
    "abusive_share": (0.0025, 0.005, 0.01),
    "covered": (0.5,),
}
Signals = dict[str, float]


@dataclass(frozen=True)
class Evidence:
    """What judged texts show: word beginnings that mark abuse, and the common words of the languages they cover."""

    signs: frozenset[bytes] = frozenset()
    common: frozenset[bytes] = frozenset()

    def abusive_share(self, words: list[bytes], plain: set[bytes]) -> float:
        """The share of words that begin with a sign of abuse."""
        found: set[bytes] = set()
        for k in {len(s) for s in self.signs}:
            if not self.signs.isdisjoint([w[:k] for w in plain]):
                found.update(w for w in plain if w[:k] in self.signs)
        if not found:
            return 0.0
        written = {w for w in set(words) if w.lower().strip(PUNCTUATION) in found}
        return sum(map(written.__contains__, words)) / len(words)


def learn_evidence(docs: DataFrame, judged: DataFrame | None, sample: int = JUDGED_TEXTS, seed: int = SEED) -> Evidence:
    """Learn signs of abuse from documents that ``judged`` (``doc_id``, ``toxic``) marks with 1 or 0."""
    if judged is None:
        return Evidence()
    judged = judged.where("toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    rows = judged.count()
    chosen = judged.where(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(max(rows, 1))) < sample).dropDuplicates(["doc_id"])
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 100):
                part = batch.iloc[first : first + 100]
                for toxic, group in part.groupby("toxic"):
                    in_texts, in_words = Counter(), Counter()
                    for text in group["text"]:
                        # The empty beginning counts all texts and words; a space ends whole words.
                        words = Counter(w.lower().strip(PUNCTUATION) for w in (text or b"").split())
                        pieces = Counter()
                        for w, n in words.items():
                            for piece in {w[:k] for k in BEGINNINGS if k <= len(w)} | {b"", w + b" "}:
                                pieces[piece] += n
                        in_texts.update(pieces.keys())
                        in_words.update(pieces)
                    yield pd.DataFrame({"piece": list(in_texts), "toxic": toxic, "texts": in_texts.values(), "words": [in_words[p] for p in in_texts]})

    def total(column: str, toxic: int) -> Column:
        return F.sum(F.when(F.col("toxic") == toxic, F.col(column)).otherwise(0))

    counted = (
        texts.select("text", "toxic")
        .mapInPandas(count, "piece binary, toxic int, texts long, words long")
        .groupBy("piece")
        .agg(*[total(c, t).alias(f"{c}_{t}") for c in ("texts", "words") for t in (0, 1)])
        .where(F.col("texts_1") >= LEAST_TEXTS)
        .collect()
    )
    found = {bytes(r["piece"]): r for r in counted}
    if b"" not in found:
        return Evidence()
    everything = found.pop(b"")
    signs = {p for p, r in found.items() if not p.endswith(b" ") and marks_abuse(r, everything)}
    shortest = {s for s in signs if not any(s[:k] in signs for k in range(1, len(s)))}
    return Evidence(frozenset(shortest), frozenset(p[:-1] for p in found if p.endswith(b" ")))


def marks_abuse(piece: dict[str, int], everything: dict[str, int]) -> bool:
    """Whether a word beginning is so much more frequent in abusive texts that chance does not explain it."""
    ratio = piece["words_1"] / everything["words_1"] * (everything["words_0"] + 1) / (piece["words_0"] + 0.5)
    abusive, other = piece["texts_1"], piece["texts_0"]
    share, usual = abusive / (abusive + other), everything["texts_1"] / (everything["texts_1"] + everything["texts_0"] + 1)
    gain = abusive * log(share / usual) + (other * log((1 - share) / (1 - usual)) if other else 0.0)
    return ratio >= LEAST_RATIO and share > usual and gain >= LEAST_GAIN


def is_english(plain: set[bytes], joined: bytes) -> bool:
    """Whether a text's words may be English: in Latin script, and not with more frequent words of other languages."""
    return len(ENGLISH & plain) >= len(NOT_ENGLISH & plain) and len(joined.translate(None, ASCII)) <= len(joined) / 4


def describe(text: bytes, evidence: Evidence) -> tuple[set[bytes], Signals]:
    """A text's distinct words, lower-cased and without punctuation around them, and figures about it.

    A text without words has neither.
    """
    words = text.split()
    if not words:
        return set(), {}
    plain = {w.lower().strip(PUNCTUATION) for w in set(words)}
    joined = b"".join(words)
    size = len(joined)
    insults = len(INSULTS & plain)
    return plain, {
        "symbols": (size - len(joined.translate(None, SYMBOLS))) / len(words),
        "capitals": (size - len(joined.translate(None, CAPITALS))) / size,
        "letters": (size - len(joined.translate(None, LETTERS))) / size,
        "word_length": size / len(words),
        "repeated": repeated_share(words, words[1:], words[2:]),
        "repeated_apart": repeated_share(words, words[2:], words[5:]),
        "insults": float(insults),
        "insult_share": insults / len(words),
        "english": float(is_english(plain, joined)),
        "abusive_share": evidence.abusive_share(words, plain),
        "covered": float(sum(map(evidence.common.__contains__, words)) >= COVERED_FROM * len(words)),
    }


def repeated_share(*columns: list[bytes]) -> float:
    """The share of word combinations, read side by side from shifted word lists, that have occurred before."""
    combinations = len(columns[-1])
    return 1 - len(set(zip(*columns))) / combinations if combinations else 0.0


def low(name: str, good_to: float, bad_from: float) -> Callable[[Signals], int | None]:
    """A labeller that votes for a text if a signal is low, against it if it is high, and abstains between."""
    return lambda s: None if name not in s or good_to < s[name] < bad_from else int(s[name] <= good_to)


def high(name: str, bad_to: float, good_from: float) -> Callable[[Signals], int | None]:
    """A labeller that votes for a text if a signal is high, against it if it is low, and abstains between."""
    return lambda s: None if name not in s or bad_to < s[name] < good_from else int(s[name] >= good_from)


def free_of(name: str, good_to: float, bad_from: float, language: str) -> Callable[[Signals], int | None]:
    """Like ``low``, but finding nothing only counts for a text in a language that the signal covers."""
    vote = low(name, good_to, bad_from)
    return lambda s: None if vote(s) and not s[language] else vote(s)


# The questions, each with its labellers.
LABELLERS = {
    "well_formed": (
        low("symbols", 0.02, 0.1),
        low("capitals", 0.15, 0.3),
        high("letters", 0.65, 0.85),
        low("repeated", 0.2, 0.5),
        low("repeated_apart", 0.2, 0.5),
        low("word_length", 7.0, 10.0),
    ),
    "free_of_abuse": (
        free_of("insults", 0.0, 2.0, "english"),
        free_of("insult_share", 0.0, 0.002, "english"),
        free_of("abusive_share", 0.005, 0.01, "covered"),
    ),
}


def buckets(words: set[bytes], signals: Signals) -> np.ndarray:
    """The hashed features of a text: its words, and the range of each signal."""
    found = {crc32(w) % BUCKETS for w in words}
    found.update(crc32(b"\t%s %d" % (n.encode(), np.searchsorted(RANGES[n], v))) % BUCKETS for n, v in signals.items())
    return np.fromiter(found, dtype=np.int64, count=len(found))


def posterior_labels(votes: Sequence[tuple[int | None, ...]]) -> np.ndarray:
    """The probability of a yes for each document, from its labellers' votes and their estimated accuracies."""
    counted = Counter(votes)
    model = fit(list(counted.items()), len(votes[0]), firm=LABELLERS_FIRM)
    known = {pattern: model.kinds(pattern)[0] for pattern in counted}
    return np.array([known[v] for v in votes])


def train(rows: Sequence[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic scorer, one per bucket and a constant at the end, by gradient steps of adaptive length."""
    lengths = np.array([len(r) + 1 for r in rows])
    features = np.concatenate([np.append(r, BUCKETS) for r in rows])
    owner = np.repeat(np.arange(len(rows)), lengths)
    starts = np.cumsum(lengths) - lengths
    weights, squares = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-6)
    for _ in range(STEPS):
        scores = np.add.reduceat(weights[features], starts)
        error = 1 / (1 + np.exp(-np.clip(scores, -50, 50))) - labels
        gradient = np.bincount(features, weights=error[owner], minlength=BUCKETS + 1) / len(rows) + 1e-5 * weights
        squares += gradient**2
        weights -= 0.1 * gradient / np.sqrt(squares)
    return weights


def fit_scorers(docs: DataFrame, evidence: Evidence, sample: int = SAMPLE_DOCUMENTS, seed: int = SEED) -> dict[str, np.ndarray]:
    """Train one scorer per question on a sample of at most ``sample`` documents, chosen by a hash of their ids.

    Documents on which all labellers of a question abstain teach its scorer nothing.
    """
    rows = docs.count()
    chosen = docs.where(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(max(rows, 1))) < int(sample * 0.95))

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = [describe(t or b"", evidence) for t in batch["text"]]
            out = {"buckets": [buckets(words, signals) for words, signals in seen]}
            for question, labellers in LABELLERS.items():
                out[question] = [[vote(signals) for vote in labellers] for _, signals in seen]
            yield pd.DataFrame(out)

    schema = "buckets array<long>, " + ", ".join(f"{q} array<int>" for q in LABELLERS)
    looked = chosen.select(F.col("text").cast("binary").alias("text")).mapInPandas(look, schema).limit(sample).collect()
    weights = {}
    for question in LABELLERS:
        voted = [r for r in looked if any(v is not None for v in r[question])]
        found = [np.array(r["buckets"], dtype=np.int64) for r in voted]
        trained = train(found, posterior_labels([tuple(r[question]) for r in voted])) if voted else np.zeros(BUCKETS + 1)
        weights[question] = trained.astype(np.float32)
    return weights


def scorer(weights: dict[str, np.ndarray], evidence: Evidence) -> Callable[[Column], Column]:
    """A column function from a text to the probability of a yes to each question, as one struct."""

    @F.pandas_udf(", ".join(f"{q} double" for q in weights))
    def score(texts: pd.Series) -> pd.DataFrame:
        found = [np.append(buckets(*describe(t or b"", evidence)), BUCKETS) for t in texts]
        sums = {q: np.array([w[f].sum(dtype=np.float64) for f in found]) for q, w in weights.items()}
        return pd.DataFrame({q: 1 / (1 + np.exp(-np.clip(s, -50, 50))) for q, s in sums.items()})

    return lambda text: score(text.cast("binary"))


def passes(scores: Column) -> Column:
    """Whether a text gets a yes to every question."""
    return F.least(*[scores[q] for q in LABELLERS]) >= KEEP_FROM


def learned_scorer(docs: DataFrame, judged: DataFrame | None) -> Callable[[Column], Column]:
    """The scorer that a corpus and its judged texts give."""
    evidence = learn_evidence(docs, judged)
    return scorer(fit_scorers(docs, evidence), evidence)


def keep_good(docs: DataFrame, judged: DataFrame | None = None) -> DataFrame:
    """The documents that are well formed and free of abuse, with all their columns.

    ``docs`` needs ``doc_id`` and ``text``. ``judged`` says with ``toxic`` (1 or
    0) which of them people found abusive; without it only English insults are
    known. A null or empty text has no signals
    and is judged by the scorers' constants, like the average text. Repeated
    rows are judged alike. An empty table gives no rows.
    """
    return docs.where(passes(learned_scorer(docs, judged)(F.col("text"))))


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scores of every document and whether it is kept."""
    docs = read(spark, data_dir, "documents")
    score = learned_scorer(docs, read_if_present(spark, data_dir, "labels"))
    scored = docs.select("doc_id", score(F.col("text")).alias("scores"))
    return scored.select("doc_id", "scores.*", passes(F.col("scores")).alias("kept"))
