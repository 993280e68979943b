"""Weak supervision: combine heuristic rules that vote or abstain into one probability.

Each rule votes 1 (good), 0 (bad) or abstains (null). No true labels are
known. Expectation-maximisation estimates the rules' accuracies from how their
votes agree. Good documents are much alike, but there are many ways to be bad,
and most rules know only one of them. So the model has one kind of good
document and, for each rule, one kind of bad document that this rule is good
at finding; how often every rule objects is estimated for each kind. A single
reliable rule can then outvote the others, which do not see what it sees.

Only the distinct vote patterns and their shares of all documents are needed:
with r rules there are at most 3 ** r of them, whatever the size of the corpus.
The same mix of votes gives the same model for a corpus of any size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import prod

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The estimate ends when no figure of the model changes by more than this, or after so many rounds.
SETTLED, MOST_ROUNDS = 1e-9, 20_000
# How often a rule objects at first: to good documents, to its own kind of bad ones, and to other bad ones.
ON_GOOD, ON_OWN_KIND, ON_OTHER_KINDS = 0.005, 0.9, 0.2
# The first guess weighs as much as so many times all documents. It is firm on what tells the kinds apart: good documents
# get few objections, and a rule sees its own kind of fault. Without that, a fault that only one rule sees could as well
# be that rule's error. How often rules see each other's faults, and how common every kind is, is left to the votes.
FIRM, LOOSE = 10.0, 1e-4


@dataclass(frozen=True)
class LabelModel:
    """Shares of the kinds of documents, good ones first, and how often each rule objects to each kind."""

    shares: tuple[float, ...]
    objections: tuple[tuple[float, ...], ...]

    def kinds(self, votes: Sequence[int | None]) -> list[float]:
        """The posterior probability of each kind, given the votes on one document."""
        weights = [
            share * prod(1.0 if v is None else 1 - p if v else p for v, p in zip(votes, rates, strict=True))
            for share, rates in zip(self.shares, self.objections, strict=True)
        ]
        return [w / sum(weights) for w in weights]

    def probability(self, votes: Sequence[Column]) -> Column:
        """The posterior probability of good, as a column."""
        weights = []
        for share, rates in zip(self.shares, self.objections, strict=True):
            weight = F.lit(share)
            for vote, rate in zip(votes, rates, strict=True):
                weight = weight * F.when(vote == 1, F.lit(1 - rate)).when(vote == 0, F.lit(rate)).otherwise(F.lit(1.0))
            weights.append(weight)
        return weights[0] / sum(weights[1:], weights[0])


def first_guess(rules: int) -> LabelModel:
    own = [tuple(ON_OWN_KIND if rule == kind else ON_OTHER_KINDS for rule in range(rules)) for kind in range(rules)]
    return LabelModel((0.5, *[0.5 / rules] * rules), ((ON_GOOD,) * rules, *own))


def fit(patterns: Sequence[tuple[Sequence[int | None], float]], rules: int, firm: float = FIRM) -> LabelModel:
    """Estimate a model from vote patterns and their counts; without any, the first guess stands.

    ``firm`` is how much the guess of what tells the kinds apart weighs. Rules that
    are often wrong about good documents need a low one.
    """
    guess = first_guess(rules)
    if not patterns:
        return guess
    part = np.array([count for _, count in patterns], dtype=float)
    part /= part.sum()
    agreed, objected = (np.array([[v == side for v in votes] for votes, _ in patterns], dtype=float) for side in (1, 0))
    guess_shares, guess_rates = np.array(guess.shares), np.array(guess.objections)
    weight = np.vstack([np.full(rules, firm), np.where(np.eye(rules, dtype=bool), firm, LOOSE)])
    shares, rates = guess_shares, guess_rates
    for _ in range(MOST_ROUNDS):
        likely = np.log(shares) + agreed @ np.log1p(-rates).T + objected @ np.log(rates).T
        kinds = np.exp(likely - likely.max(axis=1, keepdims=True))
        kinds *= (part / kinds.sum(axis=1))[:, None]
        new_shares = (kinds.sum(axis=0) + LOOSE * guess_shares) / (1 + LOOSE)
        against = kinds.T @ objected + weight * guess_rates
        new_rates = against / (against + kinds.T @ agreed + weight * (1 - guess_rates))
        moved = max(np.abs(new_shares - shares).max(), np.abs(new_rates - rates).max())
        shares, rates = new_shares, new_rates
        if moved < SETTLED:
            break
    return LabelModel(tuple(shares.tolist()), tuple(map(tuple, rates.tolist())))


def fit_columns(df: DataFrame, votes: Sequence[str]) -> LabelModel:
    """Estimate a model from vote columns; only the counted patterns reach the driver."""
    counted = df.groupBy(*votes).agg(F.count("*").alias("documents")).collect()
    return fit([(tuple(r[v] for v in votes), r["documents"]) for r in counted], len(votes))
