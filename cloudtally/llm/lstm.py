"""A small bidirectional LSTM in numpy that gives every step of a sequence a probability."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Direction:
    """Weights of one reading direction: for the inputs, for the last output, and constants. Gates: in, forget, out, new."""

    inputs: np.ndarray
    last: np.ndarray
    constant: np.ndarray

    def read(self, rows: np.ndarray, places: Sequence[np.ndarray]) -> list[tuple[np.ndarray, ...]]:
        """Run over sequences side by side; ``places`` says which rows come at each time, longest sequence first.

        Returns per time the gates, the memory before and after, and the output before and after.
        """
        size = self.last.shape[0]
        prepared = rows @ self.inputs + self.constant
        memory = output = np.zeros((len(places[0]), size), dtype=rows.dtype)
        out = []
        for now in places:
            n = len(now)
            gates = prepared[now] + output[:n] @ self.last
            gates[:, : 3 * size] = sigmoid(gates[:, : 3 * size])
            gates[:, 3 * size :] = np.tanh(gates[:, 3 * size :])
            let_in, forget, let_out, new = np.split(gates, 4, axis=1)
            changed = forget * memory[:n] + let_in * new
            shown = let_out * np.tanh(changed)
            out.append((gates, memory[:n], changed, output[:n], shown))
            memory, output = changed, shown
        return out

    def gradients(
        self, rows: np.ndarray, places: Sequence[np.ndarray], run: list[tuple[np.ndarray, ...]], errors: np.ndarray
    ) -> list[np.ndarray]:
        """Gradients of the three weight arrays, given those of the outputs in row order."""
        size = self.last.shape[0]
        found = [np.zeros_like(w) for w in (self.inputs, self.last, self.constant)]
        later_output = later_memory = np.zeros((0, size), dtype=rows.dtype)
        for now, (gates, memory, changed, output, shown) in zip(reversed(places), reversed(run), strict=True):
            error, carried = errors[now], np.zeros_like(shown)
            error[: len(later_output)] += later_output
            carried[: len(later_memory)] += later_memory
            let_in, forget, let_out, new = np.split(gates, 4, axis=1)
            visible = np.tanh(changed)
            carried += error * let_out * (1 - visible**2)
            before = np.concatenate(
                [
                    carried * new * let_in * (1 - let_in),
                    carried * memory * forget * (1 - forget),
                    error * visible * let_out * (1 - let_out),
                    carried * let_in * (1 - new**2),
                ],
                axis=1,
            )
            found[0] += rows[now].T @ before
            found[1] += output.T @ before
            found[2] += before.sum(axis=0)
            later_output, later_memory = before @ self.last.T, carried * forget
        return found


class BlockLabeller:
    """Reads sequences in both directions and scores each step from what both have seen."""

    def __init__(self, features: int, size: int = 16, seed: int = 5):
        rng = np.random.default_rng(seed)

        def weights(*shape: int) -> np.ndarray:
            return (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)

        self.forward, self.backward = (
            Direction(weights(features, 4 * size), weights(size, 4 * size), np.zeros(4 * size, dtype=np.float32)) for _ in range(2)
        )
        self.score = weights(2 * size)
        self.constant = np.zeros(1, dtype=np.float32)

    def parameters(self) -> list[np.ndarray]:
        both = [w for d in (self.forward, self.backward) for w in (d.inputs, d.last, d.constant)]
        return [*both, self.score, self.constant]

    def run(self, rows: np.ndarray, lengths: np.ndarray):
        """Both readings of sequences that lie one after the other in ``rows``.

        Returns the probabilities in row order, and what training needs.
        """
        order = np.argsort(-lengths, kind="stable")
        starts, left = (np.cumsum(lengths) - lengths)[order], lengths[order]
        counts = np.searchsorted(-left, -np.arange(left[0]), side="left").tolist()
        ahead = [starts[:n] + time for time, n in enumerate(counts)]
        back = [starts[:n] + left[:n] - 1 - time for time, n in enumerate(counts)]
        runs, seen = [], []
        for direction, places in ((self.forward, ahead), (self.backward, back)):
            run = direction.read(rows, places)
            outputs = np.zeros((len(rows), direction.last.shape[0]), dtype=rows.dtype)
            outputs[np.concatenate(places)] = np.concatenate([step[-1] for step in run])
            runs.append((direction, places, run))
            seen.append(outputs)
        seen = np.concatenate(seen, axis=1)
        return sigmoid(seen @ self.score + self.constant), seen, runs

    def predict(self, rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self.run(rows, lengths)[0] if len(rows) else np.zeros(0, dtype=np.float32)

    def train(self, pages: Sequence[tuple[np.ndarray, np.ndarray]], passes: int = 25, batch: int = 32, seed: int = 6) -> None:
        """Learn from pages of feature rows and labels (1, 0, or nan for unknown), by Adam steps."""
        rng = np.random.default_rng(seed)
        parameters = self.parameters()
        means, squares, step = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters], 0
        for _ in range(passes):
            order = rng.permutation(len(pages))
            for first in range(0, len(order), batch):
                chosen = [pages[i] for i in order[first : first + batch]]
                rows, labels = (np.concatenate([c[k] for c in chosen]) for k in range(2))
                found = self.gradients(rows, labels, np.array([len(c[0]) for c in chosen]))
                step += 1
                for p, g, m, s in zip(parameters, found, means, squares, strict=True):
                    m += 0.1 * (g - m)
                    s += 0.01 * (g * g - s)
                    p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)

    def gradients(self, rows: np.ndarray, labels: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss over the known labels, for each parameter array."""
        scores, seen, runs = self.run(rows, lengths)
        known = ~np.isnan(labels)
        error = (np.where(known, scores - np.nan_to_num(labels), 0) / max(1, known.sum())).astype(rows.dtype)
        on_seen = error[:, None] * self.score[None, :]
        out, size = [], len(self.score) // 2
        for k, (direction, places, run) in enumerate(runs):
            out += direction.gradients(rows, places, run, on_seen[:, k * size : (k + 1) * size])
        return [*out, seen.T @ error, error.sum(keepdims=True)]
