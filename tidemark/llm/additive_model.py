"""A generalised additive model with pairwise interactions, as lookup tables."""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

BINS = 32
PAIR_BINS = 8
PAIRS = 8
ROUNDS = 200
PAIR_ROUNDS = 60
RATE = 0.1
LEAVES = 4
PENALTY = 5.0       # pulls the values of bins with few rows towards 0
LEAST_ROWS = 8      # in a leaf


def best_split(gain: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> tuple[float, int]:
    """The cut of a run of bins that fits best: what it gains, and where it is."""
    if len(gain) < 2:
        return 0.0, 0
    g, h, n = np.cumsum(gain), np.cumsum(weight), np.cumsum(rows)
    fit = lambda g, h: g * g / (h + PENALTY)
    value = fit(g[:-1], h[:-1]) + fit(g[-1] - g[:-1], h[-1] - h[:-1]) - fit(g[-1], h[-1])
    value[(n[:-1] < LEAST_ROWS) | (n[-1] - n[:-1] < LEAST_ROWS)] = 0.0
    at = int(np.argmax(value))
    return float(value[at]), at + 1


def shallow_tree(gain: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """A step function over ordered bins with at most ``LEAVES`` steps."""
    leaves = [(0, len(gain))]
    while len(leaves) < LEAVES:
        cuts = [(*best_split(gain[a:b], weight[a:b], rows[a:b]), a, b) for a, b in leaves]
        value, at, a, b = max(cuts)
        if value <= 1e-9:
            break
        leaves.remove((a, b))
        leaves += [(a, a + at), (a + at, b)]
    step = np.zeros(len(gain))
    for a, b in leaves:
        step[a:b] = gain[a:b].sum() / (weight[a:b].sum() + PENALTY)
    return step


def pair_tree(gain: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> tuple[float, np.ndarray]:
    """Cut a grid along one feature, then each side along the other."""
    best, cut = best_split(gain.sum(1), weight.sum(1), rows.sum(1))
    cut = cut or len(gain) // 2
    step, total = np.zeros(gain.shape), best
    for side in (slice(0, cut), slice(cut, None)):
        g, h, n = gain[side].sum(0), weight[side].sum(0), rows[side].sum(0)
        value, at = best_split(g, h, n)
        total += value
        for part in (slice(0, at), slice(at, None)):
            step[side, part] = g[part].sum() / (h[part].sum() + PENALTY)
    return total, step


@dataclass
class AdditiveModel:
    """Scores rows of features by adding up one table entry per feature and pair."""

    start: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, f, side="right") for e, f in zip(self.edges, features.T)])

    @staticmethod
    def coarse(bins: np.ndarray) -> np.ndarray:
        return bins * PAIR_BINS // BINS

    def probability(self, features: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row."""
        total = np.full(len(features), self.start)
        if self.tables and len(features):
            bins = self.bins(features)
            wide = self.coarse(bins)
            for table, b in zip(self.tables, bins):
                total += table[b]
            for i, j, table in self.pairs:
                total += table[wide[i], wide[j]]
        return 1 / (1 + np.exp(-total))


def fit_additive_model(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Boost shallow trees over one feature at a time, cycling through all.

    When the single features are fitted, the pairs that explain most of what is
    left get tables of their own in the same way. With no rows the score is one
    half, with one label only it is close to that label for all.
    """
    ones = float(labels.sum())
    model = AdditiveModel(float(np.log((ones + 1) / (len(labels) - ones + 1))))
    if not 0 < ones < len(labels):
        return model
    cuts = np.linspace(0, 1, BINS + 1)[1:-1]
    model.edges = [np.unique(np.quantile(f, cuts)) for f in features.T]
    model.tables = [np.zeros(BINS) for _ in model.edges]
    bins = model.bins(features)
    total = np.full(len(labels), model.start)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    sizes = [np.bincount(b, minlength=BINS) for b in bins]
    for _ in range(ROUNDS):
        for table, b, rows in zip(model.tables, bins, sizes):
            gain, weight = slopes()
            step = RATE * shallow_tree(np.bincount(b, gain, BINS), np.bincount(b, weight, BINS), rows)
            table += step
            total += step[b]
    wide, cells = model.coarse(bins), PAIR_BINS ** 2
    grid = lambda cell, x=None: np.bincount(cell, x, cells).reshape(PAIR_BINS, PAIR_BINS)
    gain, weight = slopes()
    ranked = []
    for i, j in combinations(range(len(bins)), 2):
        cell = wide[i] * PAIR_BINS + wide[j]
        ranked.append((pair_tree(grid(cell, gain), grid(cell, weight), grid(cell))[0], i, j))
    chosen = sorted(ranked, reverse=True)[:PAIRS]
    model.pairs = [(i, j, np.zeros((PAIR_BINS, PAIR_BINS))) for _, i, j in chosen]
    for _ in range(PAIR_ROUNDS):
        for i, j, table in model.pairs:
            cell = wide[i] * PAIR_BINS + wide[j]
            gain, weight = slopes()
            step = RATE * pair_tree(grid(cell, gain), grid(cell, weight), grid(cell))[1]
            table += step
            total += step.ravel()[cell]
    return model
