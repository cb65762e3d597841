"""Exact nearest-entry search that rules out groups of entries by their distances."""

from __future__ import annotations

import numpy as np

SPLITS = 4
# How far a computed distance may be off, relative to its size; far more than
# rounding ever causes.
SLACK = 1e-9


def squares(points: np.ndarray, entry: np.ndarray) -> np.ndarray:
    gap = points - entry
    return np.einsum("ij,ij->i", gap, gap)


class EntryTree:
    """A geometric near-neighbour access tree over whole-numbered vectors.

    A node has up to ``SPLITS`` split points far from each other. Every other
    entry belongs to its nearest split point's subtree, and the node stores, for
    each split point and subtree, the least and greatest distance between them.
    A query that knows its distance to a split point, and the best so far, skips
    each subtree whose entries must all be farther than that best.
    """

    def __init__(self, entries: np.ndarray, numbers: np.ndarray | None = None) -> None:
        self.entries = entries
        numbers = np.arange(len(entries)) if numbers is None else numbers
        self.splits = self.spread(numbers)
        gaps = np.sqrt([squares(entries[numbers], entries[s]) for s in self.splits])
        owner = gaps.argmin(axis=0)
        for i, split in enumerate(self.splits):
            owner[numbers == split] = i
        groups = [owner == i for i in range(len(self.splits))]
        self.least = np.asarray([[gap[g].min() for g in groups] for gap in gaps]) * (1 - SLACK)
        self.greatest = np.asarray([[gap[g].max() for g in groups] for gap in gaps]) * (1 + SLACK)
        rest = [numbers[g & ~np.isin(numbers, self.splits)] for g in groups]
        self.children = [EntryTree(entries, r) if len(r) else None for r in rest]

    def spread(self, numbers: np.ndarray) -> list[int]:
        """The first entry, then always the one farthest from those chosen."""
        chosen = [int(numbers[0])]
        nearest = squares(self.entries[numbers], self.entries[chosen[0]])
        while len(chosen) < min(SPLITS, len(numbers)):
            nearest[np.isin(numbers, chosen)] = -1
            chosen.append(int(numbers[nearest.argmax()]))
            nearest = np.minimum(nearest, squares(self.entries[numbers], self.entries[chosen[-1]]))
        return chosen

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry and their squared distance; ties go to the lower entry."""
        best = np.full(len(points), np.iinfo("int64").max)
        found = np.full(len(points), len(self.entries))
        self.search(points, np.arange(len(points)), best, found)
        return found, best

    def search(self, points: np.ndarray, rows: np.ndarray, best: np.ndarray, found: np.ndarray) -> None:
        """Update ``best`` and ``found`` of the points in ``rows`` from this subtree."""
        possible = np.ones((len(self.splits), len(rows)), bool)
        for i, split in enumerate(self.splits):
            asked = np.flatnonzero(possible[i])
            at = rows[asked]
            square = squares(points[at], self.entries[split])
            # Whole numbers decide, so an equal distance is seen as equal.
            better = (square < best[at]) | ((square == best[at]) & (split < found[at]))
            best[at[better]], found[at[better]] = square[better], split
            distance, reach = np.sqrt(square), np.sqrt(best[at]) * (1 + SLACK)
            near, far = distance * (1 - SLACK), distance * (1 + SLACK)
            for j in range(len(self.splits)):
                farther = (near - self.greatest[i, j] > reach) | (self.least[i, j] - far > reach)
                possible[j, asked[farther]] = False
        for j, child in enumerate(self.children):
            if child and possible[j].any():
                child.search(points, rows[possible[j]], best, found)
