"""A compressed ordered set of text offsets that finds its k-th member fast."""

from __future__ import annotations

import numpy as np

CHUNK = 1 << 16  # offsets that one container covers


class Array:
    """Few members: each is listed."""

    def __init__(self, members: np.ndarray) -> None:
        self.members = members.astype("uint16")

    def select(self, k: int) -> int:
        return int(self.members[k])


class Bitmap:
    """Many scattered members: one bit for each offset."""

    def __init__(self, mask: np.ndarray) -> None:
        self.bits = np.packbits(mask, bitorder="little")

    def select(self, k: int) -> int:
        upto = np.cumsum(np.bitwise_count(self.bits), dtype="int64")
        at = int(np.searchsorted(upto, k, side="right"))
        before = int(upto[at - 1]) if at else 0
        inside = np.flatnonzero(np.unpackbits(self.bits[at:at + 1], bitorder="little"))
        return 8 * at + int(inside[k - before])


class Runs:
    """Members in long rows: where each row starts, and how many came before it."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray) -> None:
        self.starts = starts.astype("uint16")
        self.before = np.cumsum(ends - starts) - (ends - starts)

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, side="right")) - 1
        return int(self.starts[run]) + k - int(self.before[run])


def container(mask: np.ndarray) -> Array | Bitmap | Runs:
    """The smallest of the three forms for one chunk's members."""
    edges = np.flatnonzero(mask[1:] != mask[:-1]) + 1
    edges = np.concatenate([[0] if mask[0] else [], edges, [len(mask)] if mask[-1] else []]).astype("int64")
    members = np.count_nonzero(mask)
    if 2 * len(edges) < min(2 * members, CHUNK // 8):
        return Runs(edges[::2], edges[1::2])
    return Array(np.flatnonzero(mask)) if 2 * members <= CHUNK // 8 else Bitmap(mask)


class BoundarySet:
    """Offsets marked in a boolean array, in one container for each 65,536 of them.

    Cumulative counts tell which container holds the k-th offset, so finding it
    searches those and then a single container.
    """

    def __init__(self, mask: np.ndarray) -> None:
        chunks = [mask[at:at + CHUNK] for at in range(0, len(mask), CHUNK)]
        self.upto = np.cumsum([np.count_nonzero(c) for c in chunks], dtype="int64")
        self.containers = [container(c) for c in chunks]

    def __len__(self) -> int:
        return int(self.upto[-1]) if len(self.upto) else 0

    def select(self, k: int) -> int:
        """The k-th smallest offset, counted from 0."""
        at = int(np.searchsorted(self.upto, k, side="right"))
        return at * CHUNK + self.containers[at].select(k - (int(self.upto[at - 1]) if at else 0))
