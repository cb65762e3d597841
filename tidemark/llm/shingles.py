"""Hashed word shingles of whole texts, computed over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 20

# Odd multipliers of 64-bit mixing functions (splitmix64).
MIX_1, MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
STEP = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * MIX_1
    x = (x ^ (x >> np.uint64(27))) * MIX_2
    return x ^ (x >> np.uint64(31))


def scrambled(n: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype="uint64") * np.uint64(STEP))


WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
BYTE_CODES = scrambled(256)
BYTE_CODES[ord("A"):ord("Z") + 1] = BYTE_CODES[ord("a"):ord("z") + 1]
BYTE_CODES[WHITE] = 0
BASE = STEP
BASE_INVERSE = pow(BASE, -1, 1 << 64)
PLACES = scrambled(SHINGLE_WORDS) | np.uint64(1)


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, "uint64")
    out[:1] = 1
    return np.cumprod(out, dtype="uint64")


FORWARD, BACK = powers(BASE, SLICE_BYTES), powers(BASE_INVERSE, SLICE_BYTES)


def word_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of each white-space separated word, A-Z taken as a-z.

    A word's hash is a polynomial of its bytes, so it may be summed slice by
    slice: memory stays bounded for texts of any length.
    """
    sums, begins = [], []
    inside = False
    for at in range(0, len(text), SLICE_BYTES):
        part = text[at:at + SLICE_BYTES]
        white = WHITE[part]
        start = ~white
        start[1:] &= white[:-1]
        start[0] &= not inside
        starts = np.flatnonzero(start)
        codes = BYTE_CODES[part] * FORWARD[:len(part)]
        if inside and not white[0]:  # the rest of the word before
            rest = int(starts[0]) if len(starts) else len(part)
            gone = pow(BASE, at - begins[-1], 1 << 64)
            tail = int(codes[:rest].sum(dtype="uint64")) * gone
            sums[-1][-1] = np.uint64((int(sums[-1][-1]) + tail) % (1 << 64))
        if len(starts):
            sums.append(np.add.reduceat(codes, starts) * BACK[starts])
            begins.append(at + int(starts[-1]))
        inside = not white[-1]
    return mix(np.concatenate(sums)) if sums else np.zeros(0, "uint64")


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words; fewer words make one run."""
    if not len(words):
        return words
    width = min(SHINGLE_WORDS, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, "uint64")
    for i in range(width):
        total += words[i:i + count] * PLACES[i]
    return np.unique(mix(total))


def text_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The shingle set of each text; empty for null."""
    for text in column:
        data = text.as_buffer() if text.is_valid else None
        yield shingle_set(word_hashes(np.frombuffer(data, "uint8") if data else WHITE[:0].view("uint8")))
