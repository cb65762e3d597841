"""Texts as high-dimensional vectors of their three-letter sequences."""

from __future__ import annotations

from functools import cache

import numpy as np

DIMENSIONS = 1024
# Letters that get a vector of their own; code points this far apart share one.
LETTERS = 4095
SEED = 1
BLOCK = 1 << 14  # sequences turned into vectors at a time


@cache
def letter_numbers() -> np.ndarray:
    """By code point: 0 if it is no letter, else the letter's number."""
    letter = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    return np.where(letter, 1 + np.arange(0x110000) % LETTERS, 0).astype("int64")


@cache
def letter_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random vector of 1 and -1 for each letter, shifted by its place in the sequence."""
    vectors = np.random.default_rng(SEED).choice(np.asarray([-1, 1], "int8"), (LETTERS + 1, DIMENSIONS))
    return np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1), vectors


def sequences(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of a text's three-letter sequences, without regard to case.

    Whatever stands between words counts as one blank, as do both ends.
    """
    letters = letter_numbers()[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")]
    letters = np.concatenate([[0], letters, [0]])
    kept = np.concatenate([[True], (letters[1:] > 0) | (letters[:-1] > 0)])
    letters = letters[kept]
    return np.unique(letters[:-2] << 24 | letters[1:-1] << 12 | letters[2:], return_counts=True)


def bundle(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of the sequences' vectors, each the product of its letters' vectors.

    All numbers are whole, so the sum does not depend on the order.
    """
    total = np.zeros(DIMENSIONS)
    first, second, third = letter_vectors()
    for at in range(0, len(codes), BLOCK):
        part = codes[at:at + BLOCK]
        bound = first[part >> 24] * second[part >> 12 & 4095] * third[part & 4095]
        total += counts[at:at + BLOCK].astype("float32") @ bound.astype("float32")
    return total
