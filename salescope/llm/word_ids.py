"""Words of a text as numbers, and exact numbers for several words in a row."""

from __future__ import annotations

import numpy as np


def word_ids(words: list[bytes]) -> np.ndarray:
    """Each word's number; equal words have equal ones."""
    known = dict.fromkeys(words)
    known = dict(zip(known, range(len(known))))
    return np.fromiter(map(known.__getitem__, words), np.int64, len(words))


def joined_ids(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A number for each pair of numbers below the length of the text; equal pairs have equal ones,
    and they are below that length again."""
    if not len(first):
        return first
    return np.unique(first * (second.max() + 1) + second, return_inverse=True)[1]
