"""Sets of word shingles: runs of five words, as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

WIDTH = 5
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """Hashes of the words of a text, split at ASCII white space, A-Z in lower case."""
    words = text.translate(LOWER).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingles(hashes: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """The hashes of all runs of ``width`` words in order; fewer words are one run together."""
    width = min(width, len(hashes))
    if not width:
        return hashes
    count = len(hashes) - width + 1
    rolled = np.full(count, width, np.uint64)
    for k in range(width):
        rolled = (rolled + hashes[k:k + count]) * _FACTOR
    return mixed(rolled)


def shingle_set(text: bytes) -> np.ndarray:
    """The distinct shingles of a text in ascending order."""
    return np.unique(shingles(word_hashes(text)))


def sketch(found: np.ndarray) -> bytes:
    """How many members of a set have each of 256 hash prefixes. The counts of two sets differ
    by no more, all in all, than the sets do, so sketches can rule out a likeness exactly."""
    return np.minimum(np.bincount((found >> np.uint64(56)).astype(np.int64), minlength=256), 255).astype(np.uint8).tobytes()


def most_differences(sizes: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """In how many members sets of these sizes can differ at a Jaccard similarity of 0.8."""
    return (sizes + size) // 9
