"""Words and word shingles of a text, as 64-bit hashes.

A word is a maximal run of characters other than ASCII white space; A to Z are
lower-cased first, other letters stay as they are.
"""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                     0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word of ``text``, in order; none for NULL."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingles(words: np.ndarray) -> np.ndarray:
    """The hash of every run of five words, in order.

    A text of one to four words has one shingle, the whole text.
    """
    n = len(words)
    if n == 0:
        return words
    width = min(n, SHINGLE_WORDS)
    out = np.full(n - width + 1, width, dtype=np.uint64)
    for i in range(width):
        out += words[i:n - width + 1 + i] * _FACTORS[i]
    return mix(out)


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct shingle hashes of ``text``, sorted."""
    return np.unique(shingles(word_hashes(text)))
