"""64-bit hashing of words and shingles (word n-grams)."""

from collections.abc import Sequence

import numpy as np
import xxhash


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return one hash per word, in input order."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(sorted_values), bool)
    mask[1:] = sorted_values[1:] != sorted_values[:-1]
    return mask


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all ``width``-word shingles. A shorter text forms a single shingle.

    Words are split on ASCII whitespace, and only A to Z are lowercased.
    """
    word_hashes = hash_words((text or "").encode().lower().split())
    width = max(1, min(width, len(word_hashes)))
    shingles = word_hashes[: len(word_hashes) - width + 1]
    for offset in range(1, width):
        shingles = splitmix64(shingles) + word_hashes[offset : offset + len(shingles)]
    shingles = np.sort(shingles)
    return shingles[run_start_mask(shingles)]
