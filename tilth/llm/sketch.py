"""Word shingling and fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017).

Input text is UTF-8 bytes. Lowercasing applies only to A-Z, and words are split only on ASCII whitespace.
"""

from __future__ import annotations

import math

import numpy as np
from xxhash import xxh3_64_intdigest

from tilth.llm.arrays import splitmix64_finalize, sorted_distinct

EMPTY_BIN = np.iinfo(np.uint64).max

_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of ``width`` words. Shorter text yields one shingle, and blank text none."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the text's `shingles` as sorted, distinct 64-bit hashes."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    shingle_hashes = word_hashes
    for offset in range(1, min(width, len(word_hashes))):
        shingle_hashes = shingle_hashes[:-1] * _GOLDEN_RATIO + word_hashes[offset:]
    return sorted_distinct(shingle_hashes)


def compute_similarity_sketch(elements: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute a similarity sketch of a non-empty set.

    Two sketches match in a given bin with probability equal to the Jaccard similarity of their sets.

    Each round hashes every element into a bin, and a bin keeps the minimum hash from the first round
    that hits it. After ``num_bins`` rounds, round ``num_bins + b`` assigns every element to bin b,
    so even a single element fills all bins. The fraction of matching bins is as tightly concentrated
    as with independent MinHashes, but a large set needs only one round.
    """
    sketch = np.full(num_bins, EMPTY_BIN, np.uint64)
    # Later rounds never overwrite earlier ones, so rounds can be batched for small sets.
    rounds_per_batch = math.ceil(num_bins * (math.log(num_bins) + 2) / len(elements))
    for start in range(0, 2 * num_bins, rounds_per_batch):
        rounds = np.arange(
            start, min(start + rounds_per_batch, 2 * num_bins), dtype=np.uint64
        )[:, None]
        hashes = splitmix64_finalize(elements + (rounds + 1) * _GOLDEN_RATIO)
        bins = np.where(
            rounds < num_bins, (hashes & 0xFFFF) * num_bins >> 16, rounds - num_bins
        )
        np.minimum.at(
            sketch, bins.ravel().view(np.int64), (rounds << 48 | hashes >> 16).ravel()
        )
        if sketch.max() < EMPTY_BIN:
            break
    return sketch


def compute_band_keys(
    elements: np.ndarray, num_bands: int, band_size: int
) -> np.ndarray:
    """Return one LSH key per band of the sketch, or no keys for an empty set."""
    if not len(elements):
        return np.zeros(0, np.int64)
    sketch = compute_similarity_sketch(elements, num_bands * band_size)
    bin_hashes = splitmix64_finalize(
        sketch + np.arange(len(sketch), dtype=np.uint64) * _GOLDEN_RATIO
    )
    return bin_hashes.reshape(num_bands, band_size).sum(axis=1).view(np.int64)
