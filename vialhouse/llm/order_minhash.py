"""Order MinHash text sketches, and banded alignment for verifying candidate pairs.

A text is represented as a sequence of lower-cased word shingles, each labelled with its occurrence
index. The similarity of two texts is the identity of their best alignment: matched shingles divided by
alignment length. It equals the Jaccard similarity when the shared shingles appear in the same order, and
is lower otherwise (Marçais et al., "Locality-sensitive hashing for the edit distance", 2019).
"""

import math

import numpy as np
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_UINT64_MAX = np.iinfo(np.uint64).max
_ROWS_PER_STRIP = 256


def shingle_sequence(text: str, shingle_words: int) -> np.ndarray:
    """Hash the occurrence-labelled shingles in text order. A text shorter than ``shingle_words`` is one shingle."""
    words = text.lower().split()
    words += [""] * (shingle_words - len(words))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )
    shingles = np.zeros(len(words) - shingle_words + 1, np.uint64)
    for offset in range(shingle_words):
        shingles = _mix_hashes(shingles + hashes[offset : offset + len(shingles)])
    return _mix_hashes(shingles + _count_prior_occurrences(shingles))


def permutations(count: int, seed: int) -> np.ndarray:
    """Generate odd multipliers, each defining a permutation of the 64-bit hash space."""
    return np.array(
        [xxhash.xxh3_64_intdigest(b"%d" % i, seed) | 1 for i in range(count)], np.uint64
    )


def sketch(
    shingles: np.ndarray, multipliers: np.ndarray, num_minima: int
) -> np.ndarray:
    """Compute one LSH key per permutation by hashing its ``num_minima`` smallest shingles in text order."""
    permuted = multipliers[:, None] * shingles
    rows = np.arange(len(multipliers))
    positions = np.empty((min(num_minima, len(shingles)), len(multipliers)), np.intp)
    for min_positions in positions:
        permuted.argmin(axis=1, out=min_positions)
        permuted[rows, min_positions] = _UINT64_MAX
    keys = multipliers
    for sampled in shingles[np.sort(positions, axis=0)]:
        keys = _mix_hashes(keys + sampled)
    return keys.view(np.int64)


def are_similar(a: np.ndarray, b: np.ndarray, threshold: float) -> bool:
    """Return whether two shingle sequences align with an identity of at least ``threshold``."""
    min_matches = math.ceil(threshold / (1 + threshold) * (len(a) + len(b)) - 1e-9)
    # Shingles missing from the other text can never match, so drop them to narrow the band.
    _, indices_a, indices_b = np.intersect1d(
        a, b, assume_unique=True, return_indices=True
    )
    if len(indices_a) < min_matches:
        return False
    a = a[np.sort(indices_a)]
    b = b[np.sort(indices_b)]
    return (
        np.array_equal(a, b)
        or count_banded_matches(a, b, len(a) - min_matches) >= min_matches
    )


def count_banded_matches(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Count the best alignment's matches: exact if it stays within ``band`` of the diagonal, else a lower bound.

    Each row of the DP table is a bit vector whose zero bits mark the columns where the count increases
    (Hyyrö, "Bit-parallel LCS-length computation revisited", 2004). The vector slides with the band.
    """
    matches = left = right = row = 0
    for strip_start in range(0, len(a), _ROWS_PER_STRIP):
        start = min(max(strip_start - band, 0), len(b))
        end = min(strip_start + _ROWS_PER_STRIP + band, len(b))
        row |= ((1 << (end - right)) - 1) << (right - left)
        matches += (~row & ((1 << (start - left)) - 1)).bit_count()
        row = row >> (start - left)
        left = start
        right = end
        column_mask = (1 << (right - left)) - 1
        for match_mask in np.packbits(
            a[strip_start : strip_start + _ROWS_PER_STRIP, None] == b[left:right],
            axis=1,
            bitorder="little",
        ):
            match_bits = row & int.from_bytes(match_mask.tobytes(), "little")
            row = ((row + match_bits) | (row - match_bits)) & column_mask
    return matches + right - left - row.bit_count()


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(32))


def _count_prior_occurrences(values: np.ndarray) -> np.ndarray:
    """Count the earlier occurrences of the value at each position."""
    prior_counts = np.zeros(len(values), np.uint64)
    sorted_values = np.sort(values)
    if (sorted_values[1:] == sorted_values[:-1]).any():
        prior_counts[np.argsort(values, kind="stable")] = np.arange(
            len(values)
        ) - np.searchsorted(sorted_values, sorted_values)
    return prior_counts
