"""HyperMinHash sketches; see Yu and Weber, "HyperMinHash: MinHash in LogLog space" (2020).

The leading bits of an element's hash select a bucket. For the minimum hash in each bucket, a
16-bit register stores only the count of leading zeros and the ten bits after the first set bit.
"""

from collections.abc import Set

import numpy as np
import xxhash

MANTISSA_BITS = 10

# Truncate hashes to double precision, so that `frexp` finds the first set bit exactly.
_HASH_BITS = 53
_LEVEL_BOUNDS = 0.5 ** np.arange(_HASH_BITS + 1)

# Prune a pair only if its estimate is this many standard deviations below the threshold.
_SAFETY_DEVIATIONS = 5


def sorted_hashes(elements: Set[bytes]) -> np.ndarray:
    """Return the 64-bit hashes of a set's elements in ascending order."""
    return np.sort(
        np.fromiter(map(xxhash.xxh3_64_intdigest, elements), np.uint64, len(elements))
    )


def compute_registers(hashes: np.ndarray, precision: int) -> np.ndarray:
    """Compute 2**`precision` registers from a set's `sorted_hashes`; empty registers are zero."""
    buckets, min_indices = np.unique(hashes >> (64 - precision), return_index=True)
    suffixes = hashes[min_indices] << precision >> (64 - _HASH_BITS) | 1
    fraction, exponent = np.frexp(suffixes.astype(np.float64))
    level = _HASH_BITS + 1 - exponent
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.zeros(2**precision, np.uint16)
    registers[buckets] = level << MANTISSA_BITS | mantissa
    return registers


class LshBanding:
    """Splits sketches into LSH bands of `band_width` registers, identically in every process.

    Sets of similarity s share no band with probability about (1 - s**band_width)**bands.
    """

    def __init__(self, precision: int, band_width: int) -> None:
        num_buckets = 2**precision
        rng = np.random.RandomState(0)
        self._donor_ranks = rng.randint(
            2**16, size=(num_buckets, num_buckets), dtype=np.uint16
        )
        bands_shape = (num_buckets // band_width, band_width)
        self._multipliers = rng.randint(2**64, size=bands_shape, dtype=np.uint64) | 1

    def keys(self, registers: np.ndarray) -> np.ndarray:
        """Hash each band of registers to 64 bits; the empty set has no bands.

        The sketch is densified first: each empty bucket copies a filled one, chosen in an order
        that all sketches share. Otherwise short texts would all collide on their empty bands.
        """
        filled = np.flatnonzero(registers)
        empty = np.flatnonzero(registers == 0)
        if not filled.size:
            return np.empty(0, np.int64)
        dense = registers.astype(np.uint64)
        dense[empty] = dense[
            filled[self._donor_ranks[empty].take(filled, axis=1).argmin(axis=1)]
        ]
        bands = dense[: self._multipliers.size].reshape(self._multipliers.shape)
        return (bands * self._multipliers).sum(axis=1).view(np.int64)


class SketchTable:
    """A small batch of sketches with known cardinalities, for one-to-many comparisons."""

    def __init__(self, registers: np.ndarray, sizes: np.ndarray) -> None:
        self._registers, self._sizes = registers, sizes
        # The probability that a bucket's minimum hash has 0, 1, 2, ... leading zeros.
        per_bucket = sizes[:, None] / registers.shape[1]
        self._level_chances = np.diff(np.exp(-per_bucket * _LEVEL_BOUNDS))

    def jaccard(
        self, query: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return estimated Jaccard similarities and the number of buckets used for each.

        Compressed registers of different elements occasionally collide. The expected number of
        collisions is subtracted from the match count.
        """
        query_sketch = self._registers[query]
        candidate_sketches = self._registers[candidates]
        used_buckets = np.count_nonzero(candidate_sketches | query_sketch, axis=1)
        matches = used_buckets - np.count_nonzero(
            candidate_sketches != query_sketch, axis=1
        )
        same_level_prob = self._level_chances[candidates] @ self._level_chances[query]
        expected_collisions = query_sketch.size * same_level_prob / 2**MANTISSA_BITS
        return (matches - expected_collisions) / used_buckets, used_buckets

    def plausible(
        self, query: int, candidates: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return the indices in `candidates` whose similarity to `query` may reach `threshold`."""
        query_size = self._sizes[query]
        sizes = self._sizes[candidates]
        estimate, used_buckets = self.jaccard(query, candidates)
        # Finite population correction: the used buckets sample the union without replacement.
        correction = np.maximum(
            1 - used_buckets * (1 + threshold) / (query_size + sizes), 0
        )
        std = np.sqrt(threshold * (1 - threshold) * correction / used_buckets)
        mask = estimate + _SAFETY_DEVIATIONS * std + 1 / used_buckets >= threshold
        mask &= np.minimum(query_size, sizes) + 1 > threshold * np.maximum(
            query_size, sizes
        )
        return candidates[mask]
