"""Vectorised, exact pairwise intersection sizes for a few hundred sets."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


class OverlapTable:
    """A bit matrix with one row per set and one column per element found in multiple sets.

    Each set is an array of distinct elements, compared by their full value. Similar sets need few
    columns, so computing an intersection touches only a few machine words.
    """

    def __init__(self, sets: Sequence[pa.Array]) -> None:
        self.sizes = np.array([len(elements) for elements in sets])
        codes = pa.concat_arrays(sets).dictionary_encode().indices.to_numpy()
        is_shared = np.bincount(codes) > 1
        shared_mask = is_shared[codes]
        rows = np.repeat(np.arange(len(sets)), self.sizes)[shared_mask]
        word_idx, bit_idx = np.divmod(
            np.cumsum(is_shared, dtype=np.uint64)[codes[shared_mask]], 64
        )
        self._bits = np.zeros(
            (len(sets), np.count_nonzero(is_shared) // 64 + 1), np.uint64
        )
        np.add.at(self._bits, (rows, word_idx), 1 << bit_idx)

    def shared(self, index: int, others: np.ndarray) -> np.ndarray:
        """Return the intersection size of set `index` with each of `others` (excluding itself)."""
        return np.bitwise_count(self._bits[others] & self._bits[index]).sum(
            axis=1, dtype=np.int64
        )
