"""Task-local word shingle sets, with MinHash signatures and exact intersection sizes."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from clickloom.llm.arrays import mix, counts_to_offsets, concat_ranges, run_start_mask
from clickloom.llm.words import LOWER_CASE, Words, hash_ngrams

_COLUMNS_PER_BATCH = 4096


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets for a batch of texts. ``values[bounds[t]:bounds[t + 1]]`` is text ``t``'s sorted 64-bit hashes."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, size: int) -> ShingleSets:
        """Build sets of ``size``-word shingles, lowercasing A-Z. A shorter, non-empty text yields a single shingle."""
        words = Words.split(texts, LOWER_CASE)
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], size - 1), 0)
        counts = np.maximum(words.counts - size + 1, words.counts > 0)
        values = hash_ngrams(padded, size)[
            concat_ranges(
                words.bounds[:-1] + np.arange(len(texts)) * (size - 1), counts
            )
        ]
        bounds = counts_to_offsets(counts)
        for start, stop in pairwise(bounds.tolist()):
            values[start:stop].sort()
        is_first = run_start_mask(values)
        is_first[bounds[:-1][counts > 0]] = True
        return cls(values[is_first], counts_to_offsets(is_first)[bounds])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def digests(self) -> list[bytes]:
        return [
            xxhash.xxh3_128_digest(self.values[start:stop])
            for start, stop in pairwise(self.bounds.tolist())
        ]

    def signatures(self, num_perm: int) -> np.ndarray:
        """Return one MinHash signature per text, keeping 16 bits per permutation. Empty sets get all zeros."""
        non_empty = self.sizes > 0
        values = (self.values >> 32).astype(np.uint32)
        starts = self.bounds[:-1][non_empty]
        multipliers = (
            mix(np.arange(1, num_perm + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        signatures = np.zeros((num_perm, len(non_empty)), "<u2")
        signatures[:, non_empty] = np.array(
            [np.minimum.reduceat(values * factor, starts) for factor in multipliers]
        )
        return signatures.T

    def overlaps(
        self, rows: slice, left_mask: np.ndarray, right_mask: np.ndarray
    ) -> np.ndarray:
        """Compute pairwise intersection sizes between two masked subsets of ``rows`` by matrix multiplication."""
        bounds = self.bounds[rows.start : rows.stop + 1]
        _, shingle_ids, counts = np.unique(
            self.values[bounds[0] : bounds[-1]], return_inverse=True, return_counts=True
        )
        is_shared = (counts > 1)[shingle_ids]
        num_columns = np.count_nonzero(counts > 1)
        row_indices = np.repeat(np.arange(len(left_mask)), np.diff(bounds))[is_shared]
        col_indices = (np.cumsum(counts > 1) - 1)[shingle_ids[is_shared]]
        intersection_sizes = np.zeros(
            (np.count_nonzero(left_mask), np.count_nonzero(right_mask)), np.int64
        )
        for start in range(0, num_columns, _COLUMNS_PER_BATCH):
            in_batch = (col_indices >= start) & (
                col_indices < start + _COLUMNS_PER_BATCH
            )
            incidence = np.zeros(
                (len(left_mask), min(_COLUMNS_PER_BATCH, num_columns - start)),
                np.float32,
            )
            incidence[row_indices[in_batch], col_indices[in_batch] - start] = 1
            intersection_sizes += (
                incidence[left_mask] @ incidence[right_mask].T
            ).astype(np.int64)
        return intersection_sizes
