"""A compressed FM-index (Ferragina and Manzini 2000) over one shard, with vectorized multi-pattern search."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from clickloom.llm.arrays import counts_to_offsets
from clickloom.llm.suffix_array import build_suffix_array


class FmIndex:
    """The Burrows-Wheeler transform of a text, stored in a wavelet tree. The text and suffix array are not retained.

    Symbols must be consecutive integers starting at 1, and each document must be terminated by 0.
    """

    def __init__(self, text: np.ndarray) -> None:
        self._size = len(text)
        self._tree = WaveletTree(text[build_suffix_array(text) - 1])

    def matching_statistics(
        self, query: np.ndarray, stops: np.ndarray, limit: int, occurrences: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the longest substring ending before each stop that is indexed at least ``occurrences`` times.

        Returns the match lengths, capped at ``limit``, and the first index row of each match. Equal substrings of a
        given length share the same row. Each stop must be preceded by ``limit`` symbols from its own document.
        """
        lengths = np.zeros_like(stops)
        rows = np.zeros_like(stops)
        active = np.arange(len(stops))
        interval = np.stack([rows, rows + self._size])
        for length in range(1, limit + 1):
            interval = self._tree.last_to_first(query[stops[active] - length], interval)
            matching = np.flatnonzero(interval[1] - interval[0] >= occurrences)
            active = active[matching]
            interval = interval.take(matching, axis=1)
            lengths[active], rows[active] = length, interval[0]
        return lengths, rows


class WaveletTree:
    """A frequency-balanced wavelet tree, so the total bits across all levels approximate the sequence's entropy."""

    def __init__(self, sequence: np.ndarray) -> None:
        cum_counts = counts_to_offsets(np.bincount(sequence))
        low = np.array([0])
        high = np.array([len(cum_counts) - 1])
        self._levels: list[_Level] = []
        while len(sequence):
            splits = np.searchsorted(
                cum_counts, (cum_counts[low] + cum_counts[high]) // 2
            ).clip(low + 1, high - 1)
            is_right = sequence >= np.repeat(splits, cum_counts[high] - cum_counts[low])
            low = np.concatenate([low, splits])
            high = np.concatenate([splits, high])
            sizes = cum_counts[high] - cum_counts[low]
            is_internal = high - low > 1
            shifts = (
                np.where(
                    is_internal,
                    counts_to_offsets(sizes * is_internal)[:-1],
                    cum_counts[low],
                )
                - counts_to_offsets(sizes)[:-1]
            )
            shifts[len(splits) :] += sizes[: len(splits)].sum()
            self._levels.append(
                _Level(
                    _BitVector(is_right),
                    splits,
                    np.where(is_internal, np.cumsum(is_internal) - 1, -1),
                    shifts,
                )
            )
            sequence = np.concatenate(
                [sequence.compress(~is_right), sequence.compress(is_right)]
            )[np.repeat(is_internal, sizes)]
            low, high = low[is_internal], high[is_internal]

    def last_to_first(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute the LF mapping: the number of smaller symbols plus the symbol's occurrences before the position.

        Each column of ``positions`` corresponds to one entry of ``symbols``.
        """
        result = np.empty_like(positions)
        active = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        for level in self._levels:
            if not len(active):
                break
            is_right = symbols >= level.splits[nodes]
            ranks = level.bits.rank(positions)
            branches = nodes + is_right * len(level.splits)
            positions = (
                ranks + (positions - 2 * ranks) * ~is_right + level.shifts[branches]
            )
            nodes = level.children[branches]
            if (leaf_idx := np.flatnonzero(nodes < 0)).size:
                result[:, active[leaf_idx]] = positions.take(leaf_idx, axis=1)
                pending = np.flatnonzero(nodes >= 0)
                active = active[pending]
                symbols = symbols[pending]
                nodes = nodes[pending]
                positions = positions.take(pending, 1)
        return result


class _BitVector:
    """A packed bit vector that stores a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        self._words = np.packbits(
            np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little"
        ).view("<u8")
        self._ones_before = counts_to_offsets(np.bitwise_count(self._words)).astype(
            np.int32
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        low_mask = ~(-1 << (positions & 63))
        return self._ones_before.take(word_idx) + np.bitwise_count(
            self._words.take(word_idx) & low_mask.view(np.uint64)
        )


class _Level(NamedTuple):
    """The nodes at one depth of the tree, stored contiguously. All left branches precede all right branches.

    Each branch points to a node in the next level, or -1 for a leaf, and has an offset that maps ranks to positions
    in that child.
    """

    bits: _BitVector
    splits: np.ndarray
    children: np.ndarray
    shifts: np.ndarray
