"""Suffix array construction and search for one text shard of positive word ids, with each document terminated by 0."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from clickloom.llm.arrays import run_start_mask


class PrefixMatches(NamedTuple):
    """For each pattern, the length of its longest matching prefix and the suffix array range of the matches."""

    length: np.ndarray
    low: np.ndarray
    high: np.ndarray


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return suffix offsets in lexicographic order, using prefix doubling. Each 0 is treated as a distinct symbol."""
    unresolved = np.arange(len(text))
    keys = np.sort(text.astype(np.int64) << 32 | unresolved)
    suffix_array = keys & 0xFFFFFFFF
    symbols = keys >> 32
    is_group_start = run_start_mask(symbols) | (symbols == 0)
    rank = np.empty_like(suffix_array)
    sorted_depth = 1
    while len(unresolved):
        rank[suffix_array[unresolved]] = np.maximum.accumulate(
            unresolved * is_group_start
        )
        unresolved = unresolved[~(is_group_start & np.roll(is_group_start, -1))]
        tied_suffixes = suffix_array[unresolved]
        keys = rank[tied_suffixes] << 32 | rank[tied_suffixes + sorted_depth]
        sort_order = np.argsort(keys)
        suffix_array[unresolved], is_group_start = tied_suffixes[
            sort_order
        ], run_start_mask(keys[sort_order])
        sorted_depth *= 2
    return suffix_array


def search(
    text: np.ndarray,
    suffix_array: np.ndarray,
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> PrefixMatches:
    """Binary-search all patterns ``symbols[start:start + length]`` at once, narrowing their ranges word by word."""
    matches = PrefixMatches(
        np.zeros_like(starts), np.zeros_like(starts), np.full_like(starts, len(text))
    )
    active, depth = np.flatnonzero(lengths), 0
    while len(active):
        targets = symbols[starts[active] + depth]
        shifted_text = text[depth:]
        low = _lower_bound(
            shifted_text,
            suffix_array,
            matches.low[active],
            matches.high[active],
            targets,
        )
        high = _lower_bound(
            shifted_text, suffix_array, low, matches.high[active], targets + 1
        )
        found = low < high
        active, depth = active[found], depth + 1
        matches.length[active], matches.low[active], matches.high[active] = (
            depth,
            low[found],
            high[found],
        )
        active = active[lengths[active] > depth]
    return matches


def _lower_bound(
    text: np.ndarray,
    suffix_array: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) >> 1
        below_target = text[suffix_array[middle]] < targets[active]
        low[active[below_target]] = middle[below_target] + 1
        high[active[~below_target]] = middle[~below_target]
        active = active[low[active] < high[active]]
    return low
