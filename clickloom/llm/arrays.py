"""NumPy and Arrow helpers for the ragged arrays that tasks work on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SPANS_TYPE = "array<struct<start: int, stop: int>>"


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs begins, followed by their total length."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` with ``count`` entries for each start, run together."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Marks the entries that differ from the one before."""
    heads = np.ones(len(values), bool)
    heads[1:] = values[1:] != values[:-1]
    return heads


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles unsigned 64-bit integers one to one, with the finalizer of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lists(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def records(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, stops: np.ndarray, row_count: int
) -> pa.ListArray:
    """The half-open spans of each row in order, as ``SPANS``. Spans that touch or overlap become one."""
    row_base = rows.astype(np.int64) << 32
    order = np.argsort(row_base + starts)
    begins = (row_base + starts)[order]
    reach = np.maximum.accumulate((row_base + stops)[order])
    opens = np.ones(len(begins), bool)
    opens[1:] = begins[1:] > reach[:-1]
    begins = begins[opens]
    ends = reach[np.roll(opens, -1)]
    spans = records(start=begins.astype(np.int32), stop=ends.astype(np.int32))
    return lists(spans, np.searchsorted(begins >> 32, np.arange(row_count + 1)))
