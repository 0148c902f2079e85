"""Vectorized word tokenization that avoids allocating a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickloom.llm.arrays import mix, counts_to_offsets, concat_ranges

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def _rule(separators: str, lower: bool) -> bytes:
    """Build a byte translation table that maps separators to spaces and optionally lowercases ASCII letters."""
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower else table


VERBATIM = _rule(string.whitespace, lower=False)
LOWER_CASE = _rule(string.whitespace, lower=True)
ALPHANUMERIC = _rule(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum()), lower=True
)


@dataclass(frozen=True)
class Words:
    """Words stored as offsets into a shared byte buffer. Word ``i`` is ``data[starts[i]:stops[i]]``.

    Text ``t`` contains the words in the range ``[bounds[t], bounds[t + 1])`` and starts at byte offset ``origins[t]``.
    """

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> Words:
        """Split UTF-8 texts into words using one of this module's translation tables. Null texts yield no words."""
        encoded = pc.fill_null(texts.cast(pa.large_binary()), b"")
        data = np.frombuffer(
            b" ".join([b"", *encoded.to_pylist(), b" " * 8]).translate(
                translation_table
            ),
            np.uint8,
        )
        text_offsets = counts_to_offsets(pc.binary_length(encoded).to_numpy() + 1) + 1
        in_word = data != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[::2] + 1
        stops = boundaries[1::2] + 1
        return cls(
            data,
            starts,
            stops,
            np.searchsorted(starts, text_offsets),
            text_offsets[:-1],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.LargeBinaryArray:
        offsets = np.append(np.column_stack([self.starts, self.stops]), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def packed(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pack up to eight bytes from each start offset into a 64-bit integer."""
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return sliding_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        lengths = self.stops - self.starts
        hashes = mix(
            self.packed(self.starts, lengths) + lengths.view(np.uint64) * _GOLDEN_RATIO
        )
        long_words = np.flatnonzero(lengths > 8)
        chunk_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, chunk_counts)
        offsets = 8 * concat_ranges(np.ones_like(long_words), chunk_counts)
        tail_chunks = self.packed(
            self.starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        hashes[long_words] += np.add.reduceat(
            mix(mix(tail_chunks) + offsets.view(np.uint64)),
            counts_to_offsets(chunk_counts)[:-1],
        )
        return hashes


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a hash for each n-gram of ``ngram_size`` consecutive words, indexed by start position."""
    num_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    ngram_hashes = word_hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= _GOLDEN_RATIO
        ngram_hashes += word_hashes[offset : offset + num_ngrams]
    return mix(ngram_hashes)
