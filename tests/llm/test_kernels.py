from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm.arrays import merge_spans
from clickloom.llm.fm_index import FmIndex, WaveletTree
from clickloom.llm.suffix_array import search, build_suffix_array
from clickloom.llm.tasks import pieces
from clickloom.llm.words import ALPHANUMERIC, VERBATIM, Words

fast_settings = settings(deadline=None, max_examples=60, database=None)
texts = st.lists(
    st.none() | st.text("aAbZ9é梦 \t\n\x0b\x00\x1f.-\xa0", max_size=40), max_size=6
)
symbols = st.lists(st.integers(0, 3), max_size=60).map(
    lambda values: np.array([1, 2, 3, *values, 0])
)


def find_occurrences(text, pattern) -> list[int]:
    return [
        pos
        for pos in range(len(text))
        if list(text[pos : pos + len(pattern)]) == list(pattern)
    ]


@fast_settings
@given(texts)
def test_word_splitting_matches_regex(rows):
    for rule, pattern, normalize in (
        (VERBATIM, rb"[^ \t-\r]+", bytes),
        (ALPHANUMERIC, rb"[0-9a-z\x80-\xff]+", bytes.lower),
    ):
        words = Words.split(pa.array(["skipped", *rows], pa.string())[1:], rule)
        expected = [
            re.findall(pattern, normalize((row or "").encode())) for row in rows
        ]
        assert words.counts.tolist() == [len(row_words) for row_words in expected]
        assert words.strings().to_pylist() == (all_words := sum(expected, []))
        assert (
            len(set(words.hashes()))
            == len(set(zip(words.hashes(), all_words)))
            == len(set(all_words))
        )


def test_long_words_are_hashed_without_truncation():
    words = [
        "a" * 100,
        "a" * 99 + "b",
        "a" * 50 + "b" + "a" * 49,
        "a" * 42 + "b" + "a" * 57,
        "a" * 101,
    ]
    assert len(set(Words.split(pa.array(words), VERBATIM).hashes())) == len(words)


def test_chunks_cover_batch_within_size_limit():
    batch = pa.array(["x" * 300, None, "x" * 5000, "", "x" * 300, "x" * 300, "x" * 300])
    chunks = [batch[chunk_slice].to_pylist() for chunk_slice in pieces(batch, 1000)]
    assert sum(chunks, []) == batch.to_pylist()
    assert all(sum(len(text or "") for text in chunk[1:]) <= 1000 for chunk in chunks)


def test_merges_spans_within_each_row():
    spans = merge_spans(
        np.array([2, 0, 0, 0, 0]),
        np.array([0, 9, 0, 1, 5]),
        np.array([3, 10, 5, 2, 7]),
        4,
    )
    actual = [[tuple(span.values()) for span in row] for row in spans.to_pylist()]
    assert actual == [[(0, 7), (9, 10)], [], [(0, 3)], []]


@fast_settings
@given(symbols, st.lists(st.integers(1, 4), min_size=1, max_size=8))
def test_binary_search_finds_all_occurrences_of_longest_match(text, pattern):
    suffix_array = build_suffix_array(text)
    starts = np.arange(len(pattern))
    for start, length, low, high in zip(
        starts,
        *search(text, suffix_array, np.array(pattern), starts, len(pattern) - starts),
    ):
        assert sorted(suffix_array[low:high]) == find_occurrences(
            text, pattern[start : start + length]
        )
        assert start + length == len(pattern) or not find_occurrences(
            text, pattern[start : start + length + 1]
        )


@fast_settings
@given(symbols)
def test_wavelet_tree_lf_mapping_matches_linear_scan(sequence):
    query_symbols, positions = np.divmod(
        np.arange(4 * (len(sequence) + 1)), len(sequence) + 1
    )
    expected = [
        (sequence < symbol).sum() + (sequence[:pos] == symbol).sum()
        for symbol, pos in zip(query_symbols, positions)
    ]
    assert WaveletTree(sequence).last_to_first(
        query_symbols, positions[None]
    ).tolist() == [expected]


@fast_settings
@given(symbols, st.lists(st.integers(1, 3), min_size=5, max_size=20), st.integers(1, 2))
def test_matching_statistics_match_linear_scan(text, stream, min_count):
    stops = np.arange(5, len(stream) + 1)
    expected = [
        sum(
            len(find_occurrences(text, stream[stop - n : stop])) >= min_count
            for n in range(1, 6)
        )
        for stop in stops
    ]
    assert (
        FmIndex(text)
        .matching_statistics(np.array(stream), stops, 5, min_count)[0]
        .tolist()
        == expected
    )
