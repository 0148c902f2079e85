"""Detect benchmark contamination in a training corpus using a suffix array per corpus shard.

Each task splits its documents into shards, builds a suffix array for each and binary-searches it for the suffixes of
the benchmark items. The corpus is never shuffled. The benchmark, a table of ``item_id`` and ``text``, is broadcast in
blocks of about ``block_bytes``, and each block requires one pass over the corpus.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Matching is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_union,
    col,
    concat,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from clickloom.llm.arrays import SPANS_TYPE, lists, merge_spans, concat_ranges, records
from clickloom.llm.suffix_array import search, build_suffix_array
from clickloom.llm.tasks import map_texts, make_text_udf
from clickloom.llm.words import ALPHANUMERIC, Words
from clickloom.runtime import checkpoint

WINDOW_SIZE = 10
BLOCK_BYTES = 8 << 20
_SHARD_BYTES = 2 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_SIZE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return doc_id, n_words, n_hit, the matched word ``spans`` and sorted ``item_ids`` for each row of ``docs``.

    A word is a hit if it is part of a match of ``window`` consecutive words of an item, or of an entire shorter item.
    Spans are zero-based, half-open word ranges. Null and empty texts on either side never match. Duplicate documents
    each produce a row, duplicate items count once, and items with a null id produce hits but are not listed.
    """
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    empty_columns = {
        "spans": array().cast(SPANS_TYPE),
        "item_ids": array().cast(f"array<{id_type}>"),
    }
    df = docs.select("doc_id", "text").withColumns(empty_columns)
    for block_idx, hits in enumerate(_iter_block_hits(benchmark, window, block_bytes)):
        df = (checkpoint(df) if block_idx else df).withColumn("hits", hits)
        df = df.select(
            "doc_id",
            "text",
            "hits.n_words",
            (
                _union_spans("spans", "hits.spans") if block_idx else col("hits.spans")
            ).alias("spans"),
            array_union("item_ids", array_compact("hits.item_ids")).alias("item_ids"),
        )
    n_hit = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )
    return df.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        "spans",
        sort_array("item_ids").alias("item_ids"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_SIZE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` for which :func:`find_contamination` finds no hits."""
    for block_idx, hits in enumerate(_iter_block_hits(benchmark, window, block_bytes)):
        docs = (checkpoint(docs) if block_idx else docs).where(size(hits.spans) == 0)
    return docs


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the longest exact match for each item: item_id, length, doc_id, doc_start and item_start.

    Lengths and zero-based offsets are in words. Ties are broken by the smallest doc_id (nulls first), then by the
    earliest start offsets. Items that share no words with the corpus are omitted.
    """
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = (
        f"item_id {id_type}, length long, doc_id long, doc_start long, item_start long"
    )
    corpus = docs.select(col("doc_id").cast("long"), "text")
    block_matches = [
        map_texts(corpus, partial(_find_longest_in_batch, block), schema)
        for block in _blocks(benchmark, block_bytes)
    ]
    best = F.min(
        struct(-col("length"), "doc_id", "doc_start", "item_start", "length")
    ).alias("best")
    best_per_item = reduce(DataFrame.union, block_matches).groupBy("item_id").agg(best)
    return best_per_item.select(
        "item_id", "best.length", "best.doc_id", "best.doc_start", "best.item_start"
    )


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of items encoded as one-based word IDs. Item ``i`` is ``symbols[bounds[i]:bounds[i + 1]]``."""

    ids: pa.Array
    vocabulary: pa.Array
    symbols: np.ndarray
    bounds: np.ndarray


class _DocumentShard:
    """Concatenated documents and their suffix array. Out-of-vocabulary words and document terminators encode as 0."""

    def __init__(self, texts: pa.Array, vocabulary: pa.Array) -> None:
        words = Words.split(texts, ALPHANUMERIC)
        symbols = (
            pc.fill_null(pc.index_in(words.strings(), vocabulary), -1).to_numpy() + 1
        )
        self.word_counts = words.counts
        self.origins = words.bounds[:-1] + np.arange(len(texts))
        self.text = np.insert(symbols, words.bounds[1:], 0)
        self.order = build_suffix_array(self.text)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map positions in the concatenated text to row indices and word offsets within those rows."""
        rows = np.searchsorted(self.origins, positions, "right") - 1
        return rows, positions - self.origins[rows]


def _blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[Broadcast[_BenchmarkBlock]]:
    distinct_items = checkpoint(
        benchmark.select("item_id", "text").where(col("text") != "").distinct()
    )
    num_blocks = (
        1
        + (distinct_items.agg(F.sum(octet_length("text"))).first()[0] or 0)
        // block_bytes
    )
    for block_idx in range(num_blocks):
        table = distinct_items.where(
            pmod(xxhash64("item_id", "text"), num_blocks) == block_idx
        ).toArrow()
        words = Words.split(table["text"].combine_chunks(), ALPHANUMERIC)
        encoded = words.strings().dictionary_encode()
        items = _BenchmarkBlock(
            table["item_id"].combine_chunks(),
            encoded.dictionary,
            encoded.indices.to_numpy() + 1,
            words.bounds,
        )
        yield benchmark.sparkSession.sparkContext.broadcast(items)


def _iter_block_hits(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[Column]:
    if window < 1:
        raise ValueError("a window needs at least one word")
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    return_type = f"n_words long, spans {SPANS_TYPE}, item_ids array<{id_type}>"
    for block in _blocks(benchmark, block_bytes):
        yield make_text_udf(
            benchmark.sparkSession,
            partial(_find_hits, block, window),
            return_type,
            _SHARD_BYTES,
        )("text")


def _find_hits(
    block: Broadcast[_BenchmarkBlock], window: int, texts: pa.Array
) -> pa.StructArray:
    """Find benchmark matches in each text. Each suffix search stops at ``window`` words, which is enough for a hit."""
    items = block.value
    shard = _DocumentShard(texts, items.vocabulary)
    item_lengths = np.diff(items.bounds)
    window_counts = np.maximum(item_lengths - window + 1, item_lengths > 0)
    item_idx = np.repeat(np.arange(len(item_lengths)), window_counts)
    required_lengths = np.minimum(item_lengths, window)[item_idx]
    matches = search(
        shard.text,
        shard.order,
        items.symbols,
        concat_ranges(items.bounds[:-1], window_counts),
        required_lengths,
    )

    full_matches = pd.DataFrame({"item": item_idx, **matches._asdict()})[
        matches.length == required_lengths
    ].drop_duplicates()
    length, low, high = (
        full_matches[["length", "low", "high"]].drop_duplicates().to_numpy().T
    )
    rows, starts = shard.locate(shard.order[concat_ranges(low, high - low)])
    occurrences = pd.DataFrame(
        {
            "row": rows,
            "length": np.repeat(length, high - low),
            "low": np.repeat(low, high - low),
        }
    )
    pairs = (
        occurrences.drop_duplicates()
        .merge(full_matches)[["row", "item"]]
        .drop_duplicates()
        .sort_values("row")
    )
    return records(
        n_words=shard.word_counts,
        spans=merge_spans(
            rows, starts, starts + occurrences["length"].to_numpy(), len(texts)
        ),
        item_ids=lists(
            items.ids.take(pairs["item"].to_numpy()),
            pairs["row"].searchsorted(np.arange(len(texts) + 1)),
        ),
    )


def _find_longest_in_batch(
    block: Broadcast[_BenchmarkBlock], batch: pa.RecordBatch
) -> pa.RecordBatch:
    items = block.value
    batch = batch.sort_by("doc_id", null_placement="at_start")
    shard = _DocumentShard(batch["text"], items.vocabulary)
    suffix_starts = np.arange(len(items.symbols))
    item_idx = np.repeat(np.arange(len(items.ids)), np.diff(items.bounds))
    matches = search(
        shard.text,
        shard.order,
        items.symbols,
        suffix_starts,
        items.bounds[item_idx + 1] - suffix_starts,
    )

    max_lengths = np.ones(len(items.ids), np.int64)
    np.maximum.at(max_lengths, item_idx, matches.length)
    best_idx = np.flatnonzero(matches.length == max_lengths[item_idx])
    first_positions = [
        shard.order[low:high].min()
        for low, high in zip(matches.low[best_idx], matches.high[best_idx])
    ]
    rows, starts = shard.locate(np.array(first_positions, np.int64))
    return pa.record_batch(
        {
            "item_id": items.ids.take(item_idx[best_idx]),
            "length": matches.length[best_idx],
            "doc_id": batch["doc_id"].take(rows),
            "doc_start": starts,
            "item_start": best_idx - items.bounds[item_idx[best_idx]],
        }
    )


def _union_spans(left_col: str, right_col: str) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last.withField("stop", greatest(last.stop, span.stop))
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended)
        return when(last.stop >= span.start, merged).otherwise(array_append(acc, span))

    return aggregate(
        sort_array(concat(left_col, right_col)), array().cast(SPANS_TYPE), merge_span
    )
