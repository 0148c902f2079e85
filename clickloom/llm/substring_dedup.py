"""Exact substring deduplication: removes word sequences seen earlier in the corpus, using one FM-index per shard.

Querying every shard with every document would take quadratic time, so the data is sharded by content instead:

1. A window's anchor (minimizer) is its n-gram with the smallest hash, where n is two fifths of the window length.
   Adjacent windows that share an anchor form a passage. Identical windows have identical anchors, so a passage with a
   unique anchor cannot contain a duplicate. A Bloom filter of repeated anchors prunes these passages without shuffling
   the documents. If the filter is too large to broadcast, a join is used instead.
2. The remaining passages are partitioned by anchor. Passages with a skewed anchor are first exploded into individual
   windows, and only the first occurrence of each window is sent to a shard, chosen by the window's own hash.
3. Each shard indexes its passages and queries the index with them. It reports the intervals where the matching
   statistic reaches the window length and the same words occur earlier.

Hashes only control routing. Words are sequences of characters other than ASCII whitespace and are compared exactly.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from clickloom.llm.arrays import (
    SPANS_TYPE,
    lists,
    merge_spans,
    counts_to_offsets,
    concat_ranges,
    records,
    run_start_mask,
)
from clickloom.llm.fm_index import FmIndex
from clickloom.llm.repeat_filter import RepeatBloomFilter
from clickloom.llm.tasks import broadcast_if_small, map_texts, make_text_udf
from clickloom.llm.words import VERBATIM, Words, hash_ngrams
from clickloom.runtime import (
    Batches,
    checkpoint,
    map_batches,
    scratch_space,
    store,
    shuffle_partition_count,
)

WINDOW = 20
SHARD_WORDS = 400_000

# Documents are keyed by id (nulls last), plus a text hash to distinguish documents that share an id.
_DOCUMENT_KEY = ["doc_order", "variant"]
_MAX_ID = (1 << 63) - 1
_INTERVAL_SCHEMA = "doc_order long, variant long, start int, stop int"
_PASSAGE_SCHEMA = f"{_INTERVAL_SCHEMA}, anchor long, text string"
_ANCHOR_SCHEMA = "doc_order long, start int, anchor long"
# An anchor is treated as skewed if its passages exceed this fraction of a shard.
_SKEW_THRESHOLD = 1 / 16


def deduplicate_substrings_with_stats(
    docs: DataFrame, window: int = WINDOW, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Return doc_id, the deduplicated ``text``, n_words, n_removed and the removed ``spans`` for each input row.

    A word is removed if it is part of a ``window``-word sequence that also starts in a document with a smaller id, or
    earlier in the same document. Matching uses the original text, before any removal. Spans are zero-based, half-open
    word ranges. Whitespace between retained words is preserved.

    Null, empty and short texts are unchanged. Duplicate rows count as one document and get the same result. Null ids
    sort last, and different texts with the same id are ordered by hash.

    Args:
        shard_words: Approximate number of words per index. Does not affect the result.
    """
    return _with_dedup_results(
        docs.select("doc_id", "text"), window, shard_words
    ).select("row.doc_id", "cut.*", "spans")


def deduplicate_substrings(
    docs: DataFrame, window: int = WINDOW, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`deduplicate_substrings_with_stats`, dropping documents that lose every word.

    If an ``n_chars`` column is present, it is recomputed for the modified texts.
    """
    results = _with_dedup_results(docs, window, shard_words)
    all_words_removed = (col("cut.n_removed") > 0) & (
        col("cut.n_removed") == col("cut.n_words")
    )
    row = col("row").withField("text", col("cut.text"))
    if "n_chars" in docs.columns:
        length = F.length("cut.text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            when(col("cut.n_removed") > 0, length).otherwise(col("row.n_chars")),
        )
    return results.where(~all_words_removed).withColumn("row", row).select("row.*")


def _with_dedup_results(docs: DataFrame, window: int, shard_words: int) -> DataFrame:
    """Return each input ``row`` with its duplicate ``spans`` and a ``cut`` struct of remaining text and word counts."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    spark = docs.sparkSession
    keyed = docs.select(
        coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("doc_order"),
        xxhash64("text").alias("variant"),
        struct("*").alias("row"),
    )
    with scratch_space(spark):
        spans = checkpoint(
            _find_duplicate_spans(
                keyed.select(*_DOCUMENT_KEY, "row.text"), window, shard_words
            )
        )
    # Mark the UDF as nondeterministic so that Spark does not evaluate it twice when filtering on its result.
    remove_spans_udf = make_text_udf(
        spark, _remove_spans, "text string, n_words long, n_removed long"
    ).asNondeterministic()
    return (
        keyed.join(broadcast_if_small(spans), _DOCUMENT_KEY, "left")
        .select("row", coalesce("spans", array()).alias("spans"))
        .withColumn("cut", remove_spans_udf("row.text", "spans"))
    )


def _find_duplicate_spans(docs: DataFrame, window: int, shard_words: int) -> DataFrame:
    """Find the spans of duplicate windows, whether reported by a shard or dropped during skew handling."""
    candidates = store(_find_candidate_passages(docs, window), "passages")
    anchor_sizes = candidates.groupBy("anchor").agg(
        F.sum(_word_count(window)).alias("words")
    )
    hot_anchors = anchor_sizes.where(
        col("words") > shard_words * _SKEW_THRESHOLD
    ).select("anchor")
    hot_anchors = broadcast_if_small(checkpoint(hot_anchors))
    skewed = candidates.join(hot_anchors, "anchor", "left_semi")
    unique_windows = store(
        _keep_first_occurrences(
            _explode_windows(_keep_first_occurrences(skewed), window)
        ),
        "windows",
    )
    passages = candidates.join(hot_anchors, "anchor", "left_anti").unionByName(
        unique_windows
    )

    total_words = passages.agg(F.sum(_word_count(window))).first()[0] or 0
    num_shards = max(
        shuffle_partition_count(docs.sparkSession), 1 + total_words // shard_words
    )
    sharded = passages.withColumn(
        "shard", pmod("anchor", num_shards).cast("int")
    ).repartitionById(num_shards, "shard")
    matches = sharded.groupBy("shard").applyInArrow(
        lambda shard: _search_shard(window, shard), _INTERVAL_SCHEMA
    )

    def with_weight(intervals: DataFrame, weight: int) -> DataFrame:
        return intervals.select(
            *_DOCUMENT_KEY,
            struct("start", "stop", lit(weight).alias("weight")).alias("interval"),
        )

    intervals = (
        with_weight(skewed, 1)
        .union(with_weight(unique_windows, -1))
        .union(with_weight(matches, 2))
    )
    by_document = intervals.groupBy(*_DOCUMENT_KEY).agg(
        collect_set("interval").alias("intervals")
    )
    return map_batches(
        by_document,
        partial(_covered_words, window),
        f"doc_order long, variant long, spans {SPANS_TYPE}",
    )


def _find_candidate_passages(docs: DataFrame, window: int) -> DataFrame:
    """Return all passages whose anchor occurs more than once. May include a few false positives."""
    if bloom_filter := RepeatBloomFilter.fit(
        docs, lambda texts: _Passages.of(Words.split(texts, VERBATIM), window).anchors
    ):
        filter_bc = docs.sparkSession.sparkContext.broadcast(bloom_filter)
        return map_texts(
            docs,
            lambda batch: _extract_passages_by_filter(window, filter_bc.value, batch),
            _PASSAGE_SCHEMA,
        )
    docs_with_starts = docs.join(
        broadcast_if_small(_find_candidate_starts(docs, window)), "doc_order"
    )
    return map_texts(
        docs_with_starts, partial(_extract_passages_by_start, window), _PASSAGE_SCHEMA
    )


def _find_candidate_starts(docs: DataFrame, window: int) -> DataFrame:
    """Return the ``starts`` of passages whose anchor occurs more than once, grouped by document id."""
    with scratch_space(docs.sparkSession):
        anchors = store(
            map_texts(
                docs.select("doc_order", "text"),
                partial(_extract_anchors, window),
                _ANCHOR_SCHEMA,
            ),
            "anchors",
        )
        # Range-partition on all columns to spread a skewed anchor across multiple tasks.
        partitioned = anchors.repartitionByRange(
            shuffle_partition_count(docs.sparkSession), "anchor", "doc_order", "start"
        )
        candidates = map_batches(
            partitioned.sortWithinPartitions("anchor"),
            _filter_repeated_anchors,
            _ANCHOR_SCHEMA,
        )
        return checkpoint(
            candidates.groupBy("doc_order").agg(collect_set("start").alias("starts"))
        )


def _keep_first_occurrences(passages: DataFrame) -> DataFrame:
    first = F.min(struct(*_DOCUMENT_KEY, "start", "stop", "anchor")).alias("first")
    return passages.groupBy("text").agg(first).select("first.*", "text")


def _explode_windows(passages: DataFrame, window: int) -> DataFrame:
    return (
        passages.withColumn("at", explode(sequence("start", col("stop") - 1)))
        .withColumn(
            "text",
            array_join(
                F.slice(split("text", " "), col("at") - col("start") + 1, window), " "
            ),
        )
        .withColumns(
            {"start": col("at"), "stop": col("at") + 1, "anchor": xxhash64("text")}
        )
    )


def _word_count(window: int) -> Column:
    return col("stop") - col("start") + (window - 1)


class _Passages(NamedTuple):
    """Runs of windows that share an anchor, stored as row index, starting word offset, window count and anchor hash."""

    rows: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray

    @classmethod
    def of(cls, words: Words, window: int) -> _Passages:
        ngram_size = max(1, 2 * window // 5)
        hashes = hash_ngrams(words.hashes(), ngram_size)
        # Pack the position into each hash's low 32 bits so that the sliding minimum also gives its leftmost position.
        minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while (step := min(width, window - ngram_size + 1 - width)) > 0:
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        window_starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - window + 1, 0)
        )
        anchor_pos = minima[window_starts].astype(np.uint32)
        run_starts = np.flatnonzero(run_start_mask(anchor_pos))
        rows = np.searchsorted(words.bounds, window_starts[run_starts], "right") - 1
        starts = window_starts[run_starts] - words.bounds[rows]
        sizes = np.diff(run_starts, append=len(window_starts))
        return cls(
            rows,
            starts.astype(np.int32),
            sizes.astype(np.int32),
            hashes[anchor_pos[run_starts]].view(np.int64),
        )


def _extract_anchors(window: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    rows, starts, _, anchors = _Passages.of(Words.split(docs["text"], VERBATIM), window)
    return pa.record_batch(
        {"doc_order": docs["doc_order"].take(rows), "start": starts, "anchor": anchors}
    )


def _filter_repeated_anchors(batches: Batches) -> Batches:
    """Filter anchor-sorted rows to repeated anchors. Boundary rows are kept, as they may match an adjacent batch."""
    for batch in batches:
        anchors = batch["anchor"].to_numpy()
        keep_mask = np.ones(len(batch), bool)
        keep_mask[1:-1] = (anchors[1:-1] == anchors[:-2]) | (
            anchors[1:-1] == anchors[2:]
        )
        yield batch.filter(keep_mask)


def _extract_passages_by_filter(
    window: int, bloom_filter: RepeatBloomFilter, docs: pa.RecordBatch
) -> pa.RecordBatch:
    words = Words.split(docs["text"], VERBATIM)
    passages = _Passages.of(words, window)
    return _build_passage_batch(
        window, docs, words, passages, bloom_filter.may_repeat(passages.anchors)
    )


def _extract_passages_by_start(window: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.split(docs["text"], VERBATIM)
    passages = _Passages.of(words, window)
    candidate_keys = (
        docs["starts"].value_parent_indices().to_numpy() << 32
        | docs["starts"].flatten().to_numpy()
    )
    is_candidate = np.isin(
        passages.rows << 32 | passages.starts, candidate_keys, assume_unique=True
    )
    return _build_passage_batch(window, docs, words, passages, is_candidate)


def _build_passage_batch(
    window: int,
    docs: pa.RecordBatch,
    words: Words,
    passages: _Passages,
    is_candidate: np.ndarray,
) -> pa.RecordBatch:
    rows, starts, sizes, anchors = (column[is_candidate] for column in passages)
    lengths = sizes + window - 1
    word_lists = lists(
        words.strings().take(concat_ranges(words.bounds[rows] + starts, lengths)),
        counts_to_offsets(lengths),
    )
    texts = pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary())).cast(
        pa.string()
    )
    passage_columns = {
        "start": starts,
        "stop": starts + sizes,
        "anchor": anchors,
        "text": texts,
    }
    return pa.record_batch(
        {name: docs[name].take(rows) for name in _DOCUMENT_KEY} | passage_columns
    )


def _search_shard(window: int, passages: pa.Table) -> pa.Table:
    """Return start-offset intervals of windows seen earlier in the shard. Identical passages are indexed only once."""
    passages = passages.sort_by(
        [(name, "ascending") for name in (*_DOCUMENT_KEY, "start")]
    )
    encoded_texts = passages["text"].combine_chunks().dictionary_encode()
    is_first = run_start_mask(np.maximum.accumulate(encoded_texts.indices.to_numpy()))
    locations = passages.select([*_DOCUMENT_KEY, "start", "stop"])
    duplicates = _find_duplicate_intervals(
        window, encoded_texts.dictionary, locations.filter(is_first)
    )
    is_new_location = np.any(
        [run_start_mask(column.to_numpy()) for column in locations.columns], axis=0
    )
    return pa.concat_tables(
        [
            duplicates.cast(locations.schema),
            locations.filter(is_new_location & ~is_first),
        ]
    )


def _find_duplicate_intervals(
    window: int, texts: pa.Array, locations: pa.Table
) -> pa.Table:
    words = Words.split(texts, VERBATIM)
    symbols = words.strings().dictionary_encode().indices.to_numpy() + 1
    index = FmIndex(np.insert(symbols, words.bounds[1:], 0))

    window_starts = concat_ranges(words.bounds[:-1], words.counts - window + 1)
    lengths, index_rows = index.matching_statistics(
        symbols, window_starts + window, limit=window, occurrences=2
    )
    is_match = lengths == window
    duplicate_starts = np.delete(
        window_starts[is_match], np.unique(index_rows[is_match], return_index=True)[1]
    )

    rows = np.searchsorted(words.bounds, duplicate_starts, "right") - 1
    starts = duplicate_starts - words.bounds[rows] + locations["start"].to_numpy()[rows]
    intervals = merge_spans(rows, starts, starts + 1, len(locations))
    doc_keys = locations.select(_DOCUMENT_KEY).take(intervals.value_parent_indices())
    return pa.table(
        [*doc_keys.columns, *intervals.values.flatten()],
        [*_DOCUMENT_KEY, "start", "stop"],
    )


def _covered_words(window: int, batches: Batches) -> Batches:
    """Yield each document's word spans covered by windows with a positive total interval weight."""
    for batch in batches:
        row_base = batch["intervals"].value_parent_indices().to_numpy() << 32
        starts, stops, weights = (
            field.to_numpy() for field in batch["intervals"].flatten().flatten()
        )
        endpoints, endpoint_ids = np.unique(
            np.concatenate([row_base | starts, row_base | stops]), return_inverse=True
        )
        active = np.flatnonzero(
            np.cumsum(np.bincount(endpoint_ids, np.concatenate([weights, -weights])))
            > 0
        )
        positions = endpoints.astype(np.int32)
        spans = merge_spans(
            endpoints[active] >> 32,
            positions[active],
            positions[active + 1] + window - 1,
            len(batch),
        )
        yield batch.select(_DOCUMENT_KEY).append_column("spans", spans).filter(
            pc.greater(spans.value_lengths(), 0)
        )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words = Words.split(texts, VERBATIM)
    contents = texts.cast(pa.large_binary()).to_pylist()
    n_removed = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(spans.value_lengths()):
        content, word_slice = contents[row], slice(
            words.bounds[row], words.bounds[row + 1]
        )
        word_starts = np.append(
            words.starts[word_slice] - words.origins[row], len(content)
        )
        starts, stops = (field.to_numpy() for field in spans[row].values.flatten())
        retained_ranges = zip(
            [0, *word_starts[stops]], [*word_starts[starts], len(content)]
        )
        content = b"".join(content[begin:end] for begin, end in retained_ranges)
        contents[row] = (
            content.rstrip() if stops[-1] == len(word_starts) - 1 else content
        )
        n_removed[row] = (stops - starts).sum()
    return records(
        text=pa.array(contents, pa.binary()).view(pa.string()),
        n_words=words.counts,
        n_removed=n_removed,
    )
