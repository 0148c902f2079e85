"""A Bloom filter of the hashes that occur more than once in a corpus, built in partitions of bounded size.

The filter uses two bytes per repeated hash, regardless of how often or where it occurs. It has no false negatives and
a false positive rate below 1%.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.llm.arrays import lists, mix, counts_to_offsets, run_start_mask
from clickloom.llm.tasks import map_texts
from clickloom.operators.lookup import select_broadcast_tables, measure_bytes
from clickloom.runtime import checkpoint, shuffle_partition_count

_TEXT_BYTES_PER_PART = 64 << 20
_HASHES_PER_WORD = 4


@dataclass(frozen=True)
class RepeatBloomFilter:
    """A partitioned Bloom filter. Partition ``p`` is ``words[offsets[p]:offsets[p + 1]]``, at least one 64-bit word."""

    words: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, hashes_of: Callable[[pa.Array], np.ndarray]
    ) -> RepeatBloomFilter | None:
        """Build the filter from signed 64-bit hashes of ``text``. Return None if it exceeds the broadcast limit."""
        spark = docs.sparkSession
        texts = docs.select("text")
        part_count = max(
            shuffle_partition_count(spark), measure_bytes(texts) // _TEXT_BYTES_PER_PART
        )
        hashes_df = map_texts(
            texts,
            partial(_partition_hashes, hashes_of, part_count),
            "part int, hashes array<long>",
        )
        grouped = hashes_df.repartitionById(part_count, "part").groupBy("part")
        filter_df = checkpoint(
            grouped.applyInArrow(
                lambda part: _build_filter_partition(part), "part int, words binary"
            )
        )
        if not select_broadcast_tables(spark, {"filter": measure_bytes(filter_df)}):
            return None
        words_by_part = dict(filter_df.collect())
        partitions = [
            np.frombuffer(words_by_part.get(part_id, bytes(8)), np.int64)
            for part_id in range(part_count)
        ]
        return cls(
            np.concatenate(partitions),
            counts_to_offsets([len(words) for words in partitions]),
        )

    def may_repeat(self, hashes: np.ndarray) -> np.ndarray:
        part_ids, (selectors, masks) = hashes % (
            len(self.offsets) - 1
        ), _word_selectors_and_masks(hashes)
        return (
            self.words[
                self.offsets[part_ids] + selectors % np.diff(self.offsets)[part_ids]
            ]
            & masks
            == masks
        )


def _partition_hashes(
    hashes_of: Callable[[pa.Array], np.ndarray], part_count: int, texts: pa.RecordBatch
) -> pa.RecordBatch:
    """Group hashes by partition. At most two copies of each are shuffled, which is enough to detect a duplicate."""
    distinct, counts = np.unique(hashes_of(texts["text"]), return_counts=True)
    hashes = np.repeat(distinct, np.minimum(counts, 2))
    hashes = hashes[np.argsort(hashes % part_count)]
    part_ids = (hashes % part_count).astype(np.int32)
    run_starts = np.flatnonzero(run_start_mask(part_ids))
    return pa.record_batch(
        {
            "part": part_ids[run_starts],
            "hashes": lists(hashes, np.append(run_starts, len(hashes))),
        }
    )


def _build_filter_partition(partition: pa.Table) -> pa.Table:
    distinct, counts = np.unique(
        partition["hashes"].combine_chunks().flatten().to_numpy(), return_counts=True
    )
    selectors, masks = _word_selectors_and_masks(distinct[counts > 1])
    words = np.zeros(1 + len(selectors) // _HASHES_PER_WORD, np.int64)
    np.bitwise_or.at(words, selectors % len(words), masks)
    return pa.table({"part": partition["part"][:1], "words": [words.tobytes()]})


def _word_selectors_and_masks(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's word selector and the mask of its four bit positions in that word."""
    mixed = mix(hashes.view(np.uint64)).view(np.int64)
    return mixed >> 24, np.bitwise_or.reduce(
        [1 << (mixed >> shift & 63) for shift in (0, 6, 12, 18)]
    )
