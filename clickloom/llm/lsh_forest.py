"""An LSH forest (Bawa, Condie and Ganesan 2005) implemented as sorted tables.

Each tree labels documents with a different band of the MinHash signature. Sorting by label orders the leaves of the
prefix tree, so a document's longest common prefix is with an adjacent row, and each node is a contiguous row range.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    lit,
    lpad,
    sequence,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)

from clickloom.llm.arrays import mix
from clickloom.runtime import Batches, map_batches, store, shuffle_partition_count


@dataclass(frozen=True)
class LshForest:
    """LSH forest parameters and candidate generation.

    Two documents with similarity ``s`` share a root with probability ``1 - (1 - s ** min_depth) ** trees``. With the
    defaults, the probability of sharing no root is 1e-8 at similarity 0.85 and 3e-6 at 0.8.

    Attributes:
        min_depth: prefix length of a root, i.e. the shortest common prefix that makes two documents candidates.
        max_depth: label length.
        capacity: a document's region is the shallowest node at or below its root with at most this many documents.
        neighbours: number of neighbours per document, chosen by longest common prefix across all trees.
        spare_trees: maximum number of trees in which a document may descend below its root, which loses some
            candidates. A document whose root exceeds capacity in more trees is in a dense cluster and uses its roots
            as regions.
    """

    trees: int = 32
    min_depth: int = 5
    max_depth: int = 8
    capacity: int = 64
    neighbours: int = 2
    spare_trees: int = 2

    def __post_init__(self) -> None:
        if (
            not 1 <= self.min_depth <= self.max_depth
            or min(self.trees, self.capacity, self.neighbours) < 1
        ):
            raise ValueError(f"this forest cannot be built: {self}")

    @property
    def signature_length(self) -> int:
        return self.trees * self.max_depth

    def plant(self, signatures: DataFrame) -> DataFrame:
        """Build the leaves from rows of ``key`` and ``signature``, omitting those known to be their root's only leaf.

        Each leaf has a ``key``, ``root``, ``region``, nearest ``neighbour`` and the length of their common ``prefix``.
        Range partitioning by both label and key lets a node of any size be split across tasks.
        """
        band_bytes = 2 * self.max_depth
        tree = col("tree")
        label = concat(
            unhex(lpad(F.hex(tree), 4, "0")),
            substring("signature", tree * band_bytes + 1, band_bytes),
        )
        labelled = signatures.withColumn(
            "tree", explode(sequence(lit(0), lit(self.trees - 1)))
        )
        labelled = labelled.select(label.alias("label"), "key")
        partitioned = labelled.repartitionByRange(
            shuffle_partition_count(signatures.sparkSession), "label", "key"
        )
        key_type = signatures.schema["key"].dataType.simpleString()
        schema = (
            f"key {key_type}, root long, region long, neighbour {key_type}, prefix long"
        )
        return store(
            map_batches(
                partitioned.sortWithinPartitions("label", "key"), self._leaves, schema
            ),
            "leaves",
        )

    def neighbour_pairs(self, leaves: DataFrame) -> DataFrame:
        """Return each distinct ``pair`` of keys formed by a document and one of its nearest neighbours."""
        nearest_first = sort_array(
            collect_list(struct("prefix", "neighbour")), asc=False
        ).getField("neighbour")
        return (
            leaves.where(col("prefix") >= self.min_depth)
            .groupBy("key")
            .agg(
                explode(
                    F.slice(array_distinct(nearest_first), 1, self.neighbours)
                ).alias("neighbour")
            )
            .select(sort_array(array("key", "neighbour")).alias("pair"))
            .distinct()
        )

    def regions(self, leaves: DataFrame) -> DataFrame:
        """Return rows of ``key`` and ``region``. Any two documents in the same region are a candidate pair."""
        is_dense = count_if(~col("region").eqNullSafe(col("root"))) > self.spare_trees
        region_ids = when(is_dense, collect_list("root")).otherwise(
            collect_list("region")
        )
        return leaves.groupBy("key").agg(explode(region_ids).alias("region"))

    def _leaves(self, batches: Batches) -> Batches:
        """Compute leaves independently per batch, so boundary rows are always kept and node sizes are lower bounds."""
        for batch in batches:
            labels = np.frombuffer(b"".join(batch["label"].to_pylist()), "<u2").reshape(
                len(batch), -1
            )
            adjacent_lengths = _common_prefix_lengths(labels, 1)
            prefix_lengths = np.maximum(adjacent_lengths[:-1], adjacent_lengths[1:])
            leaf_idx = np.union1d(
                np.flatnonzero(prefix_lengths >= self.min_depth), [0, len(batch) - 1]
            )
            neighbour_idx = np.where(
                adjacent_lengths[leaf_idx] >= adjacent_lengths[leaf_idx + 1],
                leaf_idx - 1,
                leaf_idx + 1,
            ).clip(0)

            overflow_depth = sliding_window_view(
                _common_prefix_lengths(labels, self.capacity), self.capacity + 1
            )[leaf_idx].max(1)
            region_depth = np.clip(overflow_depth + 1, self.min_depth, self.max_depth)
            salted_labels = labels[leaf_idx] + (
                np.arange(1, self.max_depth + 2, dtype=np.uint64) << 16
            )
            node_ids = np.cumsum(mix(salted_labels), axis=1).view(np.int64)
            yield pa.record_batch(
                {
                    "key": batch["key"].take(leaf_idx),
                    "root": node_ids[:, self.min_depth],
                    "region": pa.array(
                        node_ids[np.arange(len(leaf_idx)), region_depth],
                        mask=overflow_depth == self.max_depth,
                    ),
                    "neighbour": batch["key"].take(neighbour_idx),
                    "prefix": prefix_lengths[leaf_idx],
                }
            )


def _common_prefix_lengths(labels: np.ndarray, offset: int) -> np.ndarray:
    """Return the common prefix length of rows ``i - offset`` and ``i``, or -1 across trees and out of bounds."""
    prefix_matches = np.logical_and.accumulate(
        labels[offset:] == labels[:-offset], axis=1
    )
    lengths = np.full(len(labels) + offset, -1)
    lengths[offset : len(labels)] = prefix_matches.sum(axis=1) - 1
    return lengths
