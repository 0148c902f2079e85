"""Near-duplicate clustering with MinHash signatures and an LSH forest, verifying every edge on the full shingle sets.

1. Documents with identical shingle sets are linked directly, and only one representative is indexed in the forest.
2. Each document is compared with its longest-common-prefix neighbours. This connects almost every near-duplicate
   cluster, regardless of size, with only a few comparisons per document.
3. Regions that still span several components are resolved exactly. Regions with the same largest component form one
   pool, where documents outside that component are compared with all members. Large pools are tiled for parallelism.

Tasks emit a spanning set of the verified edges rather than all pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from clickloom.llm.arrays import records, run_start_mask
from clickloom.llm.components import (
    EDGE_SCHEMA,
    EDGES_PER_TASK,
    connected_components,
    find_local_components,
)
from clickloom.llm.lsh_forest import LshForest
from clickloom.llm.shingles import ShingleSets
from clickloom.llm.tasks import broadcast_if_small, pieces, make_text_udf
from clickloom.runtime import (
    Batches,
    checkpoint,
    map_batches,
    scratch_space,
    store,
    shuffle_partition_count,
)

# Treating every text as at least this size caps the rows per block, and therefore the size of a tile's matrix.
_MIN_TEXT_BYTES = 2048
_MIN_BLOCK_BYTES = 64 * _MIN_TEXT_BYTES


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links documents whose sets of ``shingle_words``-word shingles have a Jaccard similarity >= ``threshold``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` is one shingle.
    Rows with a null id, null text or no words are never linked. Rows that share an id are treated as one document,
    which can be linked through any of their texts.

    Attributes:
        forest: the defaults suit thresholds of 0.8 and above. Lower ones need more trees or a smaller ``min_depth``.
        block_bytes: approximate maximum text size on one side of a tile. Does not affect the result.
        links_per_task: number of edges a task contracts at once. Does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    forest: LshForest = LshForest()
    block_bytes: int = 2 << 20
    links_per_task: int = EDGES_PER_TASK

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0 and at most 1"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's doc_id, n_shingles, ``component_id`` (smallest connected id) and ``kept`` (ids match)."""
        sketches = self._sketches(docs)
        components = broadcast_if_small(self._components(docs, sketches))
        return (
            sketches.select("key.doc_id", "n_shingles")
            .join(components, "doc_id", "left")
            .withColumn("component_id", coalesce("component_id", "doc_id"))
            .withColumn("kept", col("component_id").eqNullSafe(col("doc_id")))
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Keep the rows of ``docs`` with the smallest id in their component, deduplicated by id and text."""
        with scratch_space(docs.sparkSession):
            sketches = self._sketches(docs)
            dropped_ids = self._components(docs, sketches).select("doc_id")
            id_counts = sketches.select("key.doc_id").dropna().groupBy("doc_id").count()
            repeated_ids = checkpoint(id_counts.where("count > 1").select("doc_id"))

        def join_on_doc_id(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
            return df.alias("own").join(
                ids.alias("listed"), col("own.doc_id") == col("listed.doc_id"), how
            )

        retained_docs = join_on_doc_id(
            docs, broadcast_if_small(dropped_ids), "left_anti"
        )
        if repeated_ids.isEmpty():
            return retained_docs
        repeated_ids = broadcast_if_small(repeated_ids)
        deduplicated_docs = join_on_doc_id(
            retained_docs, repeated_ids, "left_semi"
        ).dropDuplicates(["doc_id", "text"])
        return join_on_doc_id(retained_docs, repeated_ids, "left_anti").union(
            deduplicated_docs
        )

    def _sketches(self, docs: DataFrame) -> DataFrame:
        sketch_udf = make_text_udf(
            docs.sparkSession,
            self._sketch,
            "n_shingles long, digest binary, signature binary",
        )
        return store(
            docs.select(_row_key(), sketch_udf("text").alias("sketch")).select(
                "key", "sketch.*"
            ),
            "sketches",
        )

    def _components(self, docs: DataFrame, sketches: DataFrame) -> DataFrame:
        valid_sketches = sketches.where("n_shingles > 0 AND key.doc_id IS NOT NULL")
        by_digest = valid_sketches.groupBy("digest")
        duplicate_digests = by_digest.agg(
            F.min("key.doc_id").alias("first"), count("*").alias("copies")
        ).where("copies > 1")
        exact_edges = valid_sketches.join(
            broadcast_if_small(checkpoint(duplicate_digests)), "digest"
        ).select("key.doc_id", "first")
        with scratch_space(docs.sparkSession):
            leaves = self.forest.plant(
                by_digest.agg(F.min(struct("key", "signature")).alias("one")).select(
                    "one.*"
                )
            )
            candidates = broadcast_if_small(checkpoint(leaves.select("key").distinct()))
            texts = (
                docs.select(_row_key(), "text")
                .join(candidates, "key", "left_semi")
                .distinct()
            )
            texts = store(texts.withColumn("bytes", octet_length("text")), "candidates")

            neighbour_edges = self._confirm(
                _build_pair_tiles(self.forest.neighbour_pairs(leaves)), texts
            )
            components = connected_components(
                exact_edges.union(neighbour_edges), self.links_per_task
            )
            pools = _build_candidate_pools(
                self.forest.regions(leaves), components
            ).join(texts.select("key", "bytes"), "key")
            pool_edges = self._confirm(
                _build_pool_tiles(checkpoint(pools), self.block_bytes), texts
            )
            return connected_components(
                components.union(pool_edges), self.links_per_task
            )

    def _confirm(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        """Return verified edges between each tile's components, from rows of tile, key, component_id and is_left."""
        tile_texts = tiles.join(texts.hint("merge"), "key").select(
            "tile", "component_id", "is_left", "text"
        )
        sorted_tiles = tile_texts.repartition(
            shuffle_partition_count(tiles.sparkSession), "tile"
        ).sortWithinPartitions("tile")
        return map_batches(sorted_tiles, self._compare, EDGE_SCHEMA)

    def _sketch(self, texts: pa.Array) -> pa.StructArray:
        shingles = ShingleSets.of(texts, self.shingle_words)
        signatures = [
            row.tobytes() for row in shingles.signatures(self.forest.signature_length)
        ]
        return records(
            n_shingles=shingles.sizes,
            digest=pa.array(shingles.digests()),
            signature=pa.array(signatures),
        )

    def _compare(self, batches: Batches) -> Batches:
        """Compare each tile's left rows with its right rows, or with each other if it has no right rows."""
        min_jaccard = Fraction(self.threshold).limit_denominator()
        for batch in _rebatch_by_tile(batches):
            shingles = ShingleSets.of(batch["text"], self.shingle_words)
            sizes = shingles.sizes
            component_ids = batch["component_id"].to_numpy()
            is_left = np.array(batch["is_left"])
            edges = []
            for start, stop in pairwise(
                [*np.flatnonzero(run_start_mask(batch["tile"].to_numpy())), len(batch)]
            ):
                rows = slice(start, stop)
                left_mask = is_left[start:stop]
                right_mask = left_mask if left_mask.all() else ~left_mask
                intersection = shingles.overlaps(rows, left_mask, right_mask)
                union = (
                    sizes[rows][left_mask, None]
                    + sizes[rows][right_mask]
                    - intersection
                )
                left_ids = component_ids[rows][left_mask]
                right_ids = component_ids[rows][right_mask]
                is_edge = (
                    intersection * min_jaccard.denominator
                    >= union * min_jaccard.numerator
                ) & (left_ids[:, None] != right_ids)
                left_idx, right_idx = np.nonzero(is_edge)
                edges.append(np.stack([left_ids[left_idx], right_ids[right_idx]]))
            yield find_local_components(*np.hstack(edges))


def _row_key() -> Column:
    """Build a composite key of doc_id and text hash to distinguish rows that share an id."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("variant")
    ).alias("key")


def _build_pair_tiles(pairs: DataFrame) -> DataFrame:
    members = pairs.select(xxhash64("pair").alias("tile"), explode("pair").alias("key"))
    return members.withColumns(
        {"component_id": col("key.doc_id"), "is_left": lit(True)}
    )


def _build_candidate_pools(regions: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of multi-component regions, with ``pool`` set to the id of the region's largest component."""
    members = regions.withColumn("doc_id", col("key.doc_id")).join(
        broadcast_if_small(components), "doc_id", "left"
    )
    members = checkpoint(
        members.select(
            "region", "key", coalesce("component_id", "doc_id").alias("component_id")
        )
    )
    largest_component = max_by(
        "component_id", struct("count", bitwise_not("component_id"))
    )
    by_region = members.groupBy("region", "component_id").count().groupBy("region")
    unresolved_regions = by_region.agg(
        largest_component.alias("pool"), count("*").alias("groups")
    ).where("groups > 1")
    pool_members = members.join(
        broadcast_if_small(checkpoint(unresolved_regions)), "region"
    )
    return pool_members.select("pool", "key", "component_id").distinct()


def _build_pool_tiles(pools: DataFrame, max_block_bytes: int) -> DataFrame:
    """Split each pool into blocks and pair the blocks into tiles.

    Outer blocks hold the documents outside the pool's main component and are numbered first. Each tile includes at
    least one. Blocks shrink where needed to give every task a tile. A pool within the minimum block size is one tile.
    """
    is_outer = col("component_id") != col("pool")
    row_bytes = greatest("bytes", lit(_MIN_TEXT_BYTES))
    target_bytes = (
        F.sum(row_bytes) / (2 * shuffle_partition_count(pools.sparkSession)) ** 0.5
    )
    block_bytes = least(
        lit(max_block_bytes), greatest(target_bytes, lit(_MIN_BLOCK_BYTES))
    )
    n_outer, n_inner = (
        ceil(F.sum(when(side, row_bytes).otherwise(0)) / block_bytes)
        for side in (is_outer, ~is_outer)
    )
    n_blocks = when(F.sum(row_bytes) <= block_bytes, 1).otherwise(n_outer + n_inner)
    block_counts = checkpoint(
        pools.groupBy("pool").agg(n_outer.alias("outer"), n_blocks.alias("blocks"))
    )
    pools_with_counts = pools.join(broadcast_if_small(block_counts), "pool")

    n_outer = col("outer")
    n_blocks = col("blocks")
    own_block = col("own")
    other_block = col("other")
    key_hash = xxhash64("key")
    block_id = when(is_outer | (n_blocks == 1), pmod(key_hash, n_outer)).otherwise(
        n_outer + pmod(key_hash, n_blocks - n_outer)
    )
    paired_blocks = sequence(
        lit(0).cast("long"), when(own_block < n_outer, n_blocks).otherwise(n_outer) - 1
    )
    tile_members = pools_with_counts.withColumn("own", block_id).withColumn(
        "other", explode(paired_blocks)
    )
    tile_id = xxhash64(
        "pool", least(own_block, other_block), greatest(own_block, other_block)
    )
    return tile_members.select(
        tile_id.alias("tile"),
        "key",
        "component_id",
        (own_block <= other_block).alias("is_left"),
    )


def _rebatch_by_tile(batches: Batches) -> Batches:
    """Rebatch rows sorted by tile so that no tile is split across batches."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        for chunk in pieces(batch["text"]):
            rows = batch[chunk]
            tile_ids = batch["tile"][chunk].to_numpy()
            if buffer and buffer[-1]["tile"][-1].as_py() != tile_ids[-1]:
                end = np.searchsorted(tile_ids, buffer[-1]["tile"][-1].as_py(), "right")
                yield pa.concat_batches([*buffer, rows[:end]])
                buffer, rows = [], rows[end:]
            buffer.append(rows)
    if buffer:
        yield pa.concat_batches(buffer)
