"""Distributed embedding lookup: route embedding rows to the tasks that process samples.

Embedding tables grow with the data, so the strategy depends on their measured size. Tables that together fit within
the broadcast threshold are broadcast; if all of them fit, the samples are never shuffled. For the remaining tables,
the samples are split into bounded blocks, each block's distinct ids (its requests) are joined to the table, and a
cogroup passes the block and its rows to one task. Only the latest version of a row is sent, once per block, however
frequent its id is. Requests within the threshold are broadcast, so unrequested rows are never shuffled. Larger request
sets prefilter the table with a Bloom filter, followed by a shuffle join with hot keys salted.

During training, rows include optimizer state and most shards request the same ones. The remaining broadcast budget is
therefore spent on the rows requested by the most shards, and only the rest are looked up with a join.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    flatten,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from clickloom.models.tensors import VERSION_COLUMN, Tensor, tensors_from_table
from clickloom.operators.key_filter import KeyBloomFilter
from clickloom.operators.lookup import (
    LookupTable,
    get_broadcast_threshold,
    select_broadcast_tables,
    measure_bytes,
    measure_bytes_by,
    salted_join,
)
from clickloom.runtime import (
    Batches,
    checkpoint,
    run_concurrently,
    map_batches,
    ship_package,
    store,
)

BLOCK_COLUMN = "_block_no"
BLOCK_ROWS = 1 << 15
_REQUEST_BYTES = 40
_REQUEST_KEY = ["tensor_no", "row_id"]
_VERSION_KEY = ["tensor", "row_id", VERSION_COLUMN]
# Hash buckets break ties between rows with equal request counts, so some can be broadcast when not all of them fit.
_NUM_BUCKETS = 16

Schema = StructType | str
# Maps each tensor name to the sample columns whose ids are looked up in it.
LookupColumns = Mapping[str, Sequence[str]]
# Computes result rows from a block of samples and tensors containing at least the rows that the block needs.
BlockFunction = Callable[[pa.Table, Mapping[str, Tensor]], pa.Table]


@dataclass(frozen=True)
class EmbeddingLookup:
    """Embedding rows for a set of blocks: ``common`` is broadcast, and ``served``, if any, is keyed by requester."""

    common: Broadcast
    served: DataFrame | None = None

    def map_blocks(
        self, blocks: DataFrame, func: BlockFunction, schema: Schema
    ) -> DataFrame:
        broadcast = self.common
        if self.served is None:
            return blocks.groupBy(BLOCK_COLUMN).applyInArrow(
                lambda block: func(block, broadcast.value), schema
            )

        def process_block(block: pa.Table, rows: pa.Table) -> pa.Table:
            embeddings = dict(broadcast.value)
            for name, block_tensor in tensors_from_table(rows).items():
                embeddings[name] = (
                    Tensor.united([embeddings[name], block_tensor])
                    if name in embeddings
                    else block_tensor
                )
            return func(block, embeddings)

        return (
            blocks.groupBy(BLOCK_COLUMN)
            .cogroup(self.served.groupBy("requester"))
            .applyInArrow(process_block, schema)
        )


class EmbeddingTables:
    """A distributed table of ``(tensor, row_id, weights)``, with optional ``moments`` and version columns.

    Pass the tensor ``sizes`` in bytes, if known, to avoid measuring them.
    """

    def __init__(
        self, table: DataFrame, sizes: Mapping[str, int] | None = None
    ) -> None:
        self.table, self._given_sizes = table, sizes
        self._sent: list[Broadcast] = []

    @cached_property
    def sizes(self) -> Mapping[str, int]:
        return (
            measure_bytes_by(self.table, "tensor")
            if self._given_sizes is None
            else self._given_sizes
        )

    @property
    def is_small(self) -> bool:
        """Whether all tensors together fit within the broadcast threshold."""
        return len(self._small_tensors) == len(self.sizes)

    def newest_weights(self) -> DataFrame:
        """Return the latest version of each row, without optimizer state."""
        df = self.table.drop("moments")
        return (
            drop_outdated(df)
            if VERSION_COLUMN in df.columns and not self.is_small
            else newest_rows(df)
        )

    def map_samples(
        self,
        samples: DataFrame,
        needs: LookupColumns,
        func: BlockFunction,
        schema: Schema,
        block_rows: int = BLOCK_ROWS,
    ) -> DataFrame:
        """Apply ``func`` to the samples in batches of any size. For repeated calls, use :func:`assign_blocks` first."""
        if large_lookups := self._unmet(needs):
            blocks = (
                samples
                if BLOCK_COLUMN in samples.columns
                else assign_blocks(samples, block_rows)
            )
            block_embeddings = _lookup_block_rows(
                self.table.drop("moments"), blocks, large_lookups
            )
            return EmbeddingLookup(self._broadcast, block_embeddings).map_blocks(
                blocks, func, schema
            )
        broadcast = self._broadcast

        def process_batches(batches: Batches) -> Batches:
            for batch in batches:
                yield from func(
                    pa.Table.from_batches([batch]), broadcast.value
                ).to_batches()

        return map_batches(samples, process_batches, schema)

    def supply(
        self,
        shards: DataFrame,
        needs: LookupColumns,
        row_bytes: Mapping[str, int] | None = None,
    ) -> EmbeddingLookup:
        """Look up the embedding rows, including optimizer state, for the shards identified by ``BLOCK_COLUMN``.

        If ``row_bytes`` gives each tensor's maximum row size, the most requested rows fill the remaining broadcast
        budget.
        """
        if not (large_lookups := self._unmet(needs)):
            return EmbeddingLookup(self._broadcast)
        spark = self.table.sparkSession
        names = list(large_lookups)
        if row_bytes is None:
            return EmbeddingLookup(
                self._broadcast,
                _lookup_block_rows(self.table, shards, large_lookups, scattered=True),
            )
        requested_ids, small_tensors = run_concurrently(
            spark,
            lambda: checkpoint(
                _get_requested_ids(shards, large_lookups, scattered=True)
            ),
            self._collect_small,
        )
        requests = _explode_requests(requested_ids)
        budget_bytes = get_broadcast_threshold(spark) - sum(
            map(self.sizes.get, self._small_tensors)
        )
        hot_keys, cold_count = _select_hot_keys(
            requests, [_REQUEST_BYTES + row_bytes[name] for name in names], budget_bytes
        )

        def broadcast_hot_rows() -> Broadcast:
            hot_rows = _get_latest_rows(
                _with_tensor_number(self.table, names), hot_keys
            ).drop("tensor_no", VERSION_COLUMN)
            return self._send(small_tensors | tensors_from_table(hot_rows.toArrow()))

        def join_cold_rows() -> DataFrame | None:
            cold_requests = requests.join(
                F.broadcast(hot_keys), _REQUEST_KEY, "left_anti"
            )
            return (
                _join_requests(
                    _with_tensor_number(self.table, names), cold_requests, cold_count
                )
                if cold_count
                else None
            )

        return EmbeddingLookup(
            *run_concurrently(spark, broadcast_hot_rows, join_cold_rows)
        )

    def map_shards(
        self,
        samples: DataFrame,
        shard_count: int,
        needs: LookupColumns,
        func: BlockFunction,
        schema: Schema,
        lookup: EmbeddingLookup | None = None,
    ) -> DataFrame:
        """Apply ``func`` once per shard, each in its own task. Pass ``lookup`` to reuse a result of :meth:`supply`.

        ``BLOCK_COLUMN`` holds the zero-based shard number and must be deterministic across evaluations.
        """
        lookup = lookup or self.supply(samples, needs)
        if lookup.served is not None:
            lookup = EmbeddingLookup(
                lookup.common, lookup.served.repartitionById(shard_count, "requester")
            )
        return lookup.map_blocks(
            samples.repartitionById(shard_count, BLOCK_COLUMN), func, schema
        )

    def release(self) -> None:
        """Destroy the broadcast variables. DataFrames whose plans reference them can no longer be evaluated."""
        self.__dict__.pop("_broadcast", None)
        while self._sent:
            self._sent.pop().destroy()

    @cached_property
    def _small_tensors(self) -> list[str]:
        return select_broadcast_tables(self.table.sparkSession, self.sizes)

    @cached_property
    def _broadcast(self) -> Broadcast:
        return self._send(self._collect_small())

    def _collect_small(self) -> dict[str, Tensor]:
        names = self._small_tensors
        return (
            tensors_from_table(self.table.where(col("tensor").isin(names)).toArrow())
            if names
            else {}
        )

    def _send(self, tensors: Mapping[str, Tensor]) -> Broadcast:
        ship_package(self.table.sparkSession)
        broadcast = self.table.sparkSession.sparkContext.broadcast(tensors)
        self._sent.append(broadcast)
        return broadcast

    def _unmet(self, needs: LookupColumns) -> LookupColumns:
        """Return the lookup columns for non-empty tensors that are too large to broadcast."""
        return {
            name: needs[name]
            for name in needs
            if name in self.sizes and name not in self._small_tensors
        }


def newest_rows(table: DataFrame) -> DataFrame:
    """Deduplicate a weight table, keeping the latest version of each row."""
    if VERSION_COLUMN not in table.columns:
        return table
    latest = max_by(
        struct(*table.drop("tensor", "row_id", VERSION_COLUMN).columns), VERSION_COLUMN
    )
    return (
        table.groupBy("tensor", "row_id")
        .agg(latest.alias("newest"))
        .select("tensor", "row_id", "newest.*")
    )


def drop_outdated(table: DataFrame) -> DataFrame:
    """Deduplicate a large stored table like :func:`newest_rows`, scanning the keys first to minimize the shuffle."""
    is_latest = col(VERSION_COLUMN) == F.max(VERSION_COLUMN).over(
        Window.partitionBy("tensor", "row_id")
    )
    versions = store(
        table.select(*_VERSION_KEY, is_latest.alias("is_newest")), "versions"
    )
    latest, outdated = (
        versions.where(predicate).select(_VERSION_KEY)
        for predicate in ("is_newest", "NOT is_newest")
    )
    if select_broadcast_tables(
        table.sparkSession, {"versions": measure_bytes(outdated)}
    ):
        return table.join(F.broadcast(outdated), _VERSION_KEY, "left_anti").drop(
            VERSION_COLUMN
        )
    # Only the few rows that match both Bloom filters need to be resolved by a shuffle join.
    maybe_outdated, known_latest = KeyBloomFilter(outdated).split(table)
    ambiguous, _ = KeyBloomFilter(latest).split(maybe_outdated)
    return known_latest.unionByName(
        ambiguous.join(latest.hint("merge"), _VERSION_KEY, "left_semi")
    ).drop(VERSION_COLUMN)


def assign_blocks(samples: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Assign consecutive rows to numbered blocks, so that even duplicate rows are spread across blocks.

    The result is materialized to keep the block numbers stable.
    """
    return store(
        samples.withColumn(
            BLOCK_COLUMN, expr(f"monotonically_increasing_id() DIV {block_rows}")
        ),
        "blocks",
    )


def _lookup_block_rows(
    table: DataFrame, blocks: DataFrame, needs: LookupColumns, scattered: bool = False
) -> DataFrame:
    """Return the latest version of the ``table`` rows that each block needs, with the block number as ``requester``."""
    requested_ids = checkpoint(_get_requested_ids(blocks, needs, scattered))
    request_count = requested_ids.agg(F.sum(F.size("ids"))).collect()[0][0] or 0
    return _join_requests(
        _with_tensor_number(table, list(needs)),
        _explode_requests(requested_ids),
        request_count,
    )


def _explode_requests(requested_ids: DataFrame) -> DataFrame:
    return requested_ids.select(
        "requester", "tensor_no", explode("ids").alias("row_id")
    )


def _with_tensor_number(table: DataFrame, names: list[str]) -> DataFrame:
    """Filter to the named tensors and add ``tensor_no``, which is part of the join key for requests."""
    tensor_no = array_position(lit(names), col("tensor"))
    return table.where(col("tensor").isin(names)).withColumn("tensor_no", tensor_no)


def _select_hot_keys(
    requests: DataFrame, row_bytes: list[int], budget_bytes: int
) -> tuple[DataFrame, int]:
    """Return the keys of the most requested rows that fit in ``budget_bytes``, and the request count for the rest."""
    rank = col("count") * _NUM_BUCKETS + pmod(xxhash64("row_id"), lit(_NUM_BUCKETS))
    key_counts = store(requests.groupBy(_REQUEST_KEY).count(), "demand").withColumn(
        "rank", rank
    )
    size = element_at(lit(row_bytes), col("tensor_no").cast("int"))
    buckets = (
        key_counts.groupBy("rank")
        .agg(F.sum(size).alias("size"), F.sum("count").alias("requests"))
        .collect()
    )
    buckets.sort(reverse=True)
    excluded = [
        bucket
        for bucket, total in zip(buckets, accumulate(bucket.size for bucket in buckets))
        if total > budget_bytes
    ]
    hot_keys = (
        key_counts.where(col("rank") > excluded[0].rank) if excluded else key_counts
    )
    return hot_keys.select(_REQUEST_KEY), sum(bucket.requests for bucket in excluded)


def _join_requests(
    table: DataFrame, requests: DataFrame, request_count: int
) -> DataFrame:
    if not select_broadcast_tables(
        table.sparkSession, {"requests": request_count * _REQUEST_BYTES}
    ):
        return _lookup_by_shuffle(table, requests)
    latest_rows = (
        _get_latest_rows(table, requests) if VERSION_COLUMN in table.columns else table
    )
    return latest_rows.join(F.broadcast(requests), _REQUEST_KEY).drop(
        "tensor_no", VERSION_COLUMN
    )


def _get_latest_rows(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the latest version of the rows matching ``keys``. The keys must fit within the broadcast threshold."""
    matched_rows = table.join(F.broadcast(keys), _REQUEST_KEY, "left_semi")
    if VERSION_COLUMN not in table.columns:
        return matched_rows
    latest_versions = matched_rows.groupBy(_REQUEST_KEY).agg(
        F.max(VERSION_COLUMN).alias(VERSION_COLUMN)
    )
    return table.join(
        F.broadcast(latest_versions), latest_versions.columns, "left_semi"
    )


def _lookup_by_shuffle(table: DataFrame, requests: DataFrame) -> DataFrame:
    filtered, _ = KeyBloomFilter(requests.select(_REQUEST_KEY)).split(
        table.withColumn("row_id", expr("bigint(row_id)"))
    )
    joined = salted_join(
        requests,
        LookupTable(
            drop_outdated(filtered) if VERSION_COLUMN in table.columns else filtered,
            _REQUEST_KEY,
        ),
    )
    return joined.where(col("weights").isNotNull()).drop("tensor_no")


def _get_requested_ids(
    blocks: DataFrame, needs: LookupColumns, scattered: bool
) -> DataFrame:
    """Return an array of distinct ids per block and tensor.

    If a block's rows are ``scattered`` across partitions, only the partial id arrays are shuffled.
    """
    ids = blocks.select(
        BLOCK_COLUMN, *sorted({name for columns in needs.values() for name in columns})
    )
    schema = f"requester {blocks.schema[BLOCK_COLUMN].dataType.simpleString()}, tensor_no bigint, ids array<bigint>"
    if not scattered:
        return map_batches(ids, partial(_list_requests, needs), schema)
    partial_ids = map_batches(
        ids.sortWithinPartitions(BLOCK_COLUMN), partial(_list_requests, needs), schema
    )
    return partial_ids.groupBy("requester", "tensor_no").agg(
        array_distinct(flatten(collect_list("ids"))).alias("ids")
    )


def _list_requests(needs: LookupColumns, batches: Batches) -> Batches:
    """Yield the distinct ids per tensor for each contiguous run of rows from one block. Tensor numbers start at 1."""
    parts = (
        batch.filter(pc.equal(batch[BLOCK_COLUMN], block_no))
        for batch in batches
        for block_no in pc.unique(batch[BLOCK_COLUMN])
    )
    for block_no, block_batches in groupby(parts, lambda part: part[BLOCK_COLUMN][0]):
        rows = pa.Table.from_batches(block_batches)
        for tensor_no, names in enumerate(needs.values(), 1):
            columns = [
                pc.list_flatten(ids) if pa.types.is_list(ids.type) else ids
                for ids in map(rows.column, names)
            ]
            ids = pa.chunked_array(
                [chunk.cast(pa.int64()) for ids in columns for chunk in ids.chunks],
                pa.int64(),
            )
            distinct_ids = pa.array(
                [pc.unique(ids).drop_null().to_numpy()], pa.list_(pa.int64())
            )
            yield pa.record_batch(
                {
                    "requester": pa.repeat(block_no, 1),
                    "tensor_no": [tensor_no],
                    "ids": distinct_ids,
                }
            )
