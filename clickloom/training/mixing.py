"""Distributed gradient descent using iterative parameter mixing (McDonald et al. 2010; Zinkevich et al. 2010).

Running one Spark job per mini-batch would be dominated by scheduling overhead. Instead, the samples are split into
*slices*, and every epoch reshuffles each slice into *shards* of bounded size. The shards of a slice start from the
same weights, run mini-batch steps in parallel, and emit the rows they updated. A *merge* averages those updates.
Averaging many shards gives no larger a step than a single shard would take, so block momentum (Chen and Huo 2016)
carries each update into later merges until it has been applied roughly once per shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    exists,
    explode,
    expr,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from clickloom import storage
from clickloom.models.model import Model
from clickloom.models.routing import BLOCK_COLUMN
from clickloom.models.scoring import input_arrays, get_lookup_columns
from clickloom.models.tensors import (
    TABLE_SCHEMA,
    UNPACKED_SCHEMA,
    Tensor,
    table_from_tensors,
    tensors_from_table,
    to_numpy,
)
from clickloom.operators.key_filter import KeyBloomFilter
from clickloom.operators.quarantine import PROBLEM_COLUMN, ValidationResult
from clickloom.runtime import (
    Batches,
    cache,
    map_batches,
    new_scratch_folder,
    store,
    shuffle_partition_count,
)
from clickloom.training.checkpoints import LOSS_TENSOR
from clickloom.training.options import TrainingOptions
from clickloom.training.progress import Layout, Progress
from clickloom.training.reports import ReportCodec
from clickloom.training.shard import ShardTrainer

# Limit each slice file to this many shards' worth of samples so the slice can be scanned in parallel.
_SHARDS_PER_FILE = 8

# Maximum number of duplicates of one sample that a single task enumerates.
_COPIES_PER_TASK = 1 << 16

# Decodes a record batch of shard output into the updated rows of each tensor.
BatchReader = Callable[[pa.RecordBatch], Mapping[str, Tensor]]


def stage_samples(
    samples: DataFrame,
    inputs: Sequence[Column],
    key_columns: Sequence[str],
    options: TrainingOptions,
) -> ValidationResult:
    """Materialize the model inputs and label with a seeded hash, ``draw``, used to assign slices and shards.

    Without ``key_columns``, the hash covers the row's values and its index among duplicates, so it is independent of
    the file layout and distributes duplicates evenly. Doubles are first cast to the single precision used in training,
    which also masks rounding noise in fitted statistics. Samples with out-of-range values are rejected.
    """
    dtypes = {
        name: dtype.replace("double", "float")
        for name, dtype in samples.select(*inputs).dtypes
    }
    float_casts = {
        name: col(name).cast(dtype)
        for name, dtype in dtypes.items()
        if "float" in dtype
    }
    selected_df = samples.select(
        *inputs, col("label").cast("bigint"), *key_columns
    ).withColumns(float_casts)
    keyed_df = selected_df if key_columns else _with_copy_numbers(selected_df)
    row_hash = xxhash64(lit(options.seed), *(key_columns or keyed_df.columns))
    values = concat(
        lit([0.0]),
        *(array(name) if dtypes[name] == "float" else name for name in float_casts),
    )
    out_of_range = exists(values, lambda value: F.abs(value) > options.largest_input)
    flagged_df = store(
        keyed_df.withColumns(
            {
                "draw": row_hash,
                PROBLEM_COLUMN: when(out_of_range, "a number is out of range"),
            }
        ),
        "samples",
    )
    return ValidationResult.split(
        flagged_df,
        [*selected_df.drop(*key_columns).columns, "draw"],
        selected_df.columns,
    )


def _with_copy_numbers(df: DataFrame) -> DataFrame:
    """Number duplicate rows by counting and exploding them. Large groups are split across tasks to avoid skew."""
    counts_df = df.groupBy(df.columns).agg((count("*") - 1).alias("last"))
    chunks_df = counts_df.withColumn(
        "first", explode(expr(f"sequence(0, last, {_COPIES_PER_TASK})"))
    )
    overflow_df = chunks_df.where("first > 0").repartition(
        shuffle_partition_count(df.sparkSession), "first", "last"
    )
    copy_no = explode(
        expr(f"sequence(first, least(last, first + {_COPIES_PER_TASK - 1}))")
    )
    return (
        counts_df.withColumn("first", lit(0))
        .union(overflow_df)
        .select(*df.columns, copy_no.alias("copy_no"))
    )


def split_into_slices(staged_df: DataFrame, layout: Layout) -> list[DataFrame]:
    """Split the staged samples into random slices, partitioned on disk so that reading one does not scan the rest."""
    if layout.slices == 1:
        return [staged_df]
    spark = staged_df.sparkSession
    folder = new_scratch_folder(staged_df.sparkSession, "slices")
    num_files = layout.slices * math.ceil(
        max(
            shuffle_partition_count(spark) / layout.slices,
            layout.shards / _SHARDS_PER_FILE,
        )
    )
    partitioned_df = staged_df.repartitionById(
        num_files, expr(f"int(pmod(draw, {num_files}))")
    )
    partitioned_df.selectExpr(
        "*", f"pmod(draw, {layout.slices}) AS slice_no"
    ).write.partitionBy("slice_no").parquet(folder)
    partition_names = [
        name for name in storage.children(spark, folder) if name.startswith("slice_no=")
    ]
    return [
        spark.read.schema(staged_df.schema).parquet(f"{folder}/{name}")
        for name in partition_names
    ]


def train_slice(
    model: Model, samples: DataFrame, progress: Progress, options: TrainingOptions
) -> DataFrame:
    """Train every shard of a slice starting from ``model`` and return the merged updates to the weight table."""
    layout, weights = progress.layout, model.weights
    step_offset = progress.merges * layout.steps
    table_schema = _get_table_schema(weights.vectors.table)
    trainer = ShardTrainer(
        model.architecture, weights.networks, weights.dense, options, step_offset
    )
    rehashed_df = samples.withColumn(
        "draw", xxhash64("draw", lit(f"epoch {progress.epoch_no}"))
    )
    sharded_df = rehashed_df.withColumn(
        BLOCK_COLUMN, expr(f"int(pmod(draw, {layout.shards}))")
    )
    lookup_columns = get_lookup_columns(model.architecture.tables())
    lookup_plan = weights.vectors.supply(
        sharded_df, lookup_columns, trainer.row_bytes()
    )
    codec = ReportCodec(trainer, lookup_plan.common, table_schema)

    def train_shard(shard: pa.Table, embeddings: Mapping[str, Tensor]) -> pa.Table:
        shard = shard.take(np.argsort(to_numpy(shard["draw"])))
        updates, loss = trainer.train(
            shard[BLOCK_COLUMN][0].as_py(),
            input_arrays(shard),
            to_numpy(shard["label"]),
            embeddings,
        )
        zero_moments = np.zeros((1, 2), np.float32)
        return codec.write(
            updates | {LOSS_TENSOR: replace(Tensor.of([loss]), moments=zero_moments)},
            embeddings,
        )

    report_schema = from_arrow_schema(codec.schema)
    updates_df = weights.vectors.map_shards(
        sharded_df,
        layout.shards,
        lookup_columns,
        train_shard,
        report_schema,
        lookup_plan,
    )
    return (merge_rows if weights.vectors.is_small else merge_in_place)(
        updates_df, options.merge_momentum, codec.read
    )


def merge_rows(
    changed: DataFrame, most_momentum: float, read: BatchReader = tensors_from_table
) -> DataFrame:
    """Average the shard updates for each row using running sums, and return the new weights and moments.

    A row updated by ``n`` shards uses momentum ``1 - 1 / n``, capped at ``most_momentum``, so an update from a single
    shard is applied unchanged.
    """
    sorted_df = changed.repartition("tensor", "row_id").sortWithinPartitions(
        "tensor", "row_id"
    )
    return _merge_adjacent_rows(sorted_df, most_momentum, read)


def merge_in_place(
    changed: DataFrame, most_momentum: float, read: BatchReader = tensors_from_table
) -> DataFrame:
    """Merge large tables like :func:`merge_rows`, scanning the keys first to avoid shuffling single-shard rows.

    The result is only valid within the enclosing scratch space.
    """
    changed = cache(changed)
    duplicate_keys_df = (
        changed.groupBy("tensor", "row_id").count().where("count > 1").drop("count")
    )
    maybe_duplicate_df, unique_df = KeyBloomFilter(duplicate_keys_df).split(changed)
    return merge_rows(maybe_duplicate_df, most_momentum, read).union(
        _merge_adjacent_rows(unique_df, most_momentum, read)
    )


def _get_table_schema(df: DataFrame) -> pa.Schema:
    return UNPACKED_SCHEMA if ("moments", "array<float>") in df.dtypes else TABLE_SCHEMA


def _merge_adjacent_rows(
    changed: DataFrame, most_momentum: float, read: BatchReader
) -> DataFrame:
    table_schema = _get_table_schema(changed)
    return map_batches(
        changed,
        partial(_merge_shard_updates, most_momentum, table_schema, read),
        from_arrow_schema(table_schema),
    )


def _merge_shard_updates(
    most_momentum: float, form: pa.Schema, read: BatchReader, batches: Batches
) -> Batches:
    for name, width, ids, sums in _iter_row_sums(map(read, batches)):
        shard_counts = sums[:, :1]
        momentum = np.minimum(1 - 1 / sums[:, :1], most_momentum)
        weights, state, velocity, delta = np.hsplit(
            sums[:, 1:] / shard_counts, [width, -2 * width, -width]
        )
        velocity = momentum * velocity + delta
        merged = Tensor(
            ids,
            np.float32(weights + momentum * velocity),
            np.float32(np.hstack([state, velocity])),
        )
        yield from table_from_tensors({name: merged}, form).to_batches()


def _iter_row_sums(
    batches: Iterable[Mapping[str, Tensor]],
) -> Iterator[tuple[str, int, np.ndarray, np.ndarray]]:
    """Yield ``(name, width, ids, sums)`` per tensor chunk, with each ID's count and summed weights and moments."""
    pending = None
    for batch in batches:
        for name, tensor in batch.items():
            ids, starts = np.unique(tensor.ids, return_index=True)
            sums = np.column_stack(
                [np.ones(len(tensor.ids)), tensor.weights, tensor.moments]
            )
            if len(ids) < len(sums):
                sums = np.add.reduceat(sums, starts)
            if pending:
                pending_name, width, pending_ids, pending_sums = pending
                if (pending_name, pending_ids[-1]) == (name, ids[0]):
                    sums[0] += pending_sums[-1]
                    pending_ids = pending_ids[:-1]
                    pending_sums = pending_sums[:-1]
                yield pending_name, width, pending_ids, pending_sums
            pending = name, tensor.weights.shape[1], ids, sums
    if pending:
        yield pending
