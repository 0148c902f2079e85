"""Deterministic shard and batch assignment for training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, pmod, xxhash64

from clickloom.operators.ordering import add_row_numbers


def assign_epoch_batches(
    samples: DataFrame,
    key: str,
    epochs: int,
    shards: int,
    batch_size: int,
    seed: int,
    steps: int | None = None,
) -> DataFrame:
    """Return one row per epoch and sample, with a fixed ``shard_no`` and a per-epoch ``order_no`` and ``batch_no``.

    Samples are sorted by a hash of the seed, epoch and unique ``key``, so the result is independent of input order.
    Row numbers are assigned in parallel for any epoch size. ``steps`` limits the number of batches per epoch.
    """
    epochs_df = samples.select(
        explode(lit(list(range(1, epochs + 1))).cast("array<int>")).alias("epoch_no"),
        key,
    )
    epochs_df = epochs_df.withColumn("draw", xxhash64(lit(seed), "epoch_no", key))
    ordered_df = add_row_numbers(epochs_df, ["epoch_no"], ["draw", key], "order_no")
    schedule_df = ordered_df.select(
        "epoch_no",
        key,
        pmod(xxhash64(lit(seed), key), lit(shards)).cast("int").alias("shard_no"),
        "order_no",
        expr(f"order_no DIV {int(batch_size)}").alias("batch_no"),
    )
    return schedule_df if steps is None else schedule_df.where(col("batch_no") < steps)
