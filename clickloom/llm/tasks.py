"""Helpers for running NumPy kernels over text columns in bounded chunks and choosing join strategies by table size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast

from clickloom.llm.arrays import run_start_mask
from clickloom.operators.lookup import select_broadcast_tables, measure_bytes
from clickloom.runtime import Batches, map_batches, ship_package

CHUNK_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 64
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def pieces(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch into row slices, each exceeding ``chunk_bytes`` by at most the size of its first text."""
    row_bytes = (
        pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )
    chunk_starts = np.flatnonzero(
        run_start_mask(np.cumsum(row_bytes) // chunk_bytes)
    ).tolist()
    return (slice(start, stop) for start, stop in pairwise([*chunk_starts, len(texts)]))


def make_text_udf(
    spark: SparkSession,
    kernel: Callable[..., pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF from a kernel that takes texts, plus any extra columns, and returns one value per row."""

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for chunk in pieces(columns[0], chunk_bytes):
                yield kernel(*(column[chunk] for column in columns))

    ship_package(spark)
    _set_default_batch_size(spark)
    return arrow_udf(apply, return_type)


def map_texts(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply a kernel to each chunk of a DataFrame with a ``text`` column. The kernel may return any number of rows."""

    def apply(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in pieces(batch["text"]):
                yield kernel(batch[chunk])

    _set_default_batch_size(df.sparkSession)
    return map_batches(df, apply, schema)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure a materialized DataFrame and hint a broadcast join if it fits the limit, otherwise a sort-merge join."""
    can_broadcast = select_broadcast_tables(
        df.sparkSession, {"table": measure_bytes(df)}
    )
    return broadcast(df) if can_broadcast else df.hint("merge")


def _set_default_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size unless already configured, because each task holds several copies of a batch."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
