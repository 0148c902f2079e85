"""Idempotent streaming sinks that provide exactly-once output across restarts.

Each query's folder contains its ``checkpoint/`` and its ``table/``. On restart, Spark replays the uncommitted
micro-batch with the same input and batch ID, and both sinks overwrite any output from the previous attempt.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickloom.runtime import scratch_space

_BATCH_COLUMN = "batch_no"
_SNAPSHOT_COLUMN = "snapshot"


def append_batches(
    stream_df: DataFrame,
    folder: str,
    transform: Callable[[DataFrame, int], DataFrame],
    every: str | None = None,
) -> StreamingQuery:
    """Append ``transform(batch_df, batch_id)`` to the table, writing one partition per micro-batch.

    ``transform`` receives a static DataFrame, so it can use any batch operator, including size checks and salting.
    ``every`` is the trigger interval (e.g. '1 minute'). If omitted, the query processes all available data and stops.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space(batch_df.sparkSession):
            transform(batch_df, batch_id).write.mode("overwrite").parquet(
                batch_partition_path(f"{folder}/table", batch_id)
            )

    return _start_query(stream_df.writeStream.foreachBatch(write_batch), folder, every)


def write_latest_snapshot(
    agg_df: DataFrame,
    folder: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Overwrite the table with the latest result of a small streaming aggregation, applying ``transform`` if given.

    Without a watermark, late rows are never dropped. The table is a single partition written with dynamic partition
    overwrite. Spark replaces it only once all new rows are written, so a failed micro-batch leaves it intact.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot_df = transform(batch_df) if transform else batch_df
        if batch_id == 0:
            # There is no previous snapshot to preserve, and only a plain write persists the schema of an empty table.
            snapshot_df.write.mode("overwrite").parquet(
                f"{folder}/table/{_SNAPSHOT_COLUMN}=current"
            )
            return
        writer = snapshot_df.withColumn(
            _SNAPSHOT_COLUMN, lit("current")
        ).write.partitionBy(_SNAPSHOT_COLUMN)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            f"{folder}/table"
        )

    return _start_query(
        agg_df.writeStream.outputMode("complete").foreachBatch(write_batch),
        folder,
        every,
    )


def batch_partition_path(table_folder: str, batch_id: int) -> str:
    """Return the path of the table partition for a micro-batch."""
    return f"{table_folder}/{_BATCH_COLUMN}={batch_id}"


def read_sink_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output table of either sink, dropping its partition column."""
    return spark.read.parquet(f"{folder}/table").drop(_BATCH_COLUMN, _SNAPSHOT_COLUMN)


def _start_query(
    writer: DataStreamWriter, folder: str, every: str | None
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{folder}/checkpoint").start()
