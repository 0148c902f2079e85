"""Consecutive row numbers and running totals over groups of any size.

A standard window shuffles an entire group to one task. These operators range-partition the rows instead, process each
partition independently, and add an offset from the preceding partitions' totals. There is one offset per partition
and group.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from clickloom.operators.lookup import LookupTable, lookup_join
from clickloom.runtime import checkpoint, create_small_dataframe

RANGE_COLUMN = "_range_no"

# add_row_numbers holds its offsets in driver memory. This limit is far above the number of tasks a cluster runs.
_MAX_OFFSETS = 1_000_000


def assign_range_partitions(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_cols`` and add the partition id as ``RANGE_COLUMN``.

    Partitions are roughly equal in size, and their ids are non-decreasing in sort order. Spark resamples the
    boundaries on every action, so checkpoint the result before reusing it.
    """
    return df.repartitionByRange(*order_cols).withColumn(
        RANGE_COLUMN, spark_partition_id()
    )


def add_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based bigint row number within each group, ordered by ``order_cols``, using a single shuffle.

    Intended for a few potentially huge groups, such as fields or epochs. For many small groups, use a standard window.
    """
    sorted_df = assign_range_partitions(
        df, [*group_cols, *order_cols]
    ).sortWithinPartitions(*group_cols, *order_cols)
    indexed_df = checkpoint(
        sorted_df.withColumn("_position", monotonically_increasing_id())
    )
    partition_stats = indexed_df.groupBy(RANGE_COLUMN, *group_cols).agg(
        count("*"), F.min("_position")
    )
    stats_rows = partition_stats.take(_MAX_OFFSETS + 1)
    if len(stats_rows) > _MAX_OFFSETS:
        raise ValueError(
            f"there are too many groups of {list(group_cols)}; number them with a window"
        )

    offsets, running_counts = [], Counter()
    for partition_id, *group_key, row_count, first_position in sorted(
        stats_rows, key=lambda row: row[RANGE_COLUMN]
    ):
        offsets.append(
            (
                partition_id,
                *group_key,
                running_counts[tuple(group_key)] - first_position,
            )
        )
        running_counts[tuple(group_key)] += row_count
    offsets_df = create_small_dataframe(
        df.sparkSession,
        offsets,
        indexed_df.select(RANGE_COLUMN, *group_cols).schema.add("_offset", "long"),
    )
    return (
        indexed_df.withColumn("_part", _range_join_key(group_cols))
        .join(
            broadcast(
                offsets_df.select(_range_join_key(group_cols).alias("_part"), "_offset")
            ),
            "_part",
            "left",
        )
        .select(*df.columns, expr("_position + _offset").alias(output_col))
    )


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    predicate: Column | None = None,
) -> DataFrame:
    """Add ``<col>_before`` (sum of the group's preceding rows) and ``<col>_total`` (group sum) per value column.

    Args:
        order_cols: sort columns, which together must be unique within each group.
        predicate: row filter on the value columns and the added columns. It is first evaluated on per-partition
            totals, treating each range as one row, so that only matching ranges are sorted. It must therefore hold
            for a range whenever it holds for any row in it, e.g. "contains rank 500".
    """
    partitioned_df = checkpoint(assign_range_partitions(df, [*group_cols, *order_cols]))
    group_window = Window.partitionBy(*group_cols)
    partition_totals = (
        partitioned_df.groupBy(RANGE_COLUMN, *group_cols)
        .agg(*[F.sum(name).alias(name) for name in value_cols])
        .withColumns(
            {
                f"{name}_before": exclusive_running_sum(
                    name, group_cols, [RANGE_COLUMN]
                )
                for name in value_cols
            }
        )
        .withColumns(
            {f"{name}_total": F.sum(name).over(group_window) for name in value_cols}
        )
    )
    predicate = lit(True) if predicate is None else predicate
    added_cols = [
        f"{name}_{suffix}" for suffix in ("before", "total") for name in value_cols
    ]
    offsets_df = checkpoint(
        partition_totals.where(predicate).select(
            _range_join_key(group_cols).alias("_part"), *added_cols
        )
    )
    running_sums = {
        f"{name}_before": col(f"{name}_before")
        + exclusive_running_sum(name, [RANGE_COLUMN, *group_cols], order_cols)
        for name in value_cols
    }
    return (
        lookup_join(
            partitioned_df.withColumn("_part", _range_join_key(group_cols)),
            LookupTable(offsets_df, ["_part"]),
        )
        .where(col(added_cols[0]).isNotNull())
        .withColumns(running_sums)
        .where(predicate)
        .select(*df.columns, *added_cols)
    )


def exclusive_running_sum(
    value_col: str, group_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    """Sum a group's preceding rows with a standard window. Use only for groups known to be small."""
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(window) - col(value_col)


def _range_join_key(group_cols: Sequence[str]) -> Column:
    """Build a join key from the range partition id and group columns. The struct makes it null-safe."""
    return struct(RANGE_COLUMN, *group_cols)
