"""Size-bounded stratified sampling of labeled rows for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from clickloom.llm.tasks import broadcast_if_small
from clickloom.runtime import checkpoint

_OVERSAMPLING_FACTOR = 3
# Prevents an empty sample for a label with only a few rows that each exceed the budget.
_EXTRA_SAMPLE_ROWS = 20
_MIN_TEXT_BYTES = 128


def sample_per_label(df: DataFrame, cost: Column, budget: int) -> DataFrame:
    """Sample distinct rows for each ``label`` in hash order until their cumulative ``cost`` reaches the budget.

    Rows are downsampled map-side before the shuffle. The sample does not depend on the input partitioning.
    """
    fraction = greatest(
        _OVERSAMPLING_FACTOR * budget / F.sum(cost), _EXTRA_SAMPLE_ROWS / count("*")
    )
    fractions = checkpoint(df.groupBy("label").agg(fraction.alias("_share")))
    sample_key = shiftrightunsigned(xxhash64(*df.columns), 11) / 2.0**53
    sampled = (
        df.join(broadcast_if_small(fractions), "label")
        .where(sample_key < col("_share"))
        .select(df.columns)
    )
    preceding_cost = (
        F.sum(cost).over(Window.partitionBy("label").orderBy(sample_key)) - cost
    )
    return (
        sampled.distinct()
        .withColumn("_spent", preceding_cost)
        .where(col("_spent") < budget)
        .drop("_spent")
    )


def text_bytes() -> Column:
    """Return the cost of ``text`` in bytes, with a minimum so that a byte budget also limits the row count."""
    return greatest(octet_length("text"), lit(_MIN_TEXT_BYTES))
