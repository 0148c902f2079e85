"""Vocabulary lookup and one-hot encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    coalesce,
    concat,
    greatest,
    least,
    lit,
    when,
)


def list_index(value: Column, vocabulary: Sequence) -> Column:
    """Return the zero-based index of a value in ``vocabulary``, or -1 if it is null or not found."""
    return (coalesce(array_position(lit(list(vocabulary)), value), lit(0)) - 1).cast(
        "int"
    )


def onehot_by_value(value: Column, vocabulary: Sequence) -> Column:
    """One-hot encode a value against ``vocabulary``. Null and out-of-vocabulary values produce all zeros."""
    return array(*[value.eqNullSafe(entry) for entry in vocabulary]).cast(
        "array<float>"
    )


def onehot_by_index(index: Column, width: int, first_index: int = 0) -> Column:
    """Return a one-hot vector with 1.0 at ``index - first_index``, or null if the index is null or out of range."""
    return when(
        index_in_range(index, width, first_index),
        onehot_or_zeros(index.cast("int") - first_index, width),
    )


def index_in_range(index: Column, width: int, first_index: int = 0) -> Column:
    """Check whether the index is in the valid range for :func:`onehot_by_index`."""
    return (index >= first_index) & (index < first_index + width)


def onehot_or_zeros(index: Column, width: int) -> Column:
    """One-hot encode ``index``. An out-of-range index, such as -1 for out-of-vocabulary values, produces all zeros."""
    # Slice a constant array so that the index, which may be an expensive hash, is evaluated only once.
    template = concat(zeros(width), array(lit(1.0).cast("float")), zeros(width))
    clamped_index = least(greatest(index, lit(-1)), lit(width))
    return F.slice(template, width + 1 - clamped_index, width)


def zeros(width: int) -> Column:
    return array_repeat(lit(0.0).cast("float"), width)
