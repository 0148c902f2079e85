"""Assemble feature columns into arrays or ML vectors, and expand them back into columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, transform, when
from pyspark.sql.types import ArrayType

from clickloom.functions.missing import MISSING_SENTINEL


def assemble_array(df: DataFrame, columns: Sequence[str]) -> Column:
    """Concatenate scalar and array columns of ``df``, in order, into one array of doubles."""
    arrays = [
        col(name) if isinstance(df.schema[name].dataType, ArrayType) else array(name)
        for name in columns
    ]
    return concat(*[values.cast("array<double>") for values in arrays])


def fill_missing_with_zero(values: Column) -> Column:
    """Replace the missing-value sentinel with 0 in an array of doubles."""
    return transform(
        values, lambda value: when(value == MISSING_SENTINEL, 0.0).otherwise(value)
    )


def array_to_columns(values: Column, names: Sequence[str]) -> list[Column]:
    """Return one named column per array element."""
    return [values[i].alias(name) for i, name in enumerate(names)]


def with_dense_vector(
    df: DataFrame, columns: Sequence[str], output_col: str
) -> DataFrame:
    """Assemble ``columns`` into a dense vector column for MLlib, replacing the missing-value sentinel with 0."""
    return df.withColumn(
        output_col, array_to_vector(fill_missing_with_zero(assemble_array(df, columns)))
    )


def expand_vector(df: DataFrame, vector_col: str, names: Sequence[str]) -> DataFrame:
    """Convert an ML vector column to an array and add its elements as the columns ``names``."""
    element_cols = dict(
        zip(names, array_to_columns(col(vector_col), names), strict=True)
    )
    return df.withColumn(vector_col, vector_to_array(col(vector_col))).withColumns(
        element_cols
    )
