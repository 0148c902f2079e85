"""Missing-value handling. Sample files cannot store nulls, so the sentinels are -999 for numbers and '0' for text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when
from pyspark.sql.types import ByteType, DecimalType, NumericType, StringType

from clickloom.functions.quoting import identifier

MISSING_SENTINEL = -999
MISSING_TEXT = "0"


def missing_to_null(col_name: str) -> Column:
    """Cast a column to double, replacing NaN and the missing-value sentinel with null."""
    value_sql = f"double({identifier(col_name)})"
    return expr(
        f"if(isnan({value_sql}) OR {value_sql} = {MISSING_SENTINEL}, NULL, {value_sql})"
    )


def coalesce_missing(col_name: str, fill_value: float) -> Column:
    """Cast a column to double, replacing missing values with ``fill_value``."""
    return coalesce(missing_to_null(col_name), lit(float(fill_value)))


def text_or_default(text: Column) -> Column:
    """Replace null and empty strings with '0'."""
    return when(text != "", text).otherwise(MISSING_TEXT)


def fill_missing_numeric(
    df: DataFrame, columns: Iterable[str] | None = None
) -> DataFrame:
    """Replace null and NaN with the sentinel in ``columns`` (all by default), skipping non-numeric columns.

    Byte and decimal types may be too narrow for the sentinel, so they are widened first.
    """
    fields = (
        df.schema.fields if columns is None else [df.schema[name] for name in columns]
    )
    numeric_fields = [
        field for field in fields if isinstance(field.dataType, NumericType)
    ]
    upcasts = {ByteType: "int", DecimalType: "double"}
    widened_cols = {
        f.name: col(f.name).cast(upcasts[type(f.dataType)])
        for f in numeric_fields
        if type(f.dataType) in upcasts
    }
    if widened_cols:
        df = df.withColumns(widened_cols)
    return (
        df.fillna(MISSING_SENTINEL, [field.name for field in numeric_fields])
        if numeric_fields
        else df
    )


def fill_missing_text(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace null and empty strings with '0' in ``columns``, skipping non-string columns."""
    string_cols = [
        name for name in columns if isinstance(df.schema[name].dataType, StringType)
    ]
    return df.withColumns({name: text_or_default(col(name)) for name in string_cols})
