"""Bucketization of continuous features using fitted or predefined edges."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    isnan,
    lit,
    nanvl,
    struct,
    when,
)

from clickloom.functions.missing import missing_to_null
from clickloom.operators.quarantine import PROBLEM_COLUMN, ValidationResult

Edges = Mapping[str, Sequence[float]]


def replace_with_bucket_index(df: DataFrame, edges: Edges) -> DataFrame:
    """Replace each value with the count of edges <= it, or 0 for null and NaN. Edges must be finite and ascending."""
    for name, values in edges.items():
        if not all(map(math.isfinite, values)) or any(
            low > high for low, high in pairwise(values)
        ):
            raise ValueError(
                f"the edges of {name} are not finite and ascending: {list(values)}"
            )
    # Bucketizer requires distinct splits and distinguishes -0.0 from 0.0. Adding zero normalizes -0.0 to 0.0.
    distinct_edges = {
        name: sorted({edge + 0.0 for edge in values}) for name, values in edges.items()
    }
    splits = {
        name: [-math.inf, *values, math.inf]
        for name, values in distinct_edges.items()
        if values
    }
    split_cols = {name: f"_{name}_split_no" for name in splits}
    if splits:
        bucketizer = Bucketizer(
            splitsArray=[*splits.values()],
            inputCols=[*split_cols],
            outputCols=[*split_cols.values()],
        )
        normalized_cols = {name: nanvl(col(name) + 0.0, lit(None)) for name in splits}
        df = bucketizer.transform(df.withColumns(normalized_cols))

    def get_bucket_index(name: str) -> Column:
        if name not in splits:
            return lit(0)
        split_idx = coalesce(col(split_cols[name]).cast("int"), lit(0))
        if len(distinct_edges[name]) == len(edges[name]):
            return split_idx
        return lit([bisect_right(edges[name], split) for split in splits[name]])[
            split_idx
        ]

    return df.withColumns({name: get_bucket_index(name) for name in edges}).drop(
        *split_cols.values()
    )


def with_fitted_buckets(df: DataFrame, edges: Edges) -> DataFrame:
    """Add ``bucket_<field>`` using the inner ``edges`` of each field. Missing values go to bucket 0."""
    values_df = df.withColumns(
        {f"bucket_{name}": missing_to_null(name) for name in edges}
    )
    return replace_with_bucket_index(
        values_df,
        {f"bucket_{name}": inner_edges for name, inner_edges in edges.items()},
    )


def bucketize(df: DataFrame, edges: Edges) -> ValidationResult:
    """Add ``bucket_<field>``, the index i where ``edges[i] <= value < edges[i + 1]``. Edges include both outer bounds.

    The last bucket includes its upper edge, and values below the first edge go to bucket 0. Rows with a value above
    the last edge are rejected; remaining rows with a null or NaN have no bucket and are dropped.
    """
    invalid_fields = [name for name, values in edges.items() if len(values) < 2]
    if invalid_fields:
        raise ValueError(f"fields with fewer than two edges: {invalid_fields}")
    range_errors = [
        when(
            ~isnan(name) & (col(name) > float(values[-1])),
            f"{name} lies above its last edge",
        )
        for name, values in edges.items()
    ]
    validated = ValidationResult.split(
        df.withColumn(PROBLEM_COLUMN, coalesce(*range_errors)), df.columns, df.columns
    )
    values_df = validated.rows.dropna(subset=list(edges)).withColumns(
        {f"bucket_{name}": col(name) for name in edges}
    )
    inner_edges = {
        f"bucket_{name}": all_edges[1:-1] for name, all_edges in edges.items()
    }
    return ValidationResult(
        replace_with_bucket_index(values_df, inner_edges), validated.rejects
    )


def bucket_occupancy(
    df: DataFrame, edges: Edges, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count rows and clicks in each non-empty bucket of :func:`with_fitted_buckets`, per field and group."""
    buckets = array(
        *[struct(lit(name), col(f"bucket_{name}").alias("bucket_no")) for name in edges]
    )
    return (
        with_fitted_buckets(df, edges)
        .select(
            *group_cols,
            "label",
            inline(buckets.cast("array<struct<field: string, bucket_no: int>>")),
        )
        .groupBy("field", *group_cols, "bucket_no")
        .agg(expr("count(*) AS row_count"), expr("count_if(label = 1) AS click_count"))
    )
