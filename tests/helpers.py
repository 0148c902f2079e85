"""Test helpers for comparing tables regardless of row order, with a floating-point tolerance."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    table = actual.toArrow()
    assert _get_column_types(table) == _get_column_types(expected)
    has_float32 = any(dtype.endswith("float") for _, dtype in _get_column_types(table))
    assert_same_rows(table, expected, tolerance=1e-6 if has_float32 else 1e-9)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order. Accepts DataFrames, Arrow tables or any iterable of rows."""
    actual = _to_tuples(actual)
    expected = _to_tuples(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def compute_roc_auc(labels, probabilities) -> float:
    """Compute the exact ROC AUC over the labelled samples using average ranks."""
    labels = np.asarray(labels, float)
    probabilities = np.asarray(probabilities)
    is_labelled = np.isin(labels, (0, 1))
    _, inverse, counts = np.unique(
        probabilities[is_labelled], return_inverse=True, return_counts=True
    )
    positive_ranks = (np.cumsum(counts) - (counts - 1) / 2)[inverse][
        labels[is_labelled] == 1
    ]
    return (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (labels == 0).sum()


def hash_slot(text: str, num_slots: int) -> int:
    return (
        int.from_bytes(xxhash.xxh64(text.encode(), seed=42).digest(), signed=True)
        % num_slots
        + 1
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _to_tuples(rows) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return list(
        zip(*(column.to_pylist() for column in rows.columns))
        if isinstance(rows, pa.Table)
        else rows
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            f.name,
            f"list of {f.type.value_type}" if pa.types.is_list(f.type) else str(f.type),
        )
        for f in table.schema
    ]


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    if value is None or value != value:
        return 0, str(value)
    return 1, round(value, 7) if isinstance(value, float) else value


def _is_close(actual, expected, tolerance: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return False
