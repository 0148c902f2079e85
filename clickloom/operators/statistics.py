"""Summary statistics, scaling and imputation for continuous features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from clickloom.functions.missing import (
    MISSING_SENTINEL,
    fill_missing_numeric,
    coalesce_missing,
    missing_to_null,
)
from clickloom.functions.quoting import identifier, text_literal

Statistic = Mapping[str, float | None]

# Merging partial aggregates can give a constant field a tiny nonzero standard deviation, which scaling would then
# divide by. The "if" forces it to 0.
_FIELD_STATISTICS = """struct(
    {field} AS field,
    count(*) AS row_count,
    count(*) - count({value}) AS missing_count,
    avg({zeroed}) AS mean_value,
    if(count(*) > 1 AND min({zeroed}) = max({zeroed}), 0, stddev_samp({zeroed})) AS std_value,
    avg({value}) AS observed_mean,
    min({value}) AS min_value,
    max({marked}) AS max_value
)"""


def feature_stats(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute one row of statistics per field in a single scan.

    ``mean_value`` and ``std_value`` treat missing values as 0, consistent with scaling and imputation.
    ``observed_mean`` and ``min_value`` exclude them, and ``max_value`` treats them as ``MISSING_SENTINEL``.
    """

    def build_stats_expr(name: str) -> str:
        value = identifier(name)
        zero_filled = f"coalesce({value}, 0)"
        sentinel_filled = f"coalesce({value}, {MISSING_SENTINEL})"
        return _FIELD_STATISTICS.format(
            field=text_literal(name),
            value=value,
            zeroed=zero_filled,
            marked=sentinel_filled,
        )

    cleaned_df = df.withColumns({name: missing_to_null(name) for name in fields})
    return cleaned_df.selectExpr(
        f"array({', '.join(map(build_stats_expr, fields))}) AS fields"
    ).selectExpr("inline(fields)")


def fit_statistics(
    df: DataFrame, fields: Sequence[str], *stat_names: str
) -> list[Statistic]:
    """Collect the requested :func:`feature_stats` columns, each as a mapping from field to value."""
    stats_rows = feature_stats(df, fields).collect() if fields else []
    return [
        {row.field: row[stat_name] for row in stats_rows} for stat_name in stat_names
    ]


def fit_means(
    df: DataFrame, fields: Sequence[str], observed_only: bool = False
) -> Statistic:
    """Compute each field's mean. Missing values are treated as 0, or excluded if ``observed_only`` is set."""
    return fit_statistics(
        df, fields, "observed_mean" if observed_only else "mean_value"
    )[0]


def fit_stddevs(df: DataFrame, fields: Sequence[str]) -> Statistic:
    """Compute each field's sample standard deviation, treating missing values as 0; None for fewer than two rows."""
    return fit_statistics(df, fields, "std_value")[0]


def impute_mean(df: DataFrame, means: Statistic) -> DataFrame:
    """Replace missing values with the field's mean, or with 0 if the mean is undefined."""
    return df.withColumns(
        {name: coalesce_missing(name, mean or 0.0) for name, mean in means.items()}
    )


def scaled(name: str, stddev: float | None) -> Column:
    """Divide a column by ``stddev`` without centring. Missing values and a zero or undefined ``stddev`` give 0."""
    return coalesce_missing(name, 0.0) / stddev if stddev else lit(0.0)


def scale(df: DataFrame, stddevs: Statistic) -> DataFrame:
    """Replace each field with its scaled value, keeping the input as ``<field>_original``."""
    cast_df = df.withColumns({name: col(name).cast("double") for name in stddevs})
    renamed_df = cast_df.withColumnsRenamed(
        {name: f"{name}_original" for name in stddevs}
    )
    return renamed_df.withColumns(
        {name: scaled(f"{name}_original", stddev) for name, stddev in stddevs.items()}
    )


def label_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows per group and label, reporting missing labels as ``MISSING_SENTINEL``. Supports streaming."""
    return (
        fill_missing_numeric(df, ["label"])
        .groupBy(*by, "label")
        .agg(count("*").alias("row_count"))
    )
