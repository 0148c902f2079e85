"""Scan labelled samples for a date range."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from clickloom.functions.missing import fill_missing_numeric
from clickloom.spec import Days


def scan_samples(
    spark: SparkSession,
    query: str,
    columns: Sequence[str],
    date_range: Days,
    **tables: DataFrame,
) -> DataFrame:
    """Run a sample query and apply :func:`select_samples` to the result.

    The query may use the bound parameters ``:start_date`` and ``:end_date``, and ``{name}`` for each of ``tables``.
    """
    df = spark.sql(
        query,
        args={"start_date": date_range.start, "end_date": date_range.end},
        **tables,
    )
    return select_samples(df, columns, date_range)


def select_samples(
    df: DataFrame, columns: Sequence[str], date_range: Days
) -> DataFrame:
    """Select ``columns`` for the date range, filling numeric nulls and NaNs with the missing-value sentinel."""
    return fill_missing_numeric(df.where(date_range.condition()).select(*columns))


def filter_labelled(samples_df: DataFrame) -> DataFrame:
    """Keep the samples with label 0 or 1, which are usable for training and evaluation."""
    return samples_df.where(col("label").isin(0, 1))


def split_by_days(df: DataFrame, date_ranges: Mapping[str, Days]) -> DataFrame:
    """Filter to the given date ranges in one scan, tagging each row with its range's name in ``sample_set``."""
    sample_set = coalesce(
        *[
            when(date_range.condition(), name)
            for name, date_range in date_ranges.items()
        ]
    )
    return df.where(
        reduce(or_, [date_range.condition() for date_range in date_ranges.values()])
    ).select(sample_set.alias("sample_set"), "*")


def union_sample_sets(sample_sets: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, tagging each row with its set's name in ``sample_set``."""
    tagged_dfs = [
        df.select(lit(name).alias("sample_set"), "*")
        for name, df in sample_sets.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)
