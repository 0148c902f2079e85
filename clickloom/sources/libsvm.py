"""Parser for LIBSVM text: a label followed by ``index:value`` pairs with strictly increasing, 1-based indexes.

Spark's built-in reader fails on the first malformed line. This parser validates every line against the declared width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    coalesce,
    col,
    count,
    count_if,
    forall,
    lit,
    regexp_extract_all,
    size,
    substring_index,
    trim,
    when,
    zip_with,
)

from clickloom.operators.quarantine import PROBLEM_COLUMN, ValidationResult
from clickloom.runtime import checkpoint
from clickloom.sources.lines import LINE_KEY_COLUMNS, scan_lines
from clickloom.sources.listing import list_files
from clickloom.sources.tsv import NUMBER

# Possessive quantifiers keep the regex engine from recursing, regardless of line length.
_SAMPLE_PATTERN = rf"\A{NUMBER}(?: ++[0-9]++:{NUMBER})*+\z"


def parse_samples(lines_df: DataFrame, width: int) -> ValidationResult:
    """Validate ``(file_path, line_no, line_text)`` rows and parse them into ``label``, ``indexes`` and ``values``."""
    text = trim("line_text")
    label = substring_index(text, " ", 1).try_cast("double").alias("label")
    values = (
        regexp_extract_all(text, lit(":([^ ]++)"))
        .try_cast("array<double>")
        .alias("values")
    )
    validated_df = _validate_lines(lines_df.where(~_is_blank_or_comment()), width)
    parsed_df = validated_df.select(
        *LINE_KEY_COLUMNS, label, "indexes", values, "line_text", PROBLEM_COLUMN
    )
    return ValidationResult.split_stored(
        parsed_df, LINE_KEY_COLUMNS, evidence="line_text"
    )


def count_samples(lines_df: DataFrame, width: int) -> DataFrame:
    """Count valid samples, their ``index:value`` pairs and rejected lines per file, ignoring blanks and comments."""
    line_stats_df = _validate_lines(lines_df, width).select(
        "file_path",
        _is_blank_or_comment().alias("ignored"),
        when(col(PROBLEM_COLUMN).isNull(), size("indexes")).alias("pairs"),
    )
    return line_stats_df.groupBy("file_path").agg(
        count("pairs").alias("sample_count"),
        coalesce(F.sum("pairs"), lit(0)).alias("entry_count"),
        (count_if(~col("ignored")) - count("pairs")).alias("rejected_count"),
    )


def count_samples_in_folder(spark: SparkSession, folder: str, width: int) -> DataFrame:
    """Run :func:`count_samples` on every file under ``folder``, recursively. Empty files get zero counts."""
    files_df = checkpoint(list_files(spark, folder))
    blank_lines_df = files_df.select("file_path", lit(""))
    return count_samples(
        scan_lines(spark, folder, files_df).union(blank_lines_df), width
    )


def _is_blank_or_comment() -> Column:
    return col("line_text").rlike(r"\A *+(?:#|\z)")


def _validate_lines(lines_df: DataFrame, width: int) -> DataFrame:
    text = trim("line_text")
    indexes = col("indexes")
    # An index that overflows bigint becomes null and fails the check like any other out-of-range index.
    is_increasing = zip_with(
        array_prepend(indexes, 0),
        array_append(indexes, width + 1),
        lambda prev, curr: prev < curr,
    )
    error = (
        when(
            ~text.rlike(_SAMPLE_PATTERN),
            "the line is no label followed by index:value pairs",
        )
        .when(forall(is_increasing, lambda x: x), None)
        .otherwise(f"the indexes do not rise within 1..{width}")
    )
    parsed_indexes = regexp_extract_all(text, lit(" ([0-9]++):")).try_cast(
        "array<bigint>"
    )
    return lines_df.withColumn("indexes", parsed_indexes).withColumn(
        PROBLEM_COLUMN, error
    )
