"""Read text files into a DataFrame of lines for the TSV and LIBSVM parsers."""

from __future__ import annotations

import io
import re
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substr,
    url_decode,
)

from clickloom import storage
from clickloom.operators.lookup import LookupTable, lookup_join
from clickloom.operators.ordering import exclusive_running_sum
from clickloom.runtime import Batches, checkpoint, map_batches, store
from clickloom.sources.listing import is_data_file, list_files

LINE_KEY_COLUMNS = ("file_path", "line_no")

_SCHEME_AND_HOST_PATTERN = r"\A[^:/]+:(//[^/]*)?"
# Matches the file and folder names that Spark's built-in readers skip.
_HIDDEN_PATH_PATTERN = (
    r"(\A|/)(\.|_[^/=]*\z|_(?!metadata|common_metadata)[^/=]*/)|\._COPYING_(/|\z)"
)
_LINE_ARROW_SCHEMA = pa.schema(
    {"file_path": pa.string(), "line_no": pa.int64(), "line_text": pa.string()}
)
_BATCH_BYTES = 1 << 20


def scan_lines(
    spark: SparkSession, folder: str, files_df: DataFrame | None = None
) -> DataFrame:
    """Return ``file_path`` (relative to ``folder``) and ``line_text`` for all files that ``list_files`` finds.

    Pass an existing listing as ``files_df`` to avoid listing the folder again.
    """
    visible_lines_df = (
        _scan_text_files(spark, folder)
        .select(_relative_path(spark, folder), "line_text")
        .where(is_data_file())
    )
    return visible_lines_df.union(
        _read_hidden_file_lines(spark, folder, files_df).drop("line_no")
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines like :func:`scan_lines`, adding a 1-based ``line_no`` within each file.

    Large files stay split across tasks, and each split is offset by the line counts of the preceding splits.
    Splits can change as executors are added or removed, so the lines are materialized before counting and numbering.
    """
    lines_df = store(
        _scan_text_files(spark, folder).withColumn(
            "position", monotonically_increasing_id()
        ),
        "lines",
    )
    offset = (
        exclusive_running_sum("line_count", ["uri"], ["split_start"])
        + 1
        - col("first_position")
    )
    split_offsets_df = (
        lines_df.groupBy("uri", "split_start")
        .agg(count("*").alias("line_count"), F.min("position").alias("first_position"))
        .select(
            "uri", "split_start", _relative_path(spark, folder), offset.alias("offset")
        )
    )
    joined_df = lookup_join(
        lines_df, LookupTable(checkpoint(split_offsets_df), ["uri", "split_start"])
    ).where(is_data_file())
    hidden_lines_df = store(_read_hidden_file_lines(spark, folder), "hidden-lines")
    return joined_df.selectExpr(
        "file_path", "position + offset AS line_no", "line_text"
    ).union(hidden_lines_df)


def _scan_text_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS split_start",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
    )


def _read_hidden_file_lines(
    spark: SparkSession, folder: str, files_df: DataFrame | None = None
) -> DataFrame:
    """Read numbered lines from the files that :func:`_scan_text_files` skips. Each file is streamed by one task."""
    hidden_files_df = (
        list_files(spark, folder) if files_df is None else files_df
    ).where(col("file_path").rlike(_HIDDEN_PATH_PATTERN))
    read_files = partial(_stream_lines, storage.qualify_path(spark, folder))
    return map_batches(
        hidden_files_df, read_files, "file_path string, line_no long, line_text string"
    )


def _stream_lines(root: str, batches: Batches) -> Batches:
    fs, base_path = storage.resolve_arrow_path(root)
    for path in (path for batch in batches for path in batch["file_path"].to_pylist()):
        with io.TextIOWrapper(
            fs.open_input_stream(f"{base_path}/{path}"), "utf-8-sig", "replace", "\n"
        ) as file:
            start_line = 1
            while raw_lines := file.readlines(_BATCH_BYTES):
                lines = [
                    line.removesuffix("\n").removesuffix("\r") for line in raw_lines
                ]
                yield pa.record_batch(
                    [
                        [path] * len(lines),
                        range(start_line, start_line + len(lines)),
                        lines,
                    ],
                    schema=_LINE_ARROW_SCHEMA,
                )
                start_line += len(lines)


def _relative_path(spark: SparkSession, folder: str) -> Column:
    root = (
        re.sub(
            _SCHEME_AND_HOST_PATTERN, "", storage.qualify_path(spark, folder)
        ).rstrip("/")
        + "/"
    )
    # A plus sign is literal in a URI path, so escape it or url_decode would turn it into a space.
    path = url_decode(
        replace(
            regexp_replace("uri", _SCHEME_AND_HOST_PATTERN, ""), lit("+"), lit("%2B")
        )
    )
    return substr(path, lit(len(root) + 1)).alias("file_path")
