"""Readers for Parquet tables under a common folder, each stored as a file or folder named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom import storage


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def stream_table(
    spark: SparkSession, folder: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a table with :func:`stream_parquet`, whether it is a folder or a single file."""
    # The streaming file source only accepts a single file if its path is a glob pattern.
    pattern = (
        table_name
        if storage.is_folder(spark, f"{folder}/{table_name}.parquet")
        else f"{{{table_name}}}"
    )
    return stream_parquet(spark, f"{folder}/{pattern}.parquet", files_per_batch)


def stream_parquet(
    spark: SparkSession, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream at most ``files_per_batch`` Parquet files per micro-batch, inferring the schema from existing files."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
