"""Storage format for fitted state and models: a Parquet table for bulk data and a JSON file for metadata."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickloom import storage

_SETTINGS_FILE = "_settings.json"


def save_bundle(
    folder: str, df: DataFrame, settings: dict[str, Any], compression: str | None = None
) -> None:
    """Save a bundle, overwriting ``folder``. The settings file is written last and acts as the commit marker."""
    # Weights and vocabulary values rarely repeat, so Parquet would build its dictionaries only to discard them.
    df.write.mode("overwrite").option("parquet.enable.dictionary", False).parquet(
        folder, compression=compression
    )
    metadata_json = json.dumps(
        {"schema": df.schema.jsonValue(), "settings": settings}, indent=1
    )
    storage.write_bytes(
        df.sparkSession, f"{folder}/{_SETTINGS_FILE}", metadata_json.encode()
    )


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether :func:`save_bundle` finished writing to ``folder``."""
    return storage.exists(spark, f"{folder}/{_SETTINGS_FILE}")


def load_bundle(spark: SparkSession, folder: str) -> tuple[DataFrame, dict[str, Any]]:
    """Load the table and settings of a complete bundle."""
    if not is_complete(spark, folder):
        raise FileNotFoundError(f"nothing has been saved completely in {folder}")
    metadata = json.loads(storage.read_bytes(spark, f"{folder}/{_SETTINGS_FILE}"))
    return (
        spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(folder),
        metadata["settings"],
    )
