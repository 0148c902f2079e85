"""Export a DataFrame as TFRecord shards."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import partial

from pyarrow.fs import FileType
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from clickloom import storage
from clickloom.runtime import Batches, map_batches
from clickloom.sources.tfrecord.example import Feature, encode_examples
from clickloom.sources.tfrecord.framing import frame
from clickloom.sources.tfrecord.shards import STAGING

# For each feature kind, the Spark types it accepts and the type it is stored as.
_SOURCE_TYPES = {
    "int": (IntegralType, BooleanType),
    "float": FractionalType,
    "text": StringType,
    "bytes": BinaryType,
}
_STORED_TYPES = {"int": "bigint", "float": "float", "text": "string", "bytes": "binary"}


def write_examples(df: DataFrame, folder: str, shards: int | None = 100) -> None:
    """Overwrite ``folder`` with one Example per row: integers as int64, other numbers as float32, nulls omitted.

    Rows are repartitioned evenly into ``shards`` files. With None, each partition becomes a file without a shuffle.

    The shards are written as a side effect of a regular Spark file write that outputs no rows. Spark therefore
    replaces the folder's existing contents, discards files staged by failed attempts, and adds the ``_SUCCESS`` marker
    only when every task has finished.
    """
    output_df = df.select(*map(_cast_to_stored_type, df.schema))
    if shards is not None:
        output_df = output_df.repartition(shards)
    write_partition = partial(
        _write_shard, storage.qualify_path(df.sparkSession, folder)
    )
    empty_df = map_batches(output_df, write_partition, "value string, shard int")
    # partitionBy avoids an empty part file. Static overwrite mode clears the folder regardless of the session config.
    empty_df.write.partitionBy("shard").save(
        folder, "text", "overwrite", partitionOverwriteMode="static"
    )


def features_of(
    schema: StructType, array_lengths: Mapping[str, int] | None = None
) -> list[Feature]:
    """Build the feature specs for reading :func:`write_examples` output. Array columns require ``array_lengths``."""
    array_lengths = array_lengths or {}
    return [
        Feature(
            field.name,
            _infer_feature_kind(field),
            array_lengths[field.name] if _is_array(field) else None,
            required=False,
        )
        for field in schema
    ]


def _is_array(field: StructField) -> bool:
    return isinstance(field.dataType, ArrayType)


def _infer_feature_kind(field: StructField) -> str:
    value_type = field.dataType.elementType if _is_array(field) else field.dataType
    for kind, spark_types in _SOURCE_TYPES.items():
        if isinstance(value_type, spark_types):
            return kind
    raise TypeError(
        f"{field.name} has the type {field.dataType.simpleString()}, which a record cannot hold"
    )


def _cast_to_stored_type(field: StructField) -> Column:
    stored_type = _STORED_TYPES[_infer_feature_kind(field)]
    return col(field.name).cast(
        f"array<{stored_type}>" if _is_array(field) else stored_type
    )


def _write_shard(folder: str, batches: Batches) -> Batches:
    """Stage this partition's shard and move it into place. Every task attempt has the same rows and final path."""
    fs, base_path = storage.resolve_arrow_path(folder)
    file_name = f"part-{TaskContext.get().partitionId():05d}.tfrecord"
    staging_path = f"{base_path}/{STAGING}/{file_name}.{uuid.uuid4().hex}"
    final_path = f"{base_path}/{file_name}"
    fs.create_dir(f"{base_path}/{STAGING}")
    with fs.open_output_stream(staging_path, compression=None) as stream:
        for batch in batches:
            stream.write(frame(encode_examples(batch).to_numpy(zero_copy_only=False)))
    try:
        fs.move(staging_path, final_path)
    except OSError:
        # Some file systems refuse to overwrite a shard from an earlier attempt. That shard is equivalent, so keep it.
        if fs.get_file_info(final_path).type != FileType.File:
            raise
    return iter(())
