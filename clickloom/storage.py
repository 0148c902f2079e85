"""File system utilities: Hadoop for job metadata on the driver, Arrow for file access inside tasks."""

from __future__ import annotations

from urllib.parse import quote

from pyarrow import NativeFile
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_MIN_SPLIT_BYTES = 4 << 20


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its scheme and authority, so that it resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def estimate_split_count(spark: SparkSession, uri: str) -> int:
    """Estimate the number of input splits for a file URI, as returned by ``DataFrame.inputFiles``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, spark._jvm.java.net.URI(uri))
    split_count = 1 + fs.getFileStatus(hadoop_path).getLen() // _MIN_SPLIT_BYTES
    if split_count == 1 or not uri.endswith(".parquet"):
        return split_count
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    return min(
        split_count,
        reader.readFooter(spark._jsc.hadoopConfiguration(), hadoop_path)
        .getBlocks()
        .size(),
    )


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a new file atomically by writing to a temporary path and renaming it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not publish {path}")


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder that the caller created during this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


def remove_own_folder_at_exit(spark: SparkSession, folder: str) -> None:
    """Like :func:`remove_own_folder`, but deferred to application exit, as lazy DataFrames may still read the folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.deleteOnExit(hadoop_path)


def resolve_arrow_path(qualified_path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a path from :func:`qualify_path` to an Arrow file system and the path within it."""
    scheme, _, rest = qualified_path.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return arrow_fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def open_in_task(qualified_path: str) -> NativeFile:
    """Open a path from :func:`qualify_path` for random-access reads."""
    fs, path = resolve_arrow_path(qualified_path)
    return fs.open_input_file(path)


def _resolve_hadoop_path(spark: SparkSession, path):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
