"""Spark session utilities: shared storage, checkpointing, parallelism and shipping this package to executors."""

from __future__ import annotations

import atexit
import io
import shutil
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom import storage

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

Batches = Iterator[pa.RecordBatch]

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_setup_lock = threading.RLock()
_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")
_scratch_tables: ContextVar[list[DataFrame]] = ContextVar("scratch_tables")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    A cluster must name one. Without the setting, only a session on a single machine gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if folder is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            folder = _create_temp_folder()
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a :func:`new_work_folder` path that is cleaned up by the enclosing :func:`scratch_space`, if any."""
    folder = new_work_folder(spark, prefix)
    _scratch_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Clean up the block's scratch folders and cached DataFrames on exit. They must not be read afterwards."""
    folders: list[str] = []
    cached_dfs: list[DataFrame] = []
    folder_token = _scratch_folders.set(folders)
    table_token = _scratch_tables.set(cached_dfs)
    try:
        yield
    finally:
        _scratch_folders.reset(folder_token)
        _scratch_tables.reset(table_token)
        for df in reversed(cached_dfs):
            df.unpersist()
        for folder in folders:
            storage.remove_own_folder(spark, folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a narrow DataFrame to the shared folder, so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize samples as Parquet, which is far smaller than a :func:`checkpoint` and supports column pruning.

    The files are deleted when the enclosing :func:`scratch_space` exits, or at application exit if there is none.
    """
    folder = new_scratch_folder(df.sparkSession, prefix)
    df.write.parquet(folder)
    if _scratch_folders.get(None) is None:
        storage.remove_own_folder_at_exit(df.sparkSession, folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def cache(df: DataFrame) -> DataFrame:
    """Persist a DataFrame until the enclosing :func:`scratch_space` exits."""
    _scratch_tables.get().append(df)
    return df.persist()


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the shuffle partition count for stages that are compute-heavy relative to their input size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def spread(df: DataFrame, input_files: Sequence[str] | None = None) -> DataFrame:
    """Repartition a scan that would leave most cores idle, before heavy per-row work. Larger scans are unchanged.

    Streaming DataFrames cannot list their files, so ``input_files`` is required for them.
    """
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    split_count = 0
    for file in df.inputFiles() if input_files is None else input_files:
        split_count += storage.estimate_split_count(spark, file)
        if 2 * split_count > parallelism:
            return df
    return df.repartition(parallelism) if split_count else df


def repartition_and_checkpoint(df: DataFrame) -> DataFrame:
    """Apply :func:`spread` to a DataFrame that is read several times. Select the required columns first.

    A repartitioned result is also checkpointed, to stop Spark from pushing expensive filters below the repartition.
    """
    repartitioned_df = spread(df)
    return df if repartitioned_df is df else checkpoint(repartitioned_df)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently and return their results. This keeps the cluster busy during small stages."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that reading it starts no Python tasks."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` after shipping this package, so that executors do not need it installed."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, once per application."""
    with _setup_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for name, module in _iter_modules(
                resources.files(__package__), __package__
            ):
                archive.writestr(name, module.read_bytes())
        path = storage.qualify_path(spark, new_work_folder(spark, __package__) + ".zip")
        storage.write_bytes(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)


def _create_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="clickloom-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def _iter_modules(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry
