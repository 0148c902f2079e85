"""Checkpointing of merged weights, optimizer state and training progress in the model folder."""

from __future__ import annotations

import logging
import math
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring, substring_index

from clickloom import storage
from clickloom.models.model import Model
from clickloom.models.routing import EmbeddingTables, drop_outdated, newest_rows
from clickloom.models.tensors import VERSION_COLUMN
from clickloom.operators.lookup import get_broadcast_threshold, measure_bytes_by
from clickloom.runtime import cache, run_concurrently, scratch_space
from clickloom.settings import from_jsonable, to_jsonable
from clickloom.sources.bundle import load_bundle, save_bundle
from clickloom.training.progress import Progress

# Each shard reports its mean log loss under this tensor name, so the merge averages it like any other tensor.
LOSS_TENSOR = "training_loss"

log = logging.getLogger(__name__)


class Checkpoints:
    """Manages a model's ``checkpoints/`` folder, which has one numbered subfolder per merge.

    A merge is stored as a delta of the changed rows, and is read together with all earlier deltas back to the last
    full *snapshot*. The next snapshot is deferred until the deltas are as large as the last one, so write volume
    scales with the changed rows rather than the table size. If the last snapshot is too large to broadcast, the next
    is deferred until the last accounts for at most ``1 / merges_per_snapshot`` of the stored bytes.
    """

    def __init__(
        self, spark: SparkSession, model_folder: str, merges_per_snapshot: int
    ) -> None:
        self._spark = spark
        self._root = f"{model_folder}/checkpoints"
        self._merges_per_snapshot = merges_per_snapshot
        self._snapshot_no = 0
        self._written: list[str] = []
        # Size in bytes of each embedding table in the last snapshot and each later delta, keyed by merge number.
        self._sizes: dict[int, Counter[str]] = {}

    def save(
        self, weights_df: DataFrame, model: Model, progress: Progress
    ) -> tuple[Model, Progress]:
        """Write the checkpoint for the next merge and return the updated model and progress.

        Writing a snapshot deletes earlier checkpoints, but only those written by the current run.
        """
        merge_no = progress.merges + 1
        with scratch_space(self._spark):
            if is_snapshot := merge_no == 1 or self._is_snapshot_due(merge_no):
                weights_df, self._snapshot_no = (
                    _build_snapshot(model.weights.vectors, weights_df, merge_no),
                    merge_no,
                )
            settings = model.describe() | {
                "progress": to_jsonable(progress),
                "snapshot_no": self._snapshot_no,
            }
            # Snappy relies on repeated byte sequences, which weights lack. Zstandard also entropy-codes common exponents.
            save_bundle(
                self._folder(merge_no), weights_df, settings, compression="zstd"
            )
        updated_state = self._load(self._folder(merge_no))
        while is_snapshot and self._written:
            storage.remove_own_folder(self._spark, self._written.pop())
        self._written.append(self._folder(merge_no))
        return updated_state

    def latest(self) -> tuple[Model, Progress] | None:
        """Load the latest valid checkpoint, if any, skipping partial writes and those where training diverged."""
        for name in reversed(storage.children(self._spark, self._root)):
            try:
                restored_state = self._load(f"{self._root}/{name}")
            except (FileNotFoundError, FloatingPointError) as error:
                log.warning("passing over %s/%s: %s", self._root, name, error)
            else:
                log.info("resuming from %s/%s", self._root, name)
                return restored_state
        return None

    def _is_snapshot_due(self, merge_no: int) -> bool:
        snapshot_bytes, *delta_sizes = (sizes.total() for sizes in self._sizes.values())
        # Assume the next merge is the same size as the previous one.
        delta_bytes = sum(delta_sizes) + (
            delta_sizes[-1] if delta_sizes else snapshot_bytes
        )
        is_large = snapshot_bytes > get_broadcast_threshold(self._spark)
        threshold_bytes = snapshot_bytes * (
            max(1, self._merges_per_snapshot - 1) if is_large else 1
        )
        return (
            merge_no - self._snapshot_no >= self._merges_per_snapshot
            and delta_bytes >= threshold_bytes
        )

    def _load(self, folder: str) -> tuple[Model, Progress]:
        latest_df, settings = load_bundle(self._spark, folder)
        prev_progress, self._snapshot_no = (
            from_jsonable(settings["progress"]),
            settings["snapshot_no"],
        )
        reader = self._spark.read.schema(latest_df.schema)
        merge_nos = range(self._snapshot_no, prev_progress.merges + 2)
        # Read all merges in a single scan so Spark does not have to plan and compile one per merge.
        version = substring(
            substring_index("_metadata.file_path", "/merge-", -1), 1, 8
        ).cast("int")
        merges_df = reader.parquet(*map(self._folder, merge_nos))
        weights_df = (
            latest_df
            if len(merge_nos) == 1
            else merges_df.withColumn(VERSION_COLUMN, version)
        )
        loss_df = latest_df.where(col("tensor") == LOSS_TENSOR).select(
            col("weights")[0]
        )

        def measure_tensor_sizes(merge_no: int) -> dict[str, int]:
            return measure_bytes_by(reader.parquet(self._folder(merge_no)), "tensor")

        model, merge_sizes, ((loss,),) = run_concurrently(
            self._spark,
            lambda: Model.from_bundle(latest_df, settings),
            lambda: {
                n: self._sizes.get(n) or measure_tensor_sizes(n) for n in merge_nos
            },
            loss_df.collect,
        )
        if not math.isfinite(loss):
            raise FloatingPointError(
                "training diverged; check the samples for huge values, or lower the rate"
            )
        names = {table.name for table in model.architecture.tables()}
        self._sizes = {
            n: Counter({name: sizes[name] for name in names & sizes.keys()})
            for n, sizes in merge_sizes.items()
        }
        embeddings = EmbeddingTables(
            weights_df.where(col("tensor").isin(sorted(names))),
            sum(self._sizes.values(), Counter()),
        )
        return model.with_id_tables(embeddings), prev_progress.after_slice(loss)

    def _folder(self, merge_no: int) -> str:
        return f"{self._root}/merge-{merge_no:08d}"


def _build_snapshot(
    existing: EmbeddingTables, delta_df: DataFrame, merge_no: int
) -> DataFrame:
    """Upsert the delta into the existing rows. Small tables are shuffled, as avoiding the shuffle takes more jobs."""
    delta_df = delta_df if existing.is_small else cache(delta_df)
    union_df = delta_df.withColumn(VERSION_COLUMN, lit(merge_no)).unionByName(
        existing.table, allowMissingColumns=True
    )
    return (newest_rows if existing.is_small else drop_outdated)(
        union_df.fillna(0, [VERSION_COLUMN])
    )
