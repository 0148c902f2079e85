"""Shard layout, progress tracking and stopping criteria for a training run."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from statistics import fmean

from clickloom.settings import storable
from clickloom.training.options import TrainingOptions, Watch


@storable
@dataclass(frozen=True)
class Layout:
    """Number of slices per epoch, shards per slice and steps per average shard. Independent of cluster size."""

    sample_count: int
    slices: int
    shards: int
    steps: int

    @classmethod
    def choose(cls, sample_count: int, options: TrainingOptions) -> Layout:
        shards_per_epoch = max(1, math.ceil(sample_count / options.shard_rows))
        num_slices = min(options.rounds, shards_per_epoch)
        num_shards = math.ceil(shards_per_epoch / num_slices)
        return cls(
            sample_count,
            num_slices,
            num_shards,
            math.ceil(sample_count / (num_slices * num_shards * options.batch_size)),
        )


@storable
@dataclass(frozen=True)
class Epoch:
    """Running training loss and end-of-epoch validation metrics for one epoch."""

    epoch_no: int
    train_loss: float
    metrics: dict[str, float | None]
    improved: bool


@storable
@dataclass(frozen=True)
class Progress:
    """Tracks completed epochs, per-slice losses in the current epoch, and the total number of merges.

    The ``fingerprint`` of the training samples is independent of row order.
    """

    layout: Layout
    fingerprint: str = ""
    history: tuple[Epoch, ...] = ()
    slice_losses: tuple[float, ...] = ()
    merges: int = 0

    @property
    def epoch_no(self) -> int:
        """The current epoch number, starting at 1."""
        return len(self.history) + 1

    @property
    def best_epoch_no(self) -> int:
        """The number of the last epoch that improved, or 0 if there is none."""
        return max(
            (epoch.epoch_no for epoch in self.history if epoch.improved), default=0
        )

    def after_slice(self, loss: float) -> Progress:
        return replace(
            self, slice_losses=(*self.slice_losses, loss), merges=self.merges + 1
        )

    def after_epoch(
        self, metrics: Mapping[str, float | None], early_stopping: Watch | None
    ) -> Progress:
        """Return a copy with the epoch recorded. Without early stopping, every epoch counts as an improvement."""
        if early_stopping and early_stopping.metric not in metrics:
            raise ValueError(
                f"cannot watch {early_stopping.metric!r}; the metrics are {sorted(metrics)}"
            )
        improved = early_stopping is None or early_stopping.beats(
            metrics[early_stopping.metric], self._watched(early_stopping)
        )
        epoch = Epoch(self.epoch_no, fmean(self.slice_losses), dict(metrics), improved)
        return replace(self, history=(*self.history, epoch), slice_losses=())

    def is_finished(self, options: TrainingOptions) -> bool:
        should_stop_early = options.watch is not None and options.watch.has_stalled(
            self._watched(options.watch)
        )
        return (
            should_stop_early
            or len(self.history) >= options.epochs
            or not self.layout.sample_count
        )

    def _watched(self, early_stopping: Watch) -> list[float | None]:
        return [epoch.metrics[early_stopping.metric] for epoch in self.history]
