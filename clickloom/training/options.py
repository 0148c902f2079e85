"""Training options and defaults for each model type."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

from clickloom.settings import storable
from clickloom.training.losses import LOSSES
from clickloom.training.optimizers import Adam, Ftrl, GradientDescent, Optimizer


@storable
@dataclass(frozen=True)
class Watch:
    """Settings for stopping training when a validation metric stops improving.

    Attributes:
        metric: a column of the binary classification report, 'auc_exact', 'auc_weighted', or a custom metric passed
            to the trainer.
        patience: number of consecutive epochs without improvement before stopping; None disables early stopping.
        min_gain: improvement needed to reset the patience. A smaller one can still make an epoch the best.
        keep_best: whether to return the model from the best epoch instead of the last.
    """

    metric: str = "log_loss"
    maximize: bool = False
    patience: int | None = 2
    min_gain: float = 0.0
    keep_best: bool = True

    def __post_init__(self) -> None:
        if self.patience is not None and self.patience < 1:
            raise ValueError(f"patience must be at least 1, not {self.patience}")

    def beats(
        self, value: float | None, history: Sequence[float | None], margin: float = 0.0
    ) -> bool:
        """Return whether ``value`` is the first or improves on all of ``history`` by over ``margin``. None ranks worst."""
        if value is None:
            return not history
        sign = 1 if self.maximize else -1
        return all(
            previous is None or sign * (value - previous) > margin
            for previous in history
        )

    def has_stalled(self, values: Sequence[float | None]) -> bool:
        if self.patience is None or len(values) < self.patience:
            return False
        recent_indices = range(len(values) - self.patience, len(values))
        return not any(
            self.beats(values[i], values[:i], self.min_gain) for i in recent_indices
        )


@storable
@dataclass(frozen=True)
class TrainingOptions:
    """Hyperparameters and execution settings for a training run.

    Attributes:
        optimizer: optimizer for networks and embeddings.
        wide_optimizer: optimizer for the weights of the linear component.
        loss: 'logloss', 'mse' or 'ranking_logloss'.
        epochs: maximum number of passes over the samples.
        batch_size: number of samples per step within a shard. Only a shard's last batch may be smaller.
        dropout: dropout rate, or one rate per layer, with the last reused for any remaining layers.
        term_dropout: dropout for a factorization machine's linear and pairwise terms; defaults to the first layer's.
        table_l2: L2 penalty on the embedding rows used by a batch.
        linear_l2: overrides ``table_l2`` for a factorization machine's linear weights.
        kernel_l2: L2 penalty on the network kernels.
        norm_momentum: momentum of the moving normalization statistics. At 1 they are frozen and used as is.
        watch: early stopping and best-model selection. If None, all epochs run and the last model is returned.
        export_every_epoch: whether to also export epochs that cannot be selected as the final model.
        seed: random seed for weight initialization, shuffling and dropout.
        shard_rows: approximate maximum number of samples per training task. Determines the number of shards.
        rounds: maximum number of merges per epoch. With at most this many shards, they train sequentially.
        merge_momentum: maximum block momentum, which compensates for the progress lost by averaging shards.
        merges_per_snapshot: minimum interval, in merges, between full embedding snapshots. Other merges write deltas.
            Above the broadcast threshold, checkpoints may grow to this multiple of the table size before a snapshot.
        largest_input: maximum absolute input value. Samples that exceed it or contain NaN are rejected.
    """

    optimizer: Optimizer = Adam()
    wide_optimizer: Optimizer = Ftrl()
    loss: str = "logloss"
    epochs: int = 3
    batch_size: int = 1024
    dropout: float | tuple[float, ...] = 0.0
    term_dropout: float | tuple[float, float] | None = None
    table_l2: float = 0.0
    linear_l2: float | None = None
    kernel_l2: float = 0.0
    norm_momentum: float = 0.99
    watch: Watch | None = None
    export_every_epoch: bool = False
    seed: int = 1234
    shard_rows: int = 65_536
    rounds: int = 16
    merge_momentum: float = 0.9
    merges_per_snapshot: int = 4
    largest_input: float = 1e9

    def __post_init__(self) -> None:
        if self.loss not in LOSSES:
            raise ValueError(
                f"unknown loss {self.loss!r}; choose one of {list(LOSSES)}"
            )
        for fraction in np.hstack(
            [self.dropout, self.term_dropout or 0.0, self.merge_momentum]
        ):
            if not 0 <= fraction < 1:
                raise ValueError(
                    f"dropout and momentum must lie in [0, 1), not {fraction}"
                )
        sizes = (
            self.batch_size,
            self.shard_rows,
            self.rounds,
            self.merges_per_snapshot,
        )
        if self.epochs < 0 or min(sizes) < 1:
            raise ValueError(
                "epochs must not be negative, and sizes and counts must be positive"
            )

    @property
    def keeps_best(self) -> bool:
        return self.watch is not None and self.watch.keep_best

    def unwatched(self) -> TrainingOptions:
        """Return a copy with early stopping and per-epoch export disabled, for runs without validation data."""
        return replace(self, watch=None, export_every_epoch=False)


_LOSS_EARLY_STOPPING = Watch("log_loss", patience=1)

WIDE_DEEP = TrainingOptions(watch=_LOSS_EARLY_STOPPING)
DEEPFM = TrainingOptions(
    Adam(rate=0.01, decay=0.1),
    epochs=100,
    dropout=0.1,
    table_l2=0.01,
    watch=Watch("auc_exact", maximize=True),
)
DIN = TrainingOptions(
    GradientDescent(rate=1.0, decay=0.01), dropout=0.2, table_l2=0.01, kernel_l2=0.01
)
WIDE_DIN = TrainingOptions(
    Adam(rate=0.0003), dropout=0.25, watch=_LOSS_EARLY_STOPPING, export_every_epoch=True
)
