"""The training loop: epochs, validation, early stopping, model export and resuming from checkpoints.

Training steps use parameter mixing (see ``mixing``). Each merge is checkpointed to the model folder with its
optimizer state. This truncates the lineage, so losing an executor recomputes at most one slice, and lets an
interrupted run resume.
"""

from __future__ import annotations

import logging
import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from clickloom.models.architecture import Architecture
from clickloom.models.model import Model, get_epoch_path
from clickloom.models.routing import assign_blocks
from clickloom.models.scoring import input_columns, predict_inputs
from clickloom.models.weights import Weights
from clickloom.operators.metrics import auc_exact, auc_weighted, binary_report
from clickloom.operators.quarantine import ValidationResult
from clickloom.runtime import (
    checkpoint,
    run_concurrently,
    scratch_space,
    create_small_dataframe,
)
from clickloom.settings import to_jsonable
from clickloom.sources.samples import filter_labelled
from clickloom.training.checkpoints import Checkpoints
from clickloom.training.mixing import split_into_slices, stage_samples, train_slice
from clickloom.training.options import TrainingOptions
from clickloom.training.progress import Layout, Progress

_CURVE_SCHEMA = "epoch_no int, train_loss double, test_loss double, test_auc double, is_best boolean"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FitResult:
    """The trained model, loaded from its export in ``folder``, and its training progress."""

    model: Model
    folder: str
    progress: Progress

    def learning_curve(self, spark: SparkSession) -> DataFrame:
        """Return one row per epoch with its losses, ROC AUC and a best-epoch flag."""
        best = self.progress.best_epoch_no
        rows = [
            (
                e.epoch_no,
                e.train_loss,
                e.metrics.get("log_loss"),
                e.metrics.get("auc_exact"),
                e.epoch_no == best,
            )
            for e in self.progress.history
        ]
        return create_small_dataframe(spark, rows, _CURVE_SCHEMA)


def fit(
    initial_model: Architecture | Model,
    train_df: DataFrame,
    val_df: DataFrame | None,
    model_dir: str,
    options: TrainingOptions,
    key_cols: Sequence[str] = (),
    extra_metrics: Mapping[str, Column] | None = None,
    weight_col: str | None = None,
) -> FitResult:
    """Train an architecture from scratch or warm-start a model, resuming any interrupted run in ``model_dir``.

    Args:
        train_df: training samples. Rows whose label is not 0 or 1 are ignored.
        val_df: validation samples, evaluated after every epoch and never used for training.
        model_dir: output directory for ``checkpoints/``, an ``epoch-<no>/`` per exported model, and ``out-of-range/``
            for any samples with out-of-range values. A ValueError is raised if all samples are out of range.
        key_cols: columns that uniquely identify a sample. They avoid the shuffle needed to number duplicate samples.
        extra_metrics: named aggregates over ``label``, ``probability`` and the weight column, to report or monitor.
        weight_col: sample weight column in the validation data. If set, the metrics include ``auc_weighted``.
    """
    if options.watch and val_df is None:
        raise ValueError("watching a metric needs validation samples")
    spark = train_df.sparkSession
    inputs = input_columns(_get_architecture(initial_model).inputs())
    checkpoints = Checkpoints(spark, model_dir, options.merges_per_snapshot)
    eval_cols = ["label", weight_col] if weight_col else ["label"]

    with scratch_space(spark):
        samples_df, eval_df = run_concurrently(
            spark,
            lambda: _check_input_ranges(
                stage_samples(filter_labelled(train_df), inputs, key_cols, options),
                model_dir,
            ),
            lambda: (
                None
                if val_df is None
                else assign_blocks(filter_labelled(val_df).select(*eval_cols, *inputs))
            ),
        )
        model, progress = _initialize_or_resume(
            initial_model, samples_df, checkpoints, options
        )
        slices = split_into_slices(samples_df, progress.layout)

        while not progress.is_finished(options):
            shuffled_slices = random.Random(
                f"{options.seed}/{progress.epoch_no}"
            ).sample(slices, len(slices))
            for data_slice in shuffled_slices[len(progress.slice_losses) :]:
                previous_model = model
                with scratch_space(spark):
                    model, progress = checkpoints.save(
                        train_slice(model, data_slice, progress, options),
                        model,
                        progress,
                    )
                _release_broadcast(previous_model, unless=initial_model)
            progress = progress.after_epoch(
                _evaluate(model, eval_df, eval_cols, extra_metrics), options.watch
            )
            epoch = progress.history[-1]
            log.info(
                "epoch %d: training loss %.5f, validation %s",
                epoch.epoch_no,
                epoch.train_loss,
                epoch.metrics,
            )
            if options.export_every_epoch or (
                epoch.improved if options.keeps_best else progress.is_finished(options)
            ):
                model.export(model_dir, epoch.epoch_no)

    if not progress.history:
        model.export(model_dir, 0)
    _release_broadcast(model, unless=initial_model)
    export_dir = get_epoch_path(
        model_dir,
        progress.best_epoch_no if options.keeps_best else len(progress.history),
    )
    return FitResult(Model.load(spark, export_dir), export_dir, progress)


def _get_architecture(initial_model: Architecture | Model) -> Architecture:
    return (
        initial_model.architecture
        if isinstance(initial_model, Model)
        else initial_model
    )


def _check_input_ranges(staged: ValidationResult, model_dir: str) -> DataFrame:
    if not staged.rejects.isEmpty():
        staged.quarantine(f"{model_dir}/out-of-range")
        staged.require_survivors("training samples")
    return staged.rows


def _initialize_or_resume(
    initial_model: Architecture | Model,
    samples_df: DataFrame,
    checkpoints: Checkpoints,
    options: TrainingOptions,
) -> tuple[Model, Progress]:
    spark = samples_df.sparkSession
    architecture = _get_architecture(initial_model)
    checksum_expr = "string(coalesce(sum(CAST(xxhash64(*) AS decimal(28, 0))), 0))"
    sample_count, clicks, fingerprint = samples_df.selectExpr(
        "count(*)", "count_if(label = 1)", checksum_expr
    ).first()
    if resumed := checkpoints.latest():
        model, progress = resumed
        if (
            to_jsonable(model.architecture) != to_jsonable(architecture)
            or progress.fingerprint != fingerprint
        ):
            raise ValueError(
                "the model folder holds a run with another model or other samples; use a new folder"
            )
        return resumed
    progress = Progress(Layout.choose(sample_count, options), fingerprint)
    log.info("training on %s", progress.layout)
    if isinstance(initial_model, Model):
        return initial_model, progress
    base_logit = math.log((clicks + 1) / (sample_count - clicks + 1))
    return (
        Model(
            architecture, Weights.fresh(spark, architecture, options.seed, base_logit)
        ),
        progress,
    )


def _evaluate(
    model: Model,
    eval_df: DataFrame | None,
    eval_cols: Sequence[str],
    extra_metrics: Mapping[str, Column] | None,
) -> dict[str, float | None]:
    """Compute the binary report plus the exact ROC AUC, since the thresholded AUC is too low when clicks are rare."""
    if eval_df is None:
        return {}
    scores_df = checkpoint(
        predict_inputs(
            eval_df, eval_cols, model.weights, {"probability": model.architecture}
        )
    )
    reports = [
        binary_report(scores_df, extra=extra_metrics),
        auc_exact(scores_df).selectExpr("auc AS auc_exact"),
    ]
    reports += [
        auc_weighted(scores_df, weight=weight).selectExpr("auc AS auc_weighted")
        for weight in eval_cols[1:]
    ]
    rows = run_concurrently(
        scores_df.sparkSession, *(report.first for report in reports)
    )
    return {name: value for row in rows for name, value in row.asDict().items()}


def _release_broadcast(model: Model, unless: Architecture | Model) -> None:
    """Release a model's broadcast unless the caller supplied the model, as their query plans may still use it."""
    if model is not unless:
        model.weights.vectors.release()
