"""Evaluation metrics computed per run and epoch from logged validation scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import metrics
from clickloom.sources.tables import read_table

PER_EPOCH = ("run_name", "epoch_no")


def threshold_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute true and false positive rates at a decision threshold of 0.5."""
    return metrics.threshold_rates(_read_scores(spark, sf_dir), PER_EPOCH)


def roc_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the ROC curve over 1,000 thresholds, for choosing an operating point."""
    return metrics.roc_curve(_read_scores(spark, sf_dir), PER_EPOCH)


def auc_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute ROC AUC using the rectangle rule over 1,000 thresholds.

    Ties count as 0, so a run with constant predictions has an AUC of 0 and is easy to spot.
    """
    return metrics.auc_grid(_read_scores(spark, sf_dir), PER_EPOCH)


def auc_roc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute ROC AUC using the trapezoidal rule over 200 thresholds.

    Ties count as 0.5. This is the AUC that the trainer reports and monitors.
    """
    return metrics.auc_roc(_read_scores(spark, sf_dir), PER_EPOCH)


def auc_exact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """ROC area without thresholds, to tell close models apart."""
    return metrics.auc_exact(_read_scores(spark, sf_dir), PER_EPOCH)


def auc_weighted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute sample-weighted ROC AUC over 200 thresholds."""
    return metrics.auc_weighted(_read_scores(spark, sf_dir), PER_EPOCH)


def mean_losses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute log loss and mean squared error."""
    return metrics.mean_losses(_read_scores(spark, sf_dir), PER_EPOCH)


def ranking_log_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute log loss with a penalty for how far positives score below the highest-scoring negative.

    Between two equally well calibrated runs, this favours the one that ranks clicks above non-clicks.
    """
    return metrics.ranking_log_loss(_read_scores(spark, sf_dir), PER_EPOCH)


def binary_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the binary classification metrics that a trainer reports after each epoch.

    Includes log loss, accuracy, baseline accuracy, precision, recall, ROC AUC, PR AUC, and the mean label and prediction.
    """
    return metrics.binary_report(_read_scores(spark, sf_dir), PER_EPOCH).drop(
        "row_count", "positives", "negatives", "mse"
    )


def best_epoch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each run's early stopping epoch and best checkpoint, with a patience of two epochs.

    Epochs are compared by ROC AUC over 1,000 thresholds; those missing either class are skipped.
    """
    return metrics.best_epoch(auc_grid(spark, sf_dir), ["run_name"], "auc", patience=2)


def _read_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "score_log")
