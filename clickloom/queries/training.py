"""Jobs that train each model and score its test set."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from clickloom.models.architecture import Architecture
from clickloom.models.model import Model
from clickloom.plans.prepare import prepare_wide_deep
from clickloom.plans.train import (
    Recipe,
    train_from_lines,
    train_from_prepared,
    train_from_raw,
    train_from_records,
)
from clickloom.queries import rides
from clickloom.queries.stored import load_stored_model, with_wide_defaults
from clickloom.runtime import run_concurrently, spread, new_work_folder
from clickloom.sources.tables import read_table
from clickloom.training.linear import count_patterns, fit_wide
from clickloom.training.losses import LOSSES
from clickloom.training.optimizers import Adam
from clickloom.training.options import TrainingOptions
from clickloom.training.refresh import refresh_id_table
from clickloom.training.trainer import FitResult, fit


def train_wide(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the linear model on the TSV sample files and score the test files."""
    return _train_on_lines(spark, sf_dir, "wide")


def train_deep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the feed-forward model on the TSV sample files and score the test files."""
    return _train_on_lines(spark, sf_dir, "deep")


def train_wide_deep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the combined Wide & Deep model on the TSV sample files and score the test files.

    The wide component uses FTRL and the deep component uses Adam. Test loss is reported after each epoch, and training
    stops early when it plateaus.
    """
    return _train_on_lines(spark, sf_dir, "wide_deep")


def train_from_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prepare TSV files, train the Wide & Deep model on them and score the test date range.

    POI embeddings are keyed by the published vocabulary's ids, so a serving system can use that vocabulary file.
    """
    impressions = read_table(spark, sf_dir, "impressions")
    work_dir = new_work_folder(spark, "wide-deep")
    for mode, date_range in rides.SAMPLE_SETS.items():
        prepare_wide_deep(
            impressions,
            rides.WIDE_DEEP_SPEC,
            mode,
            date_range,
            f"{work_dir}/samples",
            vocabularies=["poi"],
        )
    scores = train_from_prepared(
        spark,
        f"{work_dir}/samples",
        rides.WIDE_DEEP,
        f"{work_dir}/predictor",
        rides.WIDE_DEEP_OPTIONS,
        ["trace_id"],
    )
    return scores.withColumn("label", col("label").cast("bigint"))


def train_deepfm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train DeepFM on the index/value shards and score the test shards with the best checkpoint.

    A checkpoint is saved only when test ROC AUC improves.
    """
    shards = spread(read_table(spark, sf_dir, "record_files"))
    work_dir = new_work_folder(spark, "deepfm")
    return train_from_records(
        shards,
        rides.DEEPFM_RECORD,
        rides.DEEPFM,
        work_dir,
        rides.DEEPFM_OPTIONS,
        keep=["trace_id"],
        prefix="deepfm/",
    )


def train_wide_din(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train Wide DIN on the behaviour-history shards and score the test shards.

    Each epoch's model is evaluated and exported to its own directory. Scoring uses the one with the lowest test loss.
    """
    return _train_on_history_records(
        spark, sf_dir, rides.WIDE_DIN, rides.WIDE_DIN_OPTIONS
    )


def train_without_attention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the no-attention Wide DIN baseline on the behaviour-history shards and score the test shards.

    Each epoch's model is evaluated and exported. Early stopping is disabled because a model with only three inputs is
    unlikely to overfit.
    """
    options = replace(rides.WIDE_DIN_OPTIONS, watch=None)
    return _train_on_history_records(
        spark, sf_dir, rides.WIDE_DIN.without_attention(), options
    )


def train_din(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the softmax-attention Deep Interest Network (DIN) on the encoded samples and score the test set.

    The test set is held out until the last epoch finishes.
    """
    return _score_test_set(
        spark, sf_dir, _fit_on_samples(spark, sf_dir, rides.DIN, rides.DIN_OPTIONS)
    )


def train_fm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a factorization machine on the encoded samples and score the test set with the best checkpoint.

    This ablation removes DeepFM's deep component to measure its contribution. The learning rate decays more slowly,
    since DeepFM's schedule would take dozens of epochs to converge.
    """
    options = replace(rides.DEEPFM_OPTIONS, optimizer=Adam(rate=0.01, decay=0.01))
    trained = _fit_on_samples(spark, sf_dir, replace(rides.DEEPFM, form="fm"), options)
    return _score_test_set(spark, sf_dir, trained)


def train_deepfm_network(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train deep-only DeepFM on the encoded samples and score the test set with the best checkpoint.

    This ablation removes DeepFM's factorization machine to measure its contribution.
    """
    trained = _fit_on_samples(
        spark, sf_dir, replace(rides.DEEPFM, form="deep"), rides.DEEPFM_OPTIONS
    )
    return _score_test_set(spark, sf_dir, trained)


def train_deepfm_losses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train DeepFM with each loss function and return the test scores for comparison."""

    def train_and_score(loss: str) -> DataFrame:
        trained = _fit_on_samples(
            spark, sf_dir, rides.DEEPFM, replace(rides.DEEPFM_OPTIONS, loss=loss)
        )
        return _score_test_set(spark, sf_dir, trained).select(
            lit(loss).alias("loss_name"), "*"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(train_and_score, loss) for loss in LOSSES)),
    )


def train_early_stopping(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train DeepFM until test ROC AUC fails to improve for two consecutive epochs, and return the learning curve."""
    return _fit_on_samples(
        spark, sf_dir, rides.DEEPFM, rides.DEEPFM_OPTIONS
    ).learning_curve(spark)


def warm_start_wide_din(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fine-tune the stored Wide DIN model on new samples and return its test scores before and after.

    The result is saved as a new model, leaving the stored model unchanged.
    """
    model_dir = new_work_folder(spark, "stored-wide-din")
    # spread=0.0 zero-initializes embeddings for unseen ids, matching how the stored model scores them.
    load_stored_model(spark, sf_dir, replace(rides.WIDE_DIN, spread=0.0)).save(
        model_dir
    )
    base_model = Model.load(spark, model_dir)
    fine_tuned_model = _fit_on_samples(
        spark, sf_dir, base_model, rides.WIDE_DIN_OPTIONS.unwatched()
    ).model

    input_columns = [feature.name for feature in rides.WIDE_DIN_SERVING_RECORD]
    scores = base_model.transform(
        _read_samples(spark, sf_dir, "test"),
        ["sample_id", "label", *input_columns],
        "probability_before",
    )
    return fine_tuned_model.transform(
        scores, ["sample_id", "label", "probability_before"], "probability_after"
    )


def fit_wide_regularized(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the L2-regularized wide model with and without an L1 sparsity penalty and return the converged weights.

    The objective is convex with a unique optimum, so the result does not depend on sample order.
    """
    wide_features = rides.WIDE_DEEP.wide
    pattern_counts = count_patterns(
        with_wide_defaults(spread(rides.read_training_impressions(spark, sf_dir))),
        wide_features,
    )

    def fit_weights(l1: float) -> DataFrame:
        return fit_wide(pattern_counts, wide_features, l2=0.001, l1=l1).select(
            lit(l1 > 0).alias("with_l1"), "*"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, partial(fit_weights, 0.0), partial(fit_weights, 0.001)),
    )


def refresh_fm_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored FM embedding table after five deterministic full-batch updates on the new samples.

    Only existing ids are updated, so the result is a drop-in replacement for the stored table.
    """
    model = load_stored_model(spark, sf_dir, replace(rides.DEEPFM, form="fm"))
    embeddings = refresh_id_table(
        model,
        _read_samples(spark, sf_dir, "train"),
        steps=5,
        optimizer=Adam(0.01, decay=0.1),
        l2=0.01,
    )
    return embeddings.select(
        col("row_id").alias("feature_id"),
        col("weights")[0].alias("fm_weight"),
        F.slice("weights", 2, rides.DEEPFM.width).alias("fm_vector"),
    )


def wide_deep_end_to_end(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save a Wide & Deep model from raw impressions, then score the test date range.

    The standard deviation, vocabulary and weights are saved in one directory, and scoring uses only those artifacts.
    """
    return _train_on_impressions(spark, sf_dir, rides.RECIPES["wide-deep"])


def deepfm_end_to_end(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save a DeepFM model from raw impressions, then score the test date range.

    The fitted feature dictionary determines the model size.
    """
    return _train_on_impressions(spark, sf_dir, rides.RECIPES["deepfm"])


def deepfm_bucketed_end_to_end(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save DeepFM with bucketed continuous features from raw impressions, then score the test date range."""
    return _train_on_impressions(spark, sf_dir, rides.RECIPES["deepfm-bucketed"])


def wide_din_end_to_end(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save Wide DIN from raw impressions with string-encoded histories, then score the test date range.

    Rows with a history token that is not a valid id are quarantined and excluded from training and scoring.
    """
    return _train_on_impressions(spark, sf_dir, rides.RECIPES["wide-din"])


def din_end_to_end(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save a softmax-attention DIN model from raw impressions, then score the test date range."""
    return _train_on_impressions(spark, sf_dir, rides.RECIPES["din"])


def _read_samples(spark: SparkSession, sf_dir: str, sample_set: str) -> DataFrame:
    return spread(
        read_table(spark, sf_dir, "encoded_samples").where(
            col("sample_set") == sample_set
        )
    )


def _fit_on_samples(
    spark: SparkSession,
    sf_dir: str,
    start: Architecture | Model,
    chosen: TrainingOptions,
) -> FitResult:
    validation_df = _read_samples(spark, sf_dir, "test") if chosen.watch else None
    return fit(
        start,
        _read_samples(spark, sf_dir, "train"),
        validation_df,
        new_work_folder(spark, "model"),
        chosen,
        ["sample_id"],
    )


def _score_test_set(spark: SparkSession, sf_dir: str, trained: FitResult) -> DataFrame:
    return trained.model.transform(
        _read_samples(spark, sf_dir, "test"), ["sample_id", "label"]
    )


def _train_on_lines(spark: SparkSession, sf_dir: str, model_type: str) -> DataFrame:
    lines = spread(read_table(spark, sf_dir, "tsv_lines"))
    work_dir = new_work_folder(spark, "wide-deep")
    architecture = rides.WIDE_DEEP_ON_TEXT.form(model_type)
    return train_from_lines(
        lines,
        rides.TSV_LAYOUT,
        architecture,
        work_dir,
        rides.WIDE_DEEP_OPTIONS,
        ["trace_id"],
    )


def _train_on_history_records(
    spark: SparkSession,
    sf_dir: str,
    architecture: Architecture,
    chosen: TrainingOptions,
) -> DataFrame:
    shards = spread(read_table(spark, sf_dir, "record_files"))
    work_dir = new_work_folder(spark, "wide-din")
    return train_from_records(
        shards, rides.WIDE_DIN_RECORD, architecture, work_dir, chosen, prefix="din/"
    )


def _train_on_impressions(
    spark: SparkSession, sf_dir: str, recipe: Recipe
) -> DataFrame:
    impressions = read_table(spark, sf_dir, "impressions")
    work_dir = new_work_folder(spark, "predictor")
    return train_from_raw(
        impressions, recipe, rides.TRAIN_DAYS, rides.TEST_DAYS, work_dir
    )
