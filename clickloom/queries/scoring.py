"""Batch scoring and evaluation jobs for the stored models."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.models.architecture import Architecture
from clickloom.models.model import Model
from clickloom.models.scoring import predict, predict_deepfm_forms
from clickloom.operators.metrics import binary_report
from clickloom.plans.predict import predict_examples, predict_shards
from clickloom.queries.rides import (
    DEEPFM,
    DIN,
    WIDE_DEEP,
    WIDE_DIN,
    WIDE_DIN_SERVING_RECORD,
    read_shards_by_prefix,
)
from clickloom.queries.stored import (
    WideDeepFeatures,
    load_stored_model,
    load_stored_vectors,
    load_architecture_weights,
    with_wide_defaults,
)
from clickloom.runtime import run_concurrently, spread, new_work_folder
from clickloom.sources.samples import filter_labelled
from clickloom.sources.tables import read_table
from clickloom.sources.tfrecord import PLACE, read_records


def score_wide(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each impression with the stored linear model.

    The model's features are age level, day of week, and the cross of day of week and POI.
    """
    model = WIDE_DEEP.form("wide")
    vectors = load_stored_vectors(
        spark, sf_dir, [table.name for table in model.tables()]
    )
    impressions = with_wide_defaults(spread(read_table(spark, sf_dir, "impressions")))
    return model.score_wide(impressions, vectors).select("trace_id", "probability")


def score_deep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each impression with the stored feed-forward model.

    The inputs are the amount, scaled by the stored standard deviation, and the POI embedding.
    """
    return _score_impressions(
        read_table(spark, sf_dir, "impressions"), sf_dir, "deep", ["trace_id"]
    )


def score_wide_deep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each impression with the stored Wide & Deep model.

    The logit is the sum of the linear and feed-forward logits.
    """
    return _score_impressions(
        read_table(spark, sf_dir, "impressions"), sf_dir, "wide_deep", ["trace_id"]
    )


def evaluate_wide_deep_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily performance and calibration metrics for the stored Wide & Deep model.

    Retrain when ``auc`` drops or ``prediction_mean`` drifts from ``label_mean``.
    """
    impressions = filter_labelled(read_table(spark, sf_dir, "impressions"))
    scores = _score_impressions(impressions, sf_dir, "wide_deep", ["dt", "label"])
    report = binary_report(scores, ["dt"]).withColumnRenamed("auc_roc", "auc")
    return report.select(
        "dt", "row_count", "label_mean", "prediction_mean", "log_loss", "auc"
    )


def score_deepfm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each sample with the full, FM-only and deep-only variants of the stored DeepFM model."""
    variants = {
        "probability": "both",
        "fm_probability": "fm",
        "deep_probability": "deep",
    }
    weights = load_architecture_weights(
        spark, sf_dir, *(replace(DEEPFM, form=variant) for variant in variants.values())
    )
    samples = spread(read_table(spark, sf_dir, "encoded_samples"))
    return predict_deepfm_forms(samples, ["sample_id"], weights, DEEPFM, variants)


def score_din(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each sample with the stored softmax-attention Deep Interest Network (DIN)."""
    return _score_samples(spark, sf_dir, DIN)


def score_wide_din(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each sample with the stored Wide DIN model."""
    return _score_samples(spark, sf_dir, WIDE_DIN)


def score_without_attention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each sample with the no-attention variant of the stored Wide DIN model.

    This variant uses no history features, so it serves as a baseline and as the fallback when they are unavailable.
    """
    return _score_samples(spark, sf_dir, WIDE_DIN.without_attention())


def compare_stored_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute log loss and ROC AUC for five stored models in a single pass over the test set."""
    models = {
        "deepfm": DEEPFM,
        "fm": replace(DEEPFM, form="fm"),
        "din": DIN,
        "wide_din": WIDE_DIN,
        "without_attention": WIDE_DIN.without_attention(),
    }
    test_df = filter_labelled(
        spread(read_table(spark, sf_dir, "encoded_samples"))
    ).where(col("sample_set") == "test")
    scores = predict(
        test_df,
        ["label"],
        load_architecture_weights(spark, sf_dir, *models.values()),
        models,
    )
    report = binary_report(
        scores.unpivot("label", list(models), "model_name", "probability"),
        ["model_name"],
    )
    return report.select(
        "model_name",
        "row_count",
        "prediction_mean",
        "log_loss",
        col("auc_roc").alias("auc"),
    )


def batch_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each stored behaviour-history record with the saved Wide DIN model.

    Labels are not required. Corrupt files and records with missing input features are quarantined.
    """
    work_dir = new_work_folder(spark, "prediction")
    load_stored_model(spark, sf_dir, WIDE_DIN).save(f"{work_dir}/model")
    shards = spread(read_shards_by_prefix(spark, sf_dir, "din/"))
    model = Model.load(spark, f"{work_dir}/model")
    return predict_shards(
        shards, WIDE_DIN_SERVING_RECORD, model, f"{work_dir}/quarantine"
    )


def score_serialized(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score a table of serialized requests with the stored Wide DIN model.

    The raw behaviour-history records simulate a request log. Requests with missing input features are quarantined.
    """
    requests = read_records(spread(read_shards_by_prefix(spark, sf_dir, "din/")))
    model = load_stored_model(spark, sf_dir, WIDE_DIN)
    return predict_examples(
        requests,
        PLACE,
        WIDE_DIN_SERVING_RECORD,
        model,
        new_work_folder(spark, "quarantine"),
    )


def _score_impressions(
    impressions: DataFrame, sf_dir: str, model_type: str, keep: list[str]
) -> DataFrame:
    spark = impressions.sparkSession
    encoder, model = run_concurrently(
        spark,
        lambda: WideDeepFeatures.load(spark, sf_dir),
        lambda: load_stored_model(spark, sf_dir, WIDE_DEEP.form(model_type)),
    )
    return model.transform(encoder.encode(spread(impressions)), keep)


def _score_samples(
    spark: SparkSession, sf_dir: str, architecture: Architecture
) -> DataFrame:
    samples = spread(read_table(spark, sf_dir, "encoded_samples"))
    return load_stored_model(spark, sf_dir, architecture).transform(
        samples, ["sample_id"]
    )
