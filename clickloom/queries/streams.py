"""Streaming jobs that each run until all available data in the source table is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.plans.encoders import ScaledIndexEncoder
from clickloom.queries import rides
from clickloom.queries.evaluation import PER_EPOCH
from clickloom.queries.stored import WideDeepFeatures, load_stored_model
from clickloom.runtime import spread, new_work_folder
from clickloom.sources.tables import read_table, stream_table
from clickloom.streaming import jobs
from clickloom.streaming.sinks import read_sink_table


def stream_encode_samples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode streaming impressions as index/value samples, using encoder state fitted on the training date range.

    The encoder is never refitted, so serving uses exactly the same ids and scaling as training.
    """
    work_dir = new_work_folder(spark, "encoded-stream")
    ScaledIndexEncoder(rides.DEEPFM_SPEC).fit_and_save(
        rides.read_training_impressions(spark, sf_dir), f"{work_dir}/state"
    )
    stream_df = _read_repartitioned_stream(spark, sf_dir, "impressions").select(
        "dt", *rides.DEEPFM_SPEC.columns
    )
    columns = ["trace_id", "dt", "feature_index", "feature_value", "label"]
    jobs.encode_samples(
        stream_df, f"{work_dir}/state", columns, work_dir
    ).awaitTermination()
    return read_sink_table(spark, work_dir)


def stream_score_impressions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score streaming impressions with the stored Wide & Deep model."""
    work_dir = new_work_folder(spark, "scored-stream")
    encoder = WideDeepFeatures.load(spark, sf_dir)
    model = load_stored_model(spark, sf_dir, rides.WIDE_DEEP)

    def score(impressions: DataFrame) -> DataFrame:
        return model.transform(encoder.encode(impressions), ["trace_id", "dt"])

    columns = ["trace_id", "dt", "age_level", "day_of_week", "poi", "amount"]
    jobs.score_samples(
        _read_repartitioned_stream(spark, sf_dir, "impressions").select(columns),
        score,
        work_dir,
    ).awaitTermination()
    return read_sink_table(spark, work_dir)


def stream_predict_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each incoming TFRecord shard exactly once with the saved Wide DIN model.

    Corrupt files and invalid records are quarantined and do not stop the stream.
    """
    work_dir = new_work_folder(spark, "predicted-stream")
    load_stored_model(spark, sf_dir, rides.WIDE_DIN).save(f"{work_dir}/model")
    shards = _read_repartitioned_stream(spark, sf_dir, "record_files").where(
        col("file_path").startswith("din/")
    )
    jobs.predict_records(
        shards, rides.WIDE_DIN_SERVING_RECORD, f"{work_dir}/model", work_dir
    ).awaitTermination()
    return read_sink_table(spark, work_dir)


def stream_label_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain daily label counts over streaming impressions. Late data is never dropped."""
    work_dir = new_work_folder(spark, "label-counts")
    jobs.count_labels(
        stream_table(spark, sf_dir, "impressions"), ["dt"], work_dir
    ).awaitTermination()
    return read_sink_table(spark, work_dir)


def stream_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain log loss and ROC AUC per run and epoch over streaming validation scores.

    The state holds one histogram per run and epoch rather than the raw scores. Late data is never dropped.
    """
    work_dir = new_work_folder(spark, "evaluation")
    jobs.evaluate(
        stream_table(spark, sf_dir, "score_log"), PER_EPOCH, work_dir
    ).awaitTermination()
    report = read_sink_table(spark, work_dir).withColumnRenamed("auc_roc", "auc")
    return report.select(*PER_EPOCH, "positives", "negatives", "log_loss", "auc")


def _read_repartitioned_stream(
    spark: SparkSession, sf_dir: str, name: str
) -> DataFrame:
    return spread(
        stream_table(spark, sf_dir, name), read_table(spark, sf_dir, name).inputFiles()
    )
