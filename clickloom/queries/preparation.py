"""Sample preparation jobs, each run on the training date range and then on the test date range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.plans import prepare
from clickloom.queries import rides
from clickloom.runtime import new_work_folder
from clickloom.sources.samples import union_sample_sets
from clickloom.sources.tables import read_table


def prepare_wide_deep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write scaled train and test samples as TSV for the Wide & Deep trainer and read them back.

    The training run saves the standard deviations and exports the POI vocabulary. The test run reuses the saved state.
    """
    impressions = _read_impressions(spark, sf_dir).withColumn(
        "age_level", col("age_level").cast("bigint")
    )
    output_dir = new_work_folder(spark, "wide-deep-samples")
    return union_sample_sets(
        {
            mode: prepare.prepare_wide_deep(
                impressions,
                rides.WIDE_DEEP_SPEC,
                mode,
                date_range,
                output_dir,
                vocabularies=["poi"],
            )
            for mode, date_range in rides.SAMPLE_SETS.items()
        }
    )


def prepare_deepfm_scaled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write index/value samples with scaled continuous fields as TFRecord shards for DeepFM and read them back.

    The dictionary and standard deviations are fitted on the training set, so an unseen value gets its field's
    out-of-vocabulary id.
    """
    return _prepare_deepfm(spark, sf_dir, bucketed=False)


def prepare_deepfm_bucketed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all-sparse index/value samples as TFRecord shards for DeepFM and read them back.

    Continuous fields are discretized into equal-width buckets, and constant ones are dropped.
    """
    return _prepare_deepfm(spark, sf_dir, bucketed=True)


def prepare_din(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prepare wide DIN samples with quantile buckets, a hashed passenger id and four padded histories.

    The train and test sets are written as TFRecord shards. Rows with an invalid history id are quarantined.
    """
    impressions = _read_impressions(spark, sf_dir)
    output_dir = new_work_folder(spark, "wide-din-samples")
    return prepare.prepare_din(
        impressions, rides.WIDE_DIN_SPEC, rides.TRAIN_DAYS, rides.TEST_DAYS, output_dir
    )


def prepare_din_softmax(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prepare softmax DIN samples with indexed and scaled side features, the candidate item and click history.

    The dictionary and standard deviations are saved. Rows with an invalid history id are quarantined.
    """
    impressions = _read_impressions(spark, sf_dir)
    output_dir = new_work_folder(spark, "din-samples")
    return prepare.prepare_din_softmax(
        impressions, rides.DIN_SPEC, rides.TRAIN_DAYS, rides.TEST_DAYS, output_dir
    )


def _read_impressions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "impressions")


def _prepare_deepfm(spark: SparkSession, sf_dir: str, bucketed: bool) -> DataFrame:
    impressions = _read_impressions(spark, sf_dir)
    output_dir = new_work_folder(spark, "deepfm-samples")
    return union_sample_sets(
        {
            mode: prepare.prepare_deepfm(
                impressions, rides.DEEPFM_SPEC, mode, date_range, output_dir, bucketed
            )
            for mode, date_range in rides.SAMPLE_SETS.items()
        }
    )
