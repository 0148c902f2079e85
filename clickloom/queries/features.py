"""Individual feature engineering steps, fitted on and applied to the impressions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.functions import vectors
from clickloom.functions.missing import fill_missing_numeric
from clickloom.functions.onehot import onehot_by_value
from clickloom.operators import batches, buckets, encoding, splits, statistics
from clickloom.operators import vocabulary as vocabularies
from clickloom.operators.dictionary import FeatureDictionary
from clickloom.plans.encoders import ScaledIndexEncoder
from clickloom.queries import rides
from clickloom.queries.rides import read_training_impressions
from clickloom.queries.stored import with_wide_defaults
from clickloom.runtime import spread, repartition_and_checkpoint, new_work_folder
from clickloom.sources.samples import scan_samples, split_by_days
from clickloom.sources.state import FeatureState
from clickloom.sources.tables import read_table
from clickloom.spec import Cross, FeatureSpec


def sample_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the declared training columns and fill missing numeric values, the first step of every preparation job.

    Null and NaN become -999 in every numeric column, because sample files cannot store them. Strings are unchanged.
    """
    query = "SELECT * FROM {impressions} WHERE dt BETWEEN :start_date AND :end_date"
    columns = [
        "trace_id",
        "dt",
        "label",
        "passenger_id",
        *rides.CONTEXT,
        *rides.CANDIDATES,
        *rides.NON_CONSTANT_FIELDS,
    ]
    return scan_samples(
        spark,
        query,
        columns,
        rides.TRAIN_DAYS,
        impressions=read_table(spark, sf_dir, "impressions"),
    )


def label_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows per label in the train and test sets.

    Missing labels are counted under -999, so each set's counts sum to its row count.
    """
    return statistics.label_counts(
        split_by_days(read_table(spark, sf_dir, "impressions"), rides.SAMPLE_SETS),
        ["sample_set"],
    )


def feature_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and range of each continuous feature in the training set.

    These statistics are used to fit scaling, imputation and equal-width buckets.
    """
    return statistics.feature_stats(
        read_training_impressions(spark, sf_dir), rides.CONTINUOUS
    )


def impute_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing continuous values in the train and test sets with the saved training means.

    Means are fitted on training rows only, with missing values treated as 0.
    """
    fields = (*rides.NON_CONSTANT_FIELDS, "wait_time")
    state_dir = new_work_folder(spark, "means")
    impressions = read_table(spark, sf_dir, "impressions")
    means = statistics.fit_means(
        impressions.where(rides.TRAIN_DAYS.condition()), fields
    )
    FeatureState.of_numbers(spark, means=means).save(state_dir)
    df = split_by_days(impressions, rides.SAMPLE_SETS).select(
        "sample_set", "trace_id", *fields
    )
    return statistics.impute_mean(df, FeatureState.load(spark, state_dir).means)


def scale_std(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Divide each impression's continuous features by their training standard deviations.

    Features are not centred, so missing values, treated as 0, stay 0. Inputs are kept as ``<field>_original``.
    """
    impressions = read_table(spark, sf_dir, "impressions")
    stddevs = statistics.fit_stddevs(
        impressions.where(rides.TRAIN_DAYS.condition()), rides.CONTINUOUS
    )
    return statistics.scale(
        fill_missing_numeric(impressions.select("trace_id", "dt", *rides.CONTINUOUS)),
        stddevs,
    )


def equal_width_splits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute equal-width bucket edges for the non-constant continuous features in the training set.

    Features within [0, 1] get 10 buckets and all others 50, plus one for missing values and one for overflow.
    """
    return splits.equal_width_splits(
        read_training_impressions(spark, sf_dir), rides.CONTINUOUS
    )


def quantile_splits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate quantile edges for 20 buckets per continuous feature.

    Suited to skewed features, which would leave most equal-width buckets empty. The rank error is at most 1%.
    """
    return splits.quantile_splits(
        spread(read_training_impressions(spark, sf_dir)), rides.CONTINUOUS
    )


def quantile_splits_exact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact quantile edges for 20 buckets, both with and without missing values.

    Unlike approximate quantiles, these are deterministic across runs.
    """
    train_df = read_training_impressions(spark, sf_dir)
    return splits.exact_quantile_splits(
        train_df, rides.CONTINUOUS, with_missing=(True, False)
    )


def bucketize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bucketize three continuous features using fixed edges.

    Rows with a null or NaN are skipped, and those with a value above the last edge are quarantined.
    """
    edges = {
        "amount": (-999, 0, 10, 20, 50, 100, math.inf),
        "click_rate": (-999, 0, 0.25, 0.5, 0.75, 1),
        "balance": (-999, 0, 500, 2000, math.inf),
    }
    df = read_table(spark, sf_dir, "impressions").select("trace_id", *edges)
    return (
        buckets.bucketize(df, edges)
        .quarantine(new_work_folder(spark, "quarantine"))
        .drop(*edges)
    )


def bucket_occupancy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count train and test rows and clicks per equal-width bucket, to detect sparse buckets or distribution shift."""
    impressions = read_table(spark, sf_dir, "impressions")
    splits_df = splits.equal_width_splits(
        impressions.where(rides.TRAIN_DAYS.condition()), rides.CONTINUOUS
    )
    return buckets.bucket_occupancy(
        split_by_days(impressions, rides.SAMPLE_SETS),
        splits.inner_edges(splits_df),
        ["sample_set"],
    )


def vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct training values of each categorical feature, with their frequencies.

    Strings are compared exactly, and no minimum frequency is applied.
    """
    return vocabularies.vocabulary(
        read_training_impressions(spark, sf_dir), rides.CATEGORICAL
    )


def feature_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit, save and reload a dictionary that maps field values to contiguous global ids.

    Each sparse field's last id is reserved for out-of-vocabulary values, and each continuous field has a single id.
    The ids are row indexes into an index/value model's embedding table.
    """
    state_dir = new_work_folder(spark, "dictionary")
    dictionary = FeatureDictionary.fit(
        read_training_impressions(spark, sf_dir), rides.CATEGORICAL, rides.CONTINUOUS
    )
    FeatureState(dictionary).save(state_dir)
    return FeatureState.load(spark, state_dir).dictionary.entries.drop("entry_no")


def encode_index_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each impression as an index/value sample, with the passenger id as an additional sparse field.

    Passenger cardinality grows with the data, so this encoding handles dictionaries too large to broadcast.
    """
    spec = FeatureSpec(continuous=rides.CONTINUOUS, categorical=rides.CATEGORICAL)
    state = ScaledIndexEncoder(spec).fit_and_save(
        read_training_impressions(spark, sf_dir), new_work_folder(spark, "state")
    )
    encoded_df = state.encode(
        fill_missing_numeric(read_table(spark, sf_dir, "impressions"))
    )
    return encoded_df.select("trace_id", "feature_index", "feature_value", "label")


def feature_size_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the cardinality of each sparse field, to size tables and choose which fields to hash."""
    return vocabularies.estimate_id_counts(
        read_training_impressions(spark, sf_dir), rides.CATEGORICAL
    )


def unknown_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily out-of-vocabulary rates per field after the training period, to show when to refit the dictionary.

    ``new_value_count`` counts distinct unseen values, which distinguishes many new values from a few frequent ones.
    """
    impressions = read_table(spark, sf_dir, "impressions")
    vocabulary_df = vocabularies.vocabulary(
        impressions.where(rides.TRAIN_DAYS.condition()), rides.CATEGORICAL
    )
    post_train_df = impressions.where(col("dt") > rides.TRAIN_DAYS.end)
    return vocabularies.unknown_rates(
        post_train_df, vocabulary_df, rides.CATEGORICAL, ["dt"]
    )


def vocab_table_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up each impression's point of interest (POI) in the stored vocabulary.

    Duplicate names resolve to their lowest id, and an out-of-vocabulary POI gets -1.
    """
    df = read_table(spark, sf_dir, "impressions").select("trace_id", "poi")
    poi_vocabulary = vocabularies.deduplicate_vocabulary(
        read_table(spark, sf_dir, "poi_vocabulary"), "poi"
    )
    return vocabularies.index_values(df, poi_vocabulary).select(
        "trace_id", "poi", "poi_id"
    )


def hash_feature(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deterministically hash the passenger id and POI into a fixed number of buckets.

    Hashing needs no vocabulary, so it also handles values unseen during training.
    """
    df = fill_missing_numeric(
        read_table(spark, sf_dir, "impressions").select(
            "trace_id", "passenger_id", "poi"
        )
    )
    return encoding.hash_features(df, {"passenger_id": 1_000_000, "poi": 600_000})


def cross_hash(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute three hashed pairwise feature crosses.

    A cross lets a linear model learn a separate weight for a combination of values.
    """
    crosses = [
        Cross(("day_of_week", "poi"), 5000),
        Cross(("age_level", "gender"), 100),
        Cross(("passenger_id", "cate_id"), 1_000_000),
    ]
    columns = [name for cross in crosses for name in cross.columns]
    df = fill_missing_numeric(
        read_table(spark, sf_dir, "impressions").select("trace_id", *columns)
    )
    return encoding.hash_crosses(df, crosses)


def wide_slots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each impression's slot indexes into the stored wide model's weights."""
    slot_columns = ("age_index", "day_slot", "cross_slot")
    slots = [
        feature.category.slot().alias(name)
        for name, feature in zip(slot_columns, rides.WIDE_DEEP.wide)
    ]
    return with_wide_defaults(spread(read_table(spark, sf_dir, "impressions"))).select(
        "trace_id", *slots
    )


def history_pad(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the four history strings into arrays of their latest 20 ids, left-padded with 0, plus unpadded lengths.

    A history containing an invalid id becomes null, and its row is also written to the quarantine.
    """
    df = repartition_and_checkpoint(
        read_table(spark, sf_dir, "impressions").select("trace_id", *rides.HISTORIES)
    )
    padded = encoding.pad_histories(
        df, rides.HISTORIES, rides.HISTORY_LENGTH, keep_unreadable=True
    )
    return padded.quarantine(new_work_folder(spark, "quarantine"))


def onehot_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-hot encode gender and weekday by value, and age by index.

    An out-of-range age becomes null instead of wrapping around, and its row is also written to the quarantine.
    """
    df = read_table(spark, sf_dir, "impressions").select(
        "trace_id", "gender", "day_of_week", "age_level"
    )
    return (
        encoding.onehot_index(df, "age_level", "age_onehot", width=6, first_index=1)
        .quarantine(new_work_folder(spark, "quarantine"))
        .select(
            "trace_id",
            onehot_by_value(col("gender"), (-1, 1)).alias("gender_onehot"),
            onehot_by_value(
                col("day_of_week"), ("1", "2", "3", "4", "5", "6", "7")
            ).alias("day_onehot"),
            "age_onehot",
        )
    )


def pack_dense_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assemble scalar and array features into a dense ML vector, then expand it back into columns."""
    scalar_columns = ["order_cnt", "age_level", "gender"]
    output_columns = [*scalar_columns, "side_0", "side_1", "side_2", "side_3"]
    samples = read_table(spark, sf_dir, "encoded_samples")
    assembled_df = vectors.with_dense_vector(
        samples, [*scalar_columns, "continuous_value"], "dense_features"
    )
    return vectors.expand_vector(
        assembled_df.select("sample_id", "dense_features"),
        "dense_features",
        output_columns,
    )


def epoch_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign training samples to 100 shards and reshuffle them into batches of 1,024 for each of three epochs.

    The assignment depends only on the seed and the sample ids, so an external trainer can reproduce a run exactly.
    """
    train_df = read_table(spark, sf_dir, "encoded_samples").where(
        col("sample_set") == "train"
    )
    return batches.assign_epoch_batches(
        train_df, "sample_id", epochs=3, shards=100, batch_size=1024, seed=1234
    )
