"""Jobs that read, validate and write sample files, fitted state and saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.functions.missing import fill_missing_numeric
from clickloom.models.model import Model
from clickloom.operators.dictionary import FeatureDictionary
from clickloom.operators.splits import exact_quantile_splits, inner_edges
from clickloom.operators.statistics import fit_statistics
from clickloom.operators.vocabulary import assign_value_ids
from clickloom.queries import rides
from clickloom.queries.stored import load_stored_model
from clickloom.runtime import run_concurrently, spread, new_work_folder
from clickloom.sources import libsvm, tfrecord, tsv
from clickloom.sources.state import FeatureState
from clickloom.sources.tables import read_table


def tsv_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse TSV files, with or without headers, into typed training rows. Malformed lines are quarantined.

    Headers are resolved per file. Empty numeric fields default to 0 and empty strings to '0'.
    """
    parsed = tsv.parse_samples(
        spread(read_table(spark, sf_dir, "tsv_lines")), rides.TSV_LAYOUT
    )
    return parsed.quarantine(new_work_folder(spark, "quarantine"))


def tsv_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all impressions to TSV files with headers and read them back.

    Tabs, quotes and line breaks are preserved. Missing numbers are read back as -999 and missing strings as '0'.
    """
    columns = ["trace_id", "label", "passenger_id", "poi", "amount", "hist_goods"]
    df = fill_missing_numeric(read_table(spark, sf_dir, "impressions").select(columns))
    output_dir = new_work_folder(spark, "tsv")
    tsv.write_tsv(df, output_dir)
    return tsv.read_tsv(spark, output_dir, df.schema)


def libsvm_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the samples, entries and rejected lines in each LIBSVM file.

    Valid lines have strictly increasing indexes within the declared dimension. Blank and comment lines are ignored.
    """
    return libsvm.count_samples(
        spread(read_table(spark, sf_dir, "libsvm_lines")), rides.LIBSVM_WIDTH
    )


def libsvm_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the label, indexes and values of each LIBSVM sample. Malformed lines are quarantined."""
    parsed = libsvm.parse_samples(
        spread(read_table(spark, sf_dir, "libsvm_lines")), rides.LIBSVM_WIDTH
    )
    return parsed.quarantine(new_work_folder(spark, "quarantine"))


def tfrecord_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the records in each shard and check its integrity, to size epochs and detect corruption.

    Counting stops at a shard's first frame that is truncated or fails its checksum.
    """
    return tfrecord.count_records(spread(read_table(spark, sf_dir, "record_files")))


def tfrecord_read_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the serialized records from all shards, for a serving system that does its own parsing.

    A corrupt shard ends with a row that has a ``problem`` instead of a payload.
    """
    return tfrecord.read_records(spread(read_table(spark, sf_dir, "record_files")))


def tfrecord_read_deepfm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the valid index/value records. Malformed records and corrupt files are quarantined.

    ``record_no`` includes malformed records, so it always matches the record's position in its file.
    """
    parsed = tfrecord.read_examples(
        spread(rides.read_shards_by_prefix(spark, sf_dir, "deepfm/")),
        rides.DEEPFM_RECORD,
    )
    valid_df = parsed.quarantine(new_work_folder(spark, "quarantine"))
    return valid_df.withColumn(
        "feature_index", col("feature_index").try_cast("array<bigint>")
    )


def tfrecord_read_din(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the valid behaviour-history records. Malformed records and corrupt files are quarantined."""
    parsed = tfrecord.read_examples(
        spread(rides.read_shards_by_prefix(spark, sf_dir, "din/")),
        rides.WIDE_DIN_RECORD,
    )
    return parsed.quarantine(new_work_folder(spark, "quarantine"))


def tfrecord_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all impressions to 100 TFRecord shards and read them back.

    Floating-point values are stored as 32-bit floats, and null features are omitted.
    """
    columns = [
        "trace_id",
        "label",
        "passenger_id",
        "gender",
        "goods_id",
        "poi",
        "amount",
        "balance",
        "hist_goods",
    ]
    df = read_table(spark, sf_dir, "impressions").select(columns)
    output_dir = new_work_folder(spark, "records")
    tfrecord.write_examples(df, output_dir)
    return tfrecord.read_export(spark, output_dir, tfrecord.features_of(df.schema))


def vocabulary_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the training set's POI vocabulary to a single TSV file and read it back.

    Ids follow the UTF-8 byte order of the names, so the same set of POIs always gets the same ids.
    """
    output_dir = new_work_folder(spark, "poi-vocabulary")
    tsv.write_vocabulary(
        assign_value_ids(rides.read_training_impressions(spark, sf_dir), "poi"),
        "poi",
        output_dir,
    )
    return tsv.read_vocabulary(spark, "poi", output_dir)


def state_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit, save and reload the means, standard deviations, quantile edges, vocabularies and field order.

    Test and serving runs start from this state and never read the training rows.
    """
    train_df = rides.read_training_impressions(spark, sf_dir)
    state_dir = new_work_folder(spark, "state")
    (means, stddevs), edges, dictionary = run_concurrently(
        spark,
        lambda: fit_statistics(
            train_df, rides.NON_CONSTANT_FIELDS, "mean_value", "std_value"
        ),
        lambda: inner_edges(exact_quantile_splits(train_df, rides.NON_CONSTANT_FIELDS)),
        lambda: FeatureDictionary.fit(
            train_df, ("day_of_week", "poi"), rides.NON_CONSTANT_FIELDS
        ),
    )
    FeatureState(dictionary, means, stddevs, edges).save(state_dir)
    return FeatureState.load(spark, state_dir).artifacts()


def model_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the stored wide Deep Interest Network (DIN), reload it and return its weights.

    Exports are versioned with one directory per epoch, so a later export does not overwrite earlier ones.
    """
    export_dir = load_stored_model(spark, sf_dir, rides.WIDE_DIN).export(
        new_work_folder(spark, "wide-din"), epoch_no=1
    )
    return Model.load(spark, export_dir).weights.by_layer()
