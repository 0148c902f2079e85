from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml.feature import Bucketizer, StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from clickloom.functions.hashing import encode_cross_key
from clickloom.functions.missing import fill_missing_numeric
from clickloom.functions.vectors import with_dense_vector
from clickloom.operators import buckets, statistics
from clickloom.operators.batches import assign_epoch_batches
from clickloom.operators.dictionary import FeatureDictionary
from clickloom.operators.vocabulary import estimate_id_counts, vocabulary
from clickloom.queries import features, rides
from clickloom.spec import Days, FeatureSpec
from tests.helpers import assert_same_rows, hash_slot


def test_narrow_types_are_widened_for_missing_value_sentinel(table):
    df = table(
        "a tinyint, b decimal(2, 1), c float, d string",
        (None, None, math.nan, None),
        (1, Decimal(2), 3, ""),
    )
    assert_same_rows(
        fill_missing_numeric(df), [(-999, -999.0, -999.0, None), (1, 2.0, 3.0, "")]
    )


def test_means_treat_missing_values_as_zero_by_default(table):
    df = table("x double", (-999.0,), (2.0,), (4.0,))
    assert statistics.fit_means(df, ["x"], observed_only=True) == {"x": 3.0}
    assert_same_rows(
        statistics.impute_mean(df, statistics.fit_means(df, ["x"])),
        [(2.0,), (2.0,), (4.0,)],
    )


def test_constant_column_has_zero_stddev_across_partitions(spark):
    df = spark.range(1000, numPartitions=7).select((col("id") * 0 + 0.1).alias("x"))
    assert statistics.fit_stddevs(df, ["x"]) == {"x": 0.0}


def test_scaling_matches_mllib_standard_scaler(table):
    df = table(
        "x double, flat double", *[(x, 7.0) for x in (-999.0, 2.5, 4.0, -1200.0, 0.0)]
    )
    vector_df = with_dense_vector(df, ["x", "flat"], "features")
    assert isinstance(vector_df.first().features, DenseVector)
    expected_df = (
        StandardScaler(inputCol="features", outputCol="scaled")
        .fit(vector_df)
        .transform(vector_df)
    )
    actual_df = statistics.scale(df, statistics.fit_stddevs(df, ["x", "flat"]))
    assert_same_rows(
        actual_df.select(array("x", "flat")),
        expected_df.select(vector_to_array(col("scaled"))).collect(),
    )


@pytest.mark.parametrize("count", [0, 1, 2, 7, 8, 51])
def test_binary_search_counts_edges_at_or_below_value(count, spark):
    df = spark.range(-2, 2 * count + 2).withColumn("half", col("id") / 2)
    bucketed_df = buckets.replace_with_bucket_index(df, {"half": range(count)})
    assert all(
        bucket == sum(edge <= value / 2 for edge in range(count))
        for value, bucket in bucketed_df.collect()
    )


def test_bucket_index_handles_duplicate_edges_and_special_values(table):
    values = [None, math.nan, -math.inf, -0.0, 0.5, 1.0, math.inf]
    bucketed_df = buckets.replace_with_bucket_index(
        table("no int, x double", *enumerate(values)), {"x": [0.0, 1.0, 1.0]}
    )
    assert_same_rows(bucketed_df, enumerate([0, 0, 0, 1, 1, 3, 3]))
    with pytest.raises(ValueError, match="ascending"):
        buckets.replace_with_bucket_index(bucketed_df, {"x": [2.0, 1.0]})


def test_bucketize_matches_mllib_bucketizer_and_rejects_overflow(table):
    edges = [-999.0, 0.0, 5.0, 10.0]
    df = table(
        "x double", *[(x,) for x in (-999.0, -3.0, 0.0, 5.0, 7.0, 10.0, math.nan, None)]
    )
    expected_df = Bucketizer(
        splits=edges, inputCol="x", outputCol="bucket", handleInvalid="skip"
    ).transform(df)
    result = buckets.bucketize(df.union(table("x double", (10.5,))), {"x": edges})
    assert_same_rows(result.rows, expected_df.collect())
    assert_same_rows(result.rejects, [(10.5, "x lies above its last edge")])


def test_quantile_splits_are_empty_for_empty_input(spark, empty_tables):
    assert features.quantile_splits(spark, empty_tables).isEmpty()


def test_dictionary_ids_are_contiguous_with_unknown_id_last_per_field(table):
    schema = "city string, os string, amount double"
    dictionary = FeatureDictionary.fit(
        table(schema, ("b", "x", 1.0), ("a", None, 2.0)), ["city", "os"], ["amount"]
    )
    encoded_df = dictionary.with_feature_index(
        table(schema, ("z", "x", 1.5), ("b", None, 0.0))
    )
    assert dictionary.id_count == 6
    assert_same_rows(
        encoded_df.select("city", "feature_index"), [("z", [2, 3, 5]), ("b", [1, 4, 5])]
    )


def test_integer_matches_only_its_canonical_decimal_string(table):
    dictionary = FeatureDictionary.fit(
        table("shop string", ("07",), ("08",), ("7",), ("x",)), ["shop"]
    )
    encoded_df = dictionary.with_value_ids(table("shop int", (7,), (8,), (None,)))
    assert_same_rows(encoded_df, [(7, 2), (8, -1), (None, -1)])


def test_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(
    spark, tables, empty_tables
):
    train_df = rides.read_training_impressions(spark, tables)
    exact = (
        vocabulary(train_df, rides.CATEGORICAL)
        .groupBy("field")
        .agg(F.sum("row_count"), F.count("*") + 1)
        .collect()
    )
    estimates = sorted(features.feature_size_estimate(spark, tables).collect())
    for (field, row_count, id_count), estimate in zip(
        sorted(exact), estimates, strict=True
    ):
        assert (estimate.field, estimate.row_count) == (field, row_count)
        assert abs(estimate.id_count - id_count) <= max(2, 0.05 * id_count)
    doubled_counts_df = estimate_id_counts(
        train_df.union(train_df).repartition(3), rides.CATEGORICAL
    )
    assert_same_rows(
        doubled_counts_df,
        [(field, 2 * row_count, id_count) for field, row_count, id_count in estimates],
    )
    assert_same_rows(
        features.feature_size_estimate(spark, empty_tables),
        [(name, 0, 1) for name in rides.CATEGORICAL],
    )


def test_hashed_features_depend_only_on_string_value(spark, awkward_tables):
    for row in features.hash_feature(spark, awkward_tables).collect():
        assert row.hash_passenger_id == hash_slot(str(row.passenger_id), 1_000_000)
        assert row.hash_poi == hash_slot(str(row.poi), 600_000)


def test_feature_crosses_hash_non_null_values(spark, awkward_tables):
    crosses = {
        ("day_of_week", "poi"): 5000,
        ("age_level", "gender"): 100,
        ("passenger_id", "cate_id"): 1_000_000,
    }
    for row in features.cross_hash(spark, awkward_tables).collect():
        for columns, num_slots in crosses.items():
            cross_key = "_".join(
                str(row[name]) for name in columns if row[name] is not None
            )
            assert row["hash_" + "_".join(columns)] == hash_slot(cross_key, num_slots)


def test_cross_key_encoding_is_unambiguous(table):
    df = table("a string, b string", ("3", "Pier"), ("3P", "ier"), ("é", ""))
    keys_df = df.select(encode_cross_key([col("a"), col("b")]))
    assert_same_rows(keys_df, [("1:34:Pier",), ("2:3P3:ier",), ("2:é0:",)])


def test_epoch_batches_are_complete_uncorrelated_permutations(spark, tables):
    batches = features.epoch_batches(spark, tables).toPandas().sort_values("sample_id")
    orders = batches.pivot(index="sample_id", columns="epoch_no", values="order_no")
    assert (
        len(orders)
        == spark.read.parquet(f"{tables}/encoded_samples.parquet")
        .where("sample_set = 'train'")
        .count()
    )
    assert all(
        sorted(orders[epoch_no]) == list(range(len(orders))) for epoch_no in (1, 2, 3)
    )
    assert (batches.batch_no == batches.order_no // 1024).all()
    assert (batches.groupby("sample_id").shard_no.nunique() == 1).all()
    assert (
        batches.groupby(["epoch_no", "shard_no"]).size().max() <= len(orders) / 50 + 10
    )
    correlations = np.corrcoef([range(len(orders)), *orders.to_numpy().T]) - np.eye(4)
    assert np.abs(correlations).max() < 0.15


def test_epoch_batches_ignore_input_order_and_respect_step_limit(spark):
    kwargs = {"key": "id", "epochs": 1, "shards": 3, "batch_size": 10, "seed": 1}
    all_rows = assign_epoch_batches(spark.range(100), **kwargs).collect()
    limited_df = assign_epoch_batches(spark.range(99, -1, -1, 5), **kwargs, steps=2)
    assert_same_rows(limited_df, [row for row in all_rows if row.order_no < 20])


def test_conflicting_feature_roles_and_reversed_date_range_are_rejected():
    with pytest.raises(ValueError, match="more than one role"):
        FeatureSpec(continuous=("a",), categorical=("a",))
    with pytest.raises(ValueError, match="after end"):
        Days("20191002", "20191001")
