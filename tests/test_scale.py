"""Scalability tests: balanced partitions, broadcast size limits, scan pruning and shared storage."""

from __future__ import annotations

from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, nullif, spark_partition_id, when

from clickloom import runtime
from clickloom.models.routing import BLOCK_COLUMN, assign_blocks
from clickloom.operators import lookup as lookups
from clickloom.operators.dictionary import FeatureDictionary
from clickloom.operators.lookup import (
    BROADCAST_SETTING,
    HOT_KEY_SETTING,
    LookupTable,
    lookup_join,
    skewed_lookup_join,
    measure_bytes,
)
from clickloom.operators.ordering import add_row_numbers, add_running_totals
from clickloom.queries import embeddings, evaluation, features, scoring
from tests.helpers import assert_same_rows, get_executed_plan


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, of which a third have key 0 and another third have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 1000)
    return spark.range(30_000, numPartitions=20).select(key.cast("int").alias("key"))


@pytest.fixture
def squares(spark):
    return spark.range(900).select(
        col("id").alias("key"), (col("id") * col("id")).alias("square")
    )


def test_lookup_join_broadcasts_only_within_size_limit(skewed, squares, setting):
    size_bytes = measure_bytes(squares)
    setting(BROADCAST_SETTING, size_bytes)
    assert "SortMergeJoin" not in get_executed_plan(
        lookup_join(skewed, LookupTable(squares, ["key"]))
    )
    setting(BROADCAST_SETTING, size_bytes - 1)
    assert "SortMergeJoin" in get_executed_plan(
        lookup_join(skewed, LookupTable(squares, ["key"]))
    )


def test_broadcast_limit_applies_to_combined_lookup_table_size(
    skewed, squares, setting
):
    setting(BROADCAST_SETTING, 250)
    sizes = {"a": 200, "b": 100, "c": 150}
    plan = get_executed_plan(
        lookup_join(
            skewed,
            *[
                LookupTable(squares.toDF("key", name), ["key"], size)
                for name, size in sizes.items()
            ],
        )
    )
    assert plan.count("SortMergeJoin") == 1


def test_measure_bytes_includes_strings_and_arrays(table):
    assert (
        measure_bytes(
            table("name string, vector array<float>", ("é" * 500, [0.0] * 250))
        )
        > 2000
    )


def test_salting_distributes_hot_and_null_keys_without_losing_rows(
    skewed, squares, setting
):
    setting(BROADCAST_SETTING, 0)
    setting(HOT_KEY_SETTING, 500)
    setting("spark.sql.adaptive.enabled", "false")
    joined_df = lookup_join(skewed, LookupTable(squares, ["key"]))
    assert_same_rows(joined_df, skewed.join(squares, "key", "left").collect())
    assert (
        max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 30_000 / 4
    )


def test_hot_key_in_single_partition_is_distributed_across_tasks(
    spark, squares, large_tables, setting
):
    large_tables()
    setting("spark.sql.adaptive.enabled", "false")
    joined_df = lookup_join(
        spark.range(4000, numPartitions=1).withColumn("key", lit(3)),
        LookupTable(squares, ["key"]),
    )
    sizes = [
        size
        for _, size in joined_df.where("square = 9")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(sizes) == 4000 and max(sizes) < 1000


@pytest.mark.parametrize("large_fields", [0, 3])
def test_fifty_fields_share_one_broadcast_and_one_hot_key_search(
    spark, setting, monkeypatch, large_fields
):
    names = [f"f{i}" for i in range(50)]
    calls = []
    original_fn = lookups._frequent_keys
    df = spark.range(20).select(
        "id", *[((col("id") + i) % 10).alias(name) for i, name in enumerate(names)]
    )
    dictionary = FeatureDictionary.fit(df, names)
    setting(BROADCAST_SETTING, (50 - large_fields) * dictionary.fields[0].size_bytes)
    monkeypatch.setattr(
        lookups, "_frequent_keys", lambda *args: calls.append(1) or original_fn(*args)
    )
    encoded_df = replace(
        dictionary, entries=runtime.store(dictionary.entries, "ids")
    ).with_feature_index(df)
    assert all(
        row.feature_index == [11 * i + (row.id + i) % 10 for i in range(50)]
        for row in encoded_df.collect()
    )
    assert get_executed_plan(encoded_df).count(
        "ReusedExchange"
    ) >= 49 - large_fields and len(calls) == bool(large_fields)


def test_high_cardinality_field_is_excluded_from_shared_broadcast(spark):
    df = spark.range(20, numPartitions=1).selectExpr(
        "id % 10 AS user", "id % 2 AS a", "string(id % 3) AS b"
    )
    dictionary = FeatureDictionary.fit(df.where("user < 9"), df.columns)
    fields = (
        replace(dictionary.fields[0], size_bytes=10 << 20),
        *dictionary.fields[1:],
    )
    encoded_df = FeatureDictionary(
        fields, runtime.store(dictionary.entries, "ids")
    ).with_feature_index(df)
    assert all(
        row.feature_index == [row.user, 10 + row.a, 13 + int(row.b)]
        for row in encoded_df.collect()
    )
    assert get_executed_plan(encoded_df).count(
        "ReusedExchange"
    ) == 1 and "SortMergeJoin" not in get_executed_plan(encoded_df)


def test_skewed_lookup_join_does_not_shuffle_hot_key_rows(skewed, squares, setting):
    setting(BROADCAST_SETTING, 1000)
    setting(HOT_KEY_SETTING, 500)
    setting("spark.sql.adaptive.enabled", "false")
    joined_df = skewed_lookup_join(
        skewed.withColumn("origin", spark_partition_id()), LookupTable(squares, ["key"])
    )
    assert_same_rows(
        joined_df.drop("origin"), skewed.join(squares, "key", "left").collect()
    )
    rows = joined_df.withColumn("now", spark_partition_id()).collect()
    assert all(row.now == row.origin for row in rows if not row.key)


def test_running_totals_match_window_function(spark):
    group = when(col("id") % 3 == 0, "large").when(
        col("id") % 3 == 1, (col("id") % 50).cast("string")
    )
    df = spark.range(5000).select(
        "id", group.alias("group"), (col("id") % 7).alias("n")
    )
    group_window = Window.partitionBy("group")
    expected_df = df.select(
        "*",
        F.sum("n").over(group_window.orderBy("id")) - col("n"),
        F.sum("n").over(group_window),
    )
    assert_same_rows(
        add_running_totals(df, ["group"], ["id"], ["n"]), expected_df.collect()
    )


def test_row_numbers_for_single_group_span_range_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = add_row_numbers(spark.range(8000).repartition(5), [], ["id"], "no")
    assert_same_rows(numbered_df, [(i, i) for i in range(8000)])
    assert (
        numbered_df.where(col("no") >= 0)
        .select(spark_partition_id())
        .distinct()
        .count()
        > 2
    )


def test_row_numbers_start_at_zero_for_each_group_including_null(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(3000).select("id", nullif(col("id") % 3, lit(0)).alias("group"))
    assert_same_rows(
        add_row_numbers(df, ["group"], ["id"], "no").drop("group"),
        [(i, i // 3) for i in range(3000)],
    )


def test_running_totals_apply_filter_predicate(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    covers_median = expr("n_before < n_total / 2 AND n_total / 2 <= n_before + n")
    median_df = add_running_totals(
        spark.range(5000).withColumn("n", lit(3)), [], ["id"], ["n"], covers_median
    )
    assert_same_rows(median_df, [(2499, 3, 7497, 15_000)])


def test_block_size_is_bounded_for_duplicate_rows(spark):
    duplicates_df = spark.range(100_000, numPartitions=1).select(lit(1).alias("same"))
    assert (
        max(
            size
            for _, size in assign_blocks(duplicates_df)
            .groupBy(BLOCK_COLUMN)
            .count()
            .collect()
        )
        <= 1 << 15
    )


def test_scan_pushes_down_date_filter_and_prunes_columns(spark, tiny_tables, setting):
    setting("spark.sql.maxMetadataStringLength", 1000)
    plan = get_executed_plan(features.sample_scan(spark, tiny_tables))
    assert (
        "GreaterThanOrEqual(dt,20191004)" in plan
        and "hist_goods" not in plan
        and "Exchange" not in plan
    )


@pytest.mark.parametrize(
    "job", [features.feature_stats, features.quantile_splits, features.vocabulary]
)
def test_all_fields_are_processed_in_single_scan(job, spark, tiny_tables):
    assert get_executed_plan(job(spark, tiny_tables)).count("FileScan") == 1


@pytest.mark.parametrize(
    "job",
    [
        features.cross_hash,
        embeddings.fm_terms,
        scoring.score_wide,
        evaluation.roc_curve,
        evaluation.best_epoch,
    ],
)
def test_relational_jobs_avoid_python_udfs_cross_joins_and_single_partitions(
    job, spark, tiny_tables
):
    plan = get_executed_plan(job(spark, tiny_tables))
    assert not [
        node
        for node in ("Python", "Arrow", "Cartesian", "NestedLoop", "SinglePartition")
        if node in plan
    ]


def test_scan_with_enough_files_is_not_repartitioned(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    spark.range(10 * parallelism, numPartitions=parallelism).write.parquet(
        f"{tmp_path}/many"
    )
    df = spark.read.parquet(f"{tmp_path}/many")
    assert runtime.spread(df) is df


def test_checkpoints_and_work_folders_use_configured_directory(spark):
    configured_dir = spark.conf.get(runtime.CHECKPOINT_DIR_KEY)
    assert runtime.new_work_folder(spark, "x").startswith(configured_dir)
    assert configured_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_without_shared_folder_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
