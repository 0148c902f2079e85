"""Tests for the bytes shuffled and written during training when embedding tables are too large to broadcast."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from pathlib import Path
from tempfile import TemporaryDirectory

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from clickloom.models import Model
from clickloom.models.routing import (
    BLOCK_COLUMN,
    EmbeddingTables,
    _lookup_block_rows,
    drop_outdated,
)
from clickloom.models.scoring import input_columns
from clickloom.models.tensors import VERSION_COLUMN
from clickloom.models.weights import Weights
from clickloom.operators.key_filter import KeyBloomFilter
from clickloom.operators.lookup import BROADCAST_SETTING
from clickloom.queries import rides
from clickloom.runtime import cache, scratch_space
from clickloom.training.mixing import train_slice
from clickloom.training.options import TrainingOptions
from clickloom.training.progress import Layout, Progress
from tests.helpers import assert_same_rows

WIDTH = 100
ROW_BYTES = 4 * WIDTH
LIMIT = 50_000


@contextmanager
def traffic(spark) -> Iterator[Counter[str]]:
    """Yield a counter of bytes ``shuffled`` and ``written`` by the enclosed jobs, filled from an event log on exit."""
    sc = spark._jsc.sc()
    jvm = spark._jvm
    io_bytes = Counter()
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, log_conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            with scratch_space(spark):
                yield io_bytes
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, Path(log_dir, "events").read_bytes().splitlines()):
            if task_metrics := event.get("Task Metrics"):
                io_bytes["shuffled"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                io_bytes["written"] += task_metrics["Output Metrics"]["Bytes Written"]


def generate_random_rows(
    spark, num_rows: int, seed: int, tensor: str = "features"
) -> DataFrame:
    weights_expr = f"transform(sequence(1, {WIDTH}), no -> float(hash(id, no, {seed}) / 1e10)) AS weights"
    return spark.range(num_rows, numPartitions=2).selectExpr(
        f"'{tensor}' AS tensor", "id AS row_id", weights_expr
    )


def build_versioned_table(spark) -> tuple[DataFrame, list]:
    """Return a versioned table with 3,000 of its 4,000 rows updated twice, and the latest version of each row."""
    v0_df, v1_df, v2_df = (
        generate_random_rows(spark, num_rows, seed)
        for seed, num_rows in enumerate([4000, 3000, 3000])
    )
    version_dfs = [
        df.withColumn(VERSION_COLUMN, lit(version))
        for version, df in enumerate([v0_df, v1_df, v2_df])
    ]
    return reduce(DataFrame.union, version_dfs), sorted(
        v2_df.union(v0_df.where("row_id >= 3000")).collect()
    )


@pytest.mark.parametrize(("limit", "most_strangers"), [(LIMIT, 40), (-1, 4000)])
def test_bloom_filter_of_any_size_has_no_false_negatives_and_preserves_rows(
    spark, setting, limit, most_strangers
):
    setting(BROADCAST_SETTING, limit)
    df = spark.range(-1000, 4000).selectExpr("id", "nullif(id, -1) AS key")
    matched_df, unmatched_df = KeyBloomFilter(df.where("id < 0").select("key")).split(
        df
    )
    assert_same_rows(matched_df.union(unmatched_df), df)
    assert (
        unmatched_df.where("id < 0").isEmpty()
        and matched_df.where("id >= 0").count() <= most_strangers
    )


def test_cache_is_unpersisted_on_scratch_space_exit(spark):
    with scratch_space(spark):
        df = cache(spark.range(7))
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_embedding_lookup_shuffles_samples_only_once(spark, setting):
    setting(BROADCAST_SETTING, LIMIT)
    ids_expr = "transform(sequence(1, 50), no -> pmod(xxhash64(id, no), 200)) AS ids"
    samples_df = spark.range(20_000, numPartitions=2).selectExpr(
        f"int(id % 3) AS {BLOCK_COLUMN}", ids_expr
    )

    def count_shard_inputs(shard, embeddings):
        return pa.table(
            {"samples": [len(shard)], "served": [len(embeddings["features"].ids)]}
        )

    with traffic(spark) as baseline_bytes:
        samples_df.repartitionById(3, BLOCK_COLUMN).toArrow()
    with traffic(spark) as io_bytes:
        embeddings = EmbeddingTables(generate_random_rows(spark, 300, 0))
        id_columns = {"features": ["ids"]}
        counts = embeddings.map_shards(
            samples_df,
            3,
            id_columns,
            count_shard_inputs,
            "samples bigint, served bigint",
        ).collect()
    assert_same_rows(counts, [(6667, 200), (6667, 200), (6666, 200)])
    assert io_bytes["shuffled"] < 1.2 * baseline_bytes["shuffled"]


def test_unreferenced_embeddings_are_not_shuffled_even_with_many_lookups(
    spark, setting
):
    setting(BROADCAST_SETTING, LIMIT)
    embeddings_df = generate_random_rows(spark, 20_000, 0)
    blocks_df = spark.range(2000).withColumn(BLOCK_COLUMN, expr("id DIV 1000"))
    with traffic(spark) as io_bytes:
        joined_rows = (
            _lookup_block_rows(embeddings_df, blocks_df, {"features": ["id"]})
            .select(embeddings_df.columns)
            .collect()
        )
    assert sorted(joined_rows) == sorted(embeddings_df.where("row_id < 2000").collect())
    assert 0 < io_bytes["shuffled"] < 1.5 * 2000 * ROW_BYTES


@pytest.mark.parametrize(
    ("limit", "most_rows"), [(100 * LIMIT, 1000), (LIMIT, 2000), (-1, 12_000)]
)
def test_drop_outdated_avoids_full_shuffle_unless_broadcast_is_disabled(
    spark, setting, limit, most_rows
):
    setting(BROADCAST_SETTING, limit)
    versioned_df, expected = build_versioned_table(spark)
    with traffic(spark) as io_bytes:
        assert sorted(drop_outdated(versioned_df).collect()) == expected
    assert 0 < io_bytes["shuffled"] < most_rows * ROW_BYTES


@pytest.mark.parametrize("form", ["deep", "wide_deep"])
def test_poi_embeddings_are_shuffled_once_per_round_with_identical_results(
    spark, setting, form
):
    architecture = rides.WIDE_DEEP.form(form)
    poi_table = max(architecture.tables(), key=lambda table: table.width)
    embeddings_df = generate_random_rows(spark, 4000, 0, poi_table.name).withColumn(
        "weights", F.slice("weights", 1, poi_table.width)
    )
    context_exprs = [
        "int(id % 6 + 1) AS age_level",
        "string(id % 7) AS day_of_week",
        "'depot' AS poi",
        "1D AS amount",
    ]
    df = spark.range(6000).selectExpr(
        "id AS poi_id", *context_exprs, "id % 2 AS label", "id AS draw"
    )
    samples_df = df.select(*input_columns(architecture.inputs()), "label", "draw")

    def train_one_round() -> list:
        model = Model(
            architecture, Weights.fresh(spark, architecture, 0)
        ).with_id_tables(EmbeddingTables(embeddings_df))
        return sorted(
            train_slice(
                model, samples_df, Progress(Layout(6000, 1, 3, 2)), TrainingOptions()
            ).collect()
        )

    expected = train_one_round()
    setting(BROADCAST_SETTING, 8 * LIMIT)
    with traffic(spark) as io_bytes:
        assert train_one_round() == expected
    assert 0 < io_bytes["shuffled"] < 3 * 6000 * 4 * poi_table.width


def test_hot_embeddings_are_broadcast_within_limit_and_rest_are_joined(spark, setting):
    setting(BROADCAST_SETTING, LIMIT)
    embeddings_df = generate_random_rows(spark, 1000, 0)
    shards_df = spark.range(900).selectExpr(
        f"int(id % 3) AS {BLOCK_COLUMN}", "array(id % 50, id + 50) AS ids"
    )
    with scratch_space(spark):
        lookup_result = EmbeddingTables(embeddings_df).supply(
            shards_df, {"features": ["ids"]}, {"features": ROW_BYTES}
        )
        broadcast_rows = lookup_result.common.value["features"]
        joined_rows = lookup_result.served.select("row_id", "weights").collect()
    assert (
        set(range(50)) <= set(broadcast_rows.ids)
        and broadcast_rows.weights.nbytes <= LIMIT
    )
    all_rows = [
        *zip(broadcast_rows.ids.tolist(), broadcast_rows.weights.tolist()),
        *joined_rows,
    ]
    assert sorted(all_rows) == sorted(
        embeddings_df.where("row_id < 950").select("row_id", "weights").collect()
    )


def test_embeddings_used_by_all_shards_are_not_shuffled(spark, setting):
    setting(BROADCAST_SETTING, 10 * LIMIT)
    versioned_df, latest_rows = build_versioned_table(spark)
    shards_df = spark.range(6000, numPartitions=2).selectExpr(
        f"int(id DIV 1000) AS {BLOCK_COLUMN}", "id % 1000 + 2500 AS id"
    )

    def get_shard_weights(shard, embeddings):
        return pa.table({"weights": [embeddings["features"].weights.ravel()]})

    with traffic(spark) as io_bytes:
        embeddings = EmbeddingTables(versioned_df)
        id_columns = {"features": ["id"]}
        lookup_result = embeddings.supply(
            shards_df, id_columns, {"features": ROW_BYTES}
        )
        results = embeddings.map_shards(
            shards_df,
            6,
            id_columns,
            get_shard_weights,
            "weights array<float>",
            lookup_result,
        ).collect()
    assert [row.weights for row in results] == [
        [weight for row in latest_rows[2500:3500] for weight in row.weights]
    ] * 6
    assert 0 < io_bytes["shuffled"] < 1000 * ROW_BYTES
