from __future__ import annotations

from collections import Counter
from math import comb

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from clickloom.llm.sharding import (
    _hypergeometric,
    sample_communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.helpers import get_executed_plan
from tests.llm.corpora import DOCS_SCHEMA, with_conflicting_columns


def places(row_count, num_shards):
    return sorted((i % num_shards, i // num_shards) for i in range(row_count))


def test_shuffle_balances_shards_exactly_and_randomizes_order(spark):
    sharded_df = shuffle_into_shards(spark.range(4003, numPartitions=5), shards=7)
    assert "Python" not in get_executed_plan(
        sharded_df
    ) and "Arrow" not in get_executed_plan(sharded_df)
    rows = sorted(sharded_df.select("shard", "slot", "id").collect())
    assert [row[:2] for row in rows] == places(4003, 7)
    shard, slot, ids = np.array(rows).T
    assert sorted(ids) == list(range(4003))
    assert (
        max(
            abs(np.corrcoef(ids, values)[0, 1])
            for values in (shard, slot, np.roll(ids, 1))
        )
        < 0.06
    )


@pytest.mark.parametrize("shards", [1, 40])
def test_preserves_edge_case_rows_without_broadcasts(table, large_tables, shards):
    large_tables()
    docs_df = with_conflicting_columns(
        table(
            DOCS_SCHEMA,
            *[(1, "same")] * 20,
            (None, None),
            (2, ""),
            (3, "x" * 2_000_000),
        )
    )
    rows = shuffle_into_shards(docs_df.withColumn("slot", lit("old")), shards).collect()
    assert Counter(row[:-2] for row in rows) == Counter(docs_df.collect())
    assert sorted(row[-2:] for row in rows) == places(23, shards)


def test_empty_input_returns_no_rows(table):
    assert shuffle_into_shards(table(DOCS_SCHEMA), 3).isEmpty()


def test_communication_matrix_has_exact_marginals_beyond_32_bits(table):
    sizes = [3_000_000_000, 1, 2_000_000_002]
    matrix = dict(
        sample_communication_matrix(
            table("source int, size long", *enumerate(sizes)), 3, 2, seed=1
        ).collect()
    )
    assert [sum(matrix[source]) for source in range(3)] == sizes
    assert [sum(column) for column in zip(*matrix.values())] == [
        2_500_000_002,
        2_500_000_001,
    ]


def test_samples_follow_hypergeometric_distribution(spark):
    successes, failures, draws = (lit(count).cast("long") for count in (7, 5, 8))
    observed = dict(
        spark.range(20_000)
        .groupBy(_hypergeometric(successes, failures, draws, col("id")))
        .count()
        .collect()
    )
    expected = {
        count: 20_000 * comb(7, count) * comb(5, 8 - count) / comb(12, 8)
        for count in range(3, 8)
    }
    assert observed.keys() == expected.keys()
    assert (
        sum(
            (observed[count] - expected[count]) ** 2 / expected[count]
            for count in expected
        )
        < 18.5
    )


def test_write_shards_partitions_by_shard_and_is_reproducible(spark, tmp_path):
    input_df = spark.range(50, numPartitions=2)
    write_shards(input_df, str(tmp_path / "out"), 3, seed=5)
    assert sorted(path.name for path in (tmp_path / "out").glob("shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    written_df = spark.read.parquet(str(tmp_path / "out")).select("id", "shard", "slot")
    assert sorted(written_df.collect()) == sorted(
        shuffle_into_shards(input_df, 3, seed=5).collect()
    )
