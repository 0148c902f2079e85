from __future__ import annotations

import pytest

from clickloom.llm import queries
from tests.helpers import assert_same_rows
from tests.test_recovery import simulate_executor_loss


@pytest.mark.parametrize(
    "job",
    [queries.shuffled_shards, queries.near_duplicate_groups, queries.repeated_passages],
)
def test_result_is_unchanged_after_losing_all_executors(
    job, spark, tiny_tables, large_tables
):
    large_tables()
    result_df = job(spark, tiny_tables)
    expected = result_df.collect()
    simulate_executor_loss(spark)
    assert_same_rows(result_df.collect(), expected)
