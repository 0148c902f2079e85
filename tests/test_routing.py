"""Tests for row lookups in embedding tables that are too large to broadcast."""

from __future__ import annotations

import pytest

from clickloom.models.routing import BLOCK_COLUMN, _lookup_block_rows
from clickloom.models.tensors import VERSION_COLUMN
from clickloom.operators.lookup import BROADCAST_SETTING
from tests.helpers import assert_same_rows, get_executed_plan


@pytest.mark.parametrize("requests_fit", [True, False])
def test_lookup_returns_only_latest_version_of_requested_rows(
    table, setting, requests_fit
):
    setting(BROADCAST_SETTING, 1000 if requests_fit else 100)
    versions = [
        ("a", 1, [1.0], 1),
        ("a", 1, [2.0], 3),
        ("a", 2, [3.0], 1),
        ("a", 3, [4.0], 2),
        ("b", 1, [5.0], 1),
    ]
    weights_df = table(
        f"tensor string, row_id bigint, weights array<float>, {VERSION_COLUMN} int",
        *versions,
    )
    blocks_df = table(
        f"{BLOCK_COLUMN} int, many array<bigint>, one bigint",
        (0, [1, 2, 1, None, 9], None),
        (1, [1], 1),
    )
    result_df = _lookup_block_rows(
        weights_df, blocks_df, {"a": ["many", "one"], "b": ["one"]}
    )
    assert ("SortMergeJoin" not in get_executed_plan(result_df)) == requests_fit
    expected = [
        (0, "a", 1, [2.0]),
        (0, "a", 2, [3.0]),
        (1, "a", 1, [2.0]),
        (1, "b", 1, [5.0]),
    ]
    assert_same_rows(
        result_df.select("requester", "tensor", "row_id", "weights"), expected
    )
