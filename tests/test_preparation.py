from __future__ import annotations

import bisect
import logging
import re
from dataclasses import replace

import pytest
from clickloom.queries import rides
from clickloom.sources.state import FeatureState
from clickloom.sources.tables import read_table
from clickloom.spec import Days, FeatureSpec

SPEC = FeatureSpec(continuous=("amount",), categorical=("city",))
FIRST = Days("20200101", "20200101")
SECOND = Days("20200102", "20200102")


@pytest.fixture
def samples(table):
    return table(
        "trace_id string, dt string, label bigint, city string, amount double",
        ("a", "20200101", 1, "x", None),
        ("b", "20200101", 0, "y", 2.0),
        ("c", "20200101", None, None, 4.0),
        ("d", "20200102", 1, "new", 1000.0),
    )


def test_save_fully_overwrites_existing_state(spark, tmp_path):
    FeatureState.of_numbers(spark, means={"old": 1.0}).save(str(tmp_path))
    FeatureState.of_numbers(spark, deviations={"x": 0.1 + 0.2, "undefined": None}).save(
        str(tmp_path)
    )
    loaded = FeatureState.load(spark, str(tmp_path))
    assert (loaded.means, loaded.deviations) == (
        {},
        {"x": 0.1 + 0.2, "undefined": None},
    )


def test_wide_din_bucket_edges_are_independent_of_partitioning(spark):
    encoder = rides.RECIPES["wide-din"].encoder
    for num_partitions in (1, 7):
        df = spark.range(1, 100_001, numPartitions=num_partitions).toDF("order_cnt")
        assert tuple(encoder.fit(df).edges["order_cnt"]) == tuple(
            range(5000, 100_000, 5000)
        )
    assert not encoder.fit(df.limit(0)).edges["order_cnt"]
