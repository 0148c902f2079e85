"""Test jobs against hand-computed results on minimal tables. All rows and weights are synthetic.

Stored vectors are zero except for their first element, and every network is a single unit that reads a few inputs.
"""

from __future__ import annotations

from hashlib import md5
from math import exp, inf, log

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickloom.queries import embeddings, evaluation, features, scoring
from tests.helpers import assert_same_rows


def concat_padded_vectors(width: int, *first_values: float) -> list[float]:
    return [
        value
        for first in first_values
        for value in (float(first), *[0.0] * (width - 1))
    ]


def padded(*values) -> list:
    return [0 * values[0]] * (20 - len(values)) + list(values)


def sigmoid(logit: float) -> float:
    return 1 / (1 + exp(-logit))


def slot(text: str, num_slots: int) -> int:
    return int(md5(text.encode()).hexdigest()[:15], 16) % num_slots


def build_single_unit_layer(
    network: str, in_width: int, weights: dict[int, float], activation: str = "linear"
) -> tuple:
    kernel = [weights.get(index, 0.0) for index in range(in_width)]
    return network, 1, in_width, 1, kernel, [0.0], activation, "none", {}


SLOTS = dict(
    wide_bias=1,
    wide_age=7,
    wide_day=7,
    wide_cross=5000,
    amount_std=1,
    order_cnt=20,
    age_level=6,
    gender=2,
)
DAY = slot("3", 7)
CROSS = slot("1:34:Pier", 5000)
AGE_GENDER = slot("2:-11:1", 100)
WIDE_LOGIT = (1 + 3 + DAY + 1 + CROSS + 1) / 1000

TABLES = {
    "goods_vectors: goods_id din_vector hist_vector neg_vector bias": [
        (
            goods_id,
            concat_padded_vectors(16, din),
            concat_padded_vectors(10, hist),
            concat_padded_vectors(10, neg),
            bias,
        )
        for goods_id, din, hist, neg, bias in [
            (0, 9, 9, 9, 9),
            (1, 1, 1, 2, 0.5),
            (2, 2, 3, 1, 0),
        ]
    ],
    "cate_vectors: cate_id din_vector hist_vector neg_vector": [
        (
            1,
            concat_padded_vectors(16, 0.5),
            concat_padded_vectors(10, 0.5),
            concat_padded_vectors(10, 4),
        )
    ],
    "feature_vectors: feature_id fm_weight fm_vector side_vector": [
        (1, 0.5, concat_padded_vectors(10, 1), concat_padded_vectors(4, 1)),
        (2, -2.0, concat_padded_vectors(10, 6), concat_padded_vectors(4, 2)),
    ],
    "poi_vocabulary: poi_id poi embedding": [
        (0, "Pier", concat_padded_vectors(30, 0.25)),
        (1, "Pier", concat_padded_vectors(30, 9)),
    ],
    # Slot n holds (n + 1) / 1000.
    "slot_vectors: tensor slot_no embedding": [
        *(
            (name, slot_no, [(slot_no + 1) / 1000])
            for name, size in SLOTS.items()
            for slot_no in range(size)
        ),
        *(
            ("age_gender", slot_no, concat_padded_vectors(10, (slot_no + 1) / 1000))
            for slot_no in range(100)
        ),
    ],
    "dense_layers: network layer_no in_width out_width kernel bias activation norm_at norm": [
        build_single_unit_layer("wd_deep", 31, {0: -1, 1: 2}),
        build_single_unit_layer("fm_deep", 500, {0: 1, 10: 2}, "relu"),
        build_single_unit_layer("mix_both", 3, {0: 1, 1: 2, 2: -0.5}, "sigmoid"),
        build_single_unit_layer("mix_fm", 2, {0: 3, 1: 1}, "sigmoid"),
        build_single_unit_layer("mix_deep", 1, {0: -0.25}, "sigmoid"),
        build_single_unit_layer("din_attention", 128, {64: -(32**0.5) * log(3)}),
        build_single_unit_layer("din_side", 204, {0: 1, 4: 1, 203: 1}),
        build_single_unit_layer("din_head", 65, {0: 1, 32: -1, 64: 0.25}),
        build_single_unit_layer("gate_hist_goods", 40, {10: log(3) / 2}, "sigmoid"),
        build_single_unit_layer("gate_neg_goods", 40, {10: log(3)}, "sigmoid"),
        build_single_unit_layer("gate_hist_cates", 40, {30: 4 * log(4)}, "sigmoid"),
        build_single_unit_layer("gate_neg_cates", 40, {}, "sigmoid"),
        build_single_unit_layer("wdin_deep", 93, {0: 100, 13: 1, 33: 1}),
        build_single_unit_layer("wdin_out", 109, {0: 0.5, 8: -1}, "sigmoid"),
        build_single_unit_layer("plain_deep", 13, {0: 100, 2: 100}),
        build_single_unit_layer("plain_out", 109, {0: 0.5, 8: -1}, "sigmoid"),
    ],
    "encoded_samples: sample_id feature_index feature_value continuous_value order_cnt age_level gender goods_id"
    " cate_id hist_goods hist_cates neg_goods neg_cates": [
        (7, [1, 2] + [99] * 48, [1, 0.5] + [1] * 48, [1, -999, 0, 2], 3, -999, 1, 1, 1)
        + (padded(1, 2), padded(1, 1), padded(2), padded(1))
    ],
    "impressions: trace_id dt label age_level day_of_week poi goods_id cate_id amount click_rate": [
        ("a", "20191004", 1, 2, "3", "Pier", 1, 5, 0.002, 0.25),
        ("b", "20191017", 0, 2, "3", "Park", 1, 5, 0.002, 0.875),
        ("c", "20191018", 1, 2, "3", "Pier", 1, 5, 0.002, 0.5),
        ("d", "20191018", 0, 2, "3", "pier", 1, 5, 0.002, 0.55),
        ("e", "20191018", 0, 2, "3", None, 1, 5, 0.002, None),
    ],
    "score_log: run_name epoch_no label probability": [
        ("r", 1, label, probability)
        for label, probability in [(1, 1.0), (1, 0.3), (0, 0.5), (0, 0.0), (0, 1.5)]
    ],
}

CASES = {
    # The field embeddings are 1 * 1 and 6 * 0.5, so the terms are 0.5 - 2 * 0.5, 1 * 3 and 1 + 2 * 3.
    embeddings.fm_terms: ("true", [(7, -0.5, 3.0)]),
    embeddings.weighted_embedding: (
        "true",
        [(7, concat_padded_vectors(10, 1, 3, *[0] * 48))],
    ),
    scoring.score_deepfm: (
        "true",
        [(7, sigmoid(-0.5 + 6 - 3.5), sigmoid(-1.5 + 3), sigmoid(-1.75))],
    ),
    embeddings.masked_sum_pool: ("true", [(7, 2, concat_padded_vectors(16, 3))]),
    embeddings.sequence_embedding: (
        "true",
        [
            (7, 0, 1, 1, concat_padded_vectors(16, 1, 0.5)),
            (7, 19, 1, 1, concat_padded_vectors(16, 1, 0.5)),
            (7, 20, 2, 1, concat_padded_vectors(16, 2, 0.5)),
        ],
    ),
    # The attention scores are 0 and log 3. The side network outputs 1 + 2 * 0.5 + 2.
    embeddings.attention_softmax: (
        "true",
        [(7, padded(0.25, 0.75), concat_padded_vectors(16, 1.75, 0.5))],
    ),
    scoring.score_din: ("true", [(7, sigmoid(1 - 1.75 + 0.25 * 4 + 0.5))]),
    # Gate values: 1/2 and 3/4 (hist_goods), 1/4 (neg_goods), 4/5 and 4/5 (hist_cates), 1/2 (neg_cates).
    embeddings.attention_sigmoid: (
        "true",
        [(7, padded(0.5, 0.75), concat_padded_vectors(10, 2.75, 1))],
    ),
    embeddings.multi_interest: (
        "true",
        [(7, concat_padded_vectors(10, 2.75, 1, 0.25, 2, 0.8, 0.5, 2, 4))],
    ),
    embeddings.assemble_wide_din_inputs: (
        "true",
        [
            (
                7,
                [float(index in (7, 8 + AGE_GENDER)) for index in range(108)],
                [
                    0.004,
                    0.0,
                    0.002,
                    *concat_padded_vectors(10, (AGE_GENDER + 1) / 1000),
                ],
            )
        ],
    ),
    scoring.score_wide_din: ("true", [(7, sigmoid(0.5 * (0.4 + 2.75 + 0.25) - 1))]),
    scoring.score_without_attention: ("true", [(7, sigmoid(0.5 * (0.4 + 0.2) - 1))]),
    features.pack_dense_vectors: (
        "true",
        [(7, [3, 0, 1, 1, 0, 0, 2], 3, 0, 1, 1, 0, 0, 2)],
    ),
    embeddings.embedding_lookup: (
        "trace_id = 'a'",
        [("a", 1, 5, concat_padded_vectors(16, 1), concat_padded_vectors(16, 0), 0.5)],
    ),
    embeddings.assemble_wide_deep_inputs: (
        "trace_id = 'a'",
        [("a", [2, 7 + DAY, 14 + CROSS], [2, *concat_padded_vectors(30, 0.25)])],
    ),
    scoring.score_wide: ("trace_id = 'a'", [("a", sigmoid(WIDE_LOGIT))]),
    scoring.score_deep: ("trace_id = 'a'", [("a", sigmoid(-2 + 0.5))]),
    scoring.score_wide_deep: ("trace_id = 'a'", [("a", sigmoid(WIDE_LOGIT - 1.5))]),
    # Only click_rate varies on the training days, from 4/16 to 14/16.
    features.equal_width_splits: (
        "true",
        [
            ("click_rate", edge_no, edge)
            for edge_no, edge in enumerate([-999, *(i / 16 for i in range(4, 15)), inf])
        ],
    ),
    features.bucket_occupancy: (
        "true",
        [("click_rate", "train", 1, 1, 1), ("click_rate", "train", 11, 1, 0)]
        + [("click_rate", "test", 0, 1, 0), ("click_rate", "test", 5, 2, 1)],
    ),
    features.unknown_rates: (
        "unknown_count > 0",
        [("poi", "20191018", 3, 2, 1, 2 / 3)],
    ),
    evaluation.roc_curve: (
        "threshold_no IN (0, 1, 333, 999)",
        [
            ("r", 1, 0, 0, 1, 1),
            ("r", 1, 1, 1 / 999, 1, 0.5),
            ("r", 1, 333, 1 / 3, 0.5, 0.5),
            ("r", 1, 999, 1, 0.5, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def hand_made_tables(tiny_tables, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("by-hand")
    for table_spec, rows in TABLES.items():
        name, columns = table_spec.split(": ")
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        schema = pa.schema(
            field.with_nullable(True)
            for field in pq.read_schema(f"{tiny_tables}/{name}.parquet")
        )
        pq.write_table(
            pa.Table.from_pylist(records, schema), tables_dir / f"{name}.parquet"
        )
    return str(tables_dir)


@pytest.mark.parametrize("job", CASES)
def test_job_matches_hand_computed_result(job, spark, hand_made_tables):
    condition, expected = CASES[job]
    assert_same_rows(
        job(spark, hand_made_tables).where(condition), expected, tolerance=1e-6
    )
