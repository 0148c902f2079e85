"""DuckDB reference queries for the data preparation jobs."""

from __future__ import annotations

from clickloom.queries.features_sql import (
    EQUAL_WIDTH_EDGES,
    dictionary,
    scaled_index_values_sql,
    sparse_id,
)
from clickloom.queries.shared_sql import (
    TRAIN_AND_TEST,
    CONTINUOUS,
    SPARSE,
    NON_CONSTANT_FIELDS,
    render_each,
    filled,
    truncated_tokens,
    observed,
    padded,
    readable,
    scaled,
    text_or_zero,
)

PREPARE_WIDE_DEEP = f"""
SELECT sample_set, trace_id, coalesce(label, -999) AS label, coalesce(age_level, -999)::BIGINT AS age_level,
       {text_or_zero("day_of_week")} AS day_of_week, {text_or_zero("poi")} AS poi,
       {render_each(lambda name: f"{filled(name)} AS {name}_original", (*NON_CONSTANT_FIELDS, "surge"))},
       {render_each(lambda name: f"{scaled(name)} AS {name}", (*NON_CONSTANT_FIELDS, "surge"))}
FROM {TRAIN_AND_TEST}"""

PREPARE_DEEPFM_SCALED = scaled_index_values_sql(
    TRAIN_AND_TEST, "sample_set, trace_id", "FLOAT"
)

PREPARE_DEEPFM_BUCKETED = f"""
WITH buckets AS MATERIALIZED (
    SELECT *, len(edges) + 3 AS id_count, (sum(len(edges) + 3) OVER (ORDER BY field_no))::BIGINT - id_count AS first_id
    FROM {EQUAL_WIDTH_EDGES}),
ids AS MATERIALIZED (
    SELECT * REPLACE (feature_id + (SELECT coalesce(sum(id_count), 0)::BIGINT FROM buckets) AS feature_id)
    FROM ({dictionary(SPARSE)})),
samples AS (
    SELECT sample_set, trace_id, label, [{render_each(observed, CONTINUOUS)}] AS numbers,
           [{render_each(sparse_id, SPARSE)}] AS others,
           (SELECT coalesce(list(b ORDER BY field_no), []) FROM buckets b) AS fields
    FROM {TRAIN_AND_TEST}),
indexed AS (
    SELECT *, [f.first_id + len([e FOR e IN f.edges IF e <= numbers[f.field_no + 1]]) FOR f IN fields] || others AS ids
    FROM samples)
SELECT sample_set, trace_id, ids AS feature_index, repeat([1::FLOAT], len(ids)) AS feature_value,
       coalesce(label, -999) AS label
FROM indexed"""

PREPARE_DIN_SOFTMAX = f"""
WITH ids AS MATERIALIZED ({dictionary(SPARSE[:4])})
SELECT sample_set, trace_id, coalesce(label, -999) AS label, [{render_each(sparse_id, SPARSE[:4])}] AS deep_feat_index,
       [1, 1, 1, 1]::DOUBLE[] AS deep_feat_value, [{render_each(scaled, NON_CONSTANT_FIELDS)}] AS continuous_feature_value,
       coalesce(goods_id, -999) AS goods_id, coalesce(cate_id, -999) AS cate_id, {padded("hist_goods")} AS hist_goods,
       {padded("hist_cates")} AS hist_cates, len({truncated_tokens("s.hist_goods")})::INTEGER AS hist_len
FROM {TRAIN_AND_TEST} s WHERE {readable("s.hist_goods")} AND {readable("s.hist_cates")}"""
