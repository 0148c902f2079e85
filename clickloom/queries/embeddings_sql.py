"""DuckDB reference SQL for the embedding and pooling jobs."""

from __future__ import annotations

from clickloom.queries.features_sql import WIDE_SLOT_COLUMNS
from clickloom.queries.shared_sql import (
    feature_cross_key,
    network,
    slot,
    text_or_zero,
    zero_if_missing,
    zero_vector,
)

_PRODUCT = "list_transform(q, lambda e, i: e * h[i])"


def slot_vector(tensor: str, slot_no: str) -> str:
    lookup_sql = f"(SELECT embedding FROM slot_vectors WHERE tensor = '{tensor}' AND slot_no = {slot_no})"
    return f"coalesce({lookup_sql}, [0::FLOAT])"


def _elementwise_sum(vectors: str, dim: int) -> str:
    return f"[coalesce(list_sum([v[k]::DOUBLE FOR v IN {vectors}]), 0) FOR k IN range(1, {dim + 1})]"


def weighted_fields(vector_column: str, dim: int) -> str:
    """Build SQL for the value-weighted embedding ``e`` and linear term of each sample and field."""
    return f"""(
SELECT sample_id, place, [k * v FOR k IN coalesce({vector_column}::DOUBLE[], {zero_vector(dim)})] AS e,
       coalesce(fm_weight * v, 0) AS linear
FROM (SELECT sample_id, generate_subscripts(feature_index, 1) AS place, unnest(feature_index) AS feature_id,
             unnest(feature_value)::DOUBLE AS v FROM encoded_samples)
LEFT JOIN feature_vectors USING (feature_id))"""


WIDE_DEEP_INPUTS = f"""(
SELECT trace_id, dt, label, {WIDE_SLOT_COLUMNS},
       [{zero_if_missing("amount")} / {slot_vector("amount_std", "0")}[1]] || coalesce(place::DOUBLE[], {zero_vector(30)}) AS x
FROM impressions LEFT JOIN (SELECT poi AS name, arg_min(embedding, poi_id) AS place FROM poi_vocabulary GROUP BY poi)
     ON name = {text_or_zero("poi")})"""

ASSEMBLE_WIDE_DEEP_INPUTS = f"""
SELECT trace_id, [i FOR i IN [age_index, 7 + day_slot, 14 + cross_slot] IF i >= 0] AS wide_ids, x AS deep_input
FROM {WIDE_DEEP_INPUTS}"""

ASSEMBLE_WIDE_DIN_INPUTS = f"""
SELECT sample_id, [(i = a OR (g >= 0 AND i = 6 + g) OR i = 8 + c)::FLOAT FOR i IN range(108)] AS wide_input,
       {slot_vector("order_cnt", "o")} || {slot_vector("age_level", "a")} || {slot_vector("gender", "g")}
       || {slot_vector("age_gender", "c")} AS deep_input
FROM (SELECT sample_id, if(order_cnt BETWEEN 0 AND 19, order_cnt, -1) AS o,
             if(age_level BETWEEN 1 AND 6, age_level - 1, -1) AS a,
             CASE gender WHEN -1 THEN 0 WHEN 1 THEN 1 ELSE -1 END AS g,
             {slot(feature_cross_key("a::VARCHAR", "g::VARCHAR"), 100)} AS c
      FROM encoded_samples)"""

EMBEDDING_LOOKUP = f"""
SELECT trace_id, goods_id, cate_id, coalesce(g.din_vector, {zero_vector(16, "FLOAT")}) AS goods_vector,
       coalesce(c.din_vector, {zero_vector(16, "FLOAT")}) AS cate_vector, coalesce(bias, 0)::FLOAT AS goods_bias
FROM impressions LEFT JOIN goods_vectors g USING (goods_id) LEFT JOIN cate_vectors c USING (cate_id)"""

_ALL_POSITIONS = f"""(
SELECT sample_id, position_no, goods_id, cate_id,
       coalesce(g.din_vector, {zero_vector(16, "FLOAT")}) || coalesce(c.din_vector, {zero_vector(16, "FLOAT")}) AS embedded
FROM (SELECT sample_id, unnest(range(21))::INTEGER AS position_no, unnest([goods_id] || hist_goods) AS goods_id,
             unnest([cate_id] || hist_cates) AS cate_id FROM encoded_samples)
LEFT JOIN goods_vectors g USING (goods_id) LEFT JOIN cate_vectors c USING (cate_id))"""

SEQUENCE_EMBEDDING = (
    f"SELECT * FROM {_ALL_POSITIONS} WHERE position_no = 0 OR goods_id <> 0"
)

MASKED_SUM_POOL = f"""
SELECT sample_id, coalesce(len(vectors), 0)::INTEGER AS position_count, {_elementwise_sum("vectors", 16)} AS pooled
FROM (SELECT sample_id, list(embedded) FILTER (position_no > 0) AS vectors FROM ({SEQUENCE_EMBEDDING}) GROUP BY ALL)"""

WEIGHTED_EMBEDDING = f"""
SELECT sample_id, flatten(list(e ORDER BY place)) AS embedded FROM {weighted_fields("fm_vector", 10)} GROUP BY ALL"""

FM_TERMS = f"""
WITH fields AS MATERIALIZED {weighted_fields("fm_vector", 10)}
SELECT sample_id, sum(a.linear) FILTER (a.place = b.place) AS first_order,
       sum(list_dot_product(a.e, b.e)) FILTER (a.place < b.place) AS second_order
FROM fields a JOIN fields b USING (sample_id) WHERE a.place <= b.place GROUP BY ALL"""

_ATTENTION_INPUTS = f"""(
SELECT sample_id, place, h, q || h || list_transform(q, lambda e, i: e - h[i]) || {_PRODUCT} AS x
FROM (SELECT sample_id, position_no AS place, embedded::DOUBLE[] AS h,
             first(embedded::DOUBLE[]) OVER (PARTITION BY sample_id ORDER BY position_no) AS q
      FROM ({SEQUENCE_EMBEDDING})) WHERE place > 0)"""


def _attention_pool_sql(weights_sql: str, dim: int) -> str:
    """Build SQL for each sample's 20 attention weights (``share``) and the weighted sum of its history embeddings ``h``."""
    return f"""(
SELECT sample_id, [coalesce(found[list_position(places, p)], 0) FOR p IN range(1, 21)] AS shares,
       {_elementwise_sum("vectors", dim)} AS pooled
FROM encoded_samples LEFT JOIN (
    SELECT sample_id, list(place ORDER BY place) AS places, list(share ORDER BY place) AS found,
           list([e * share FOR e IN h]) AS vectors
    FROM {weights_sql} GROUP BY sample_id) USING (sample_id))"""


_SOFTMAX_WEIGHTS = f"""(
SELECT *, exp(x[1] / sqrt(32)) / sum(exp(x[1] / sqrt(32))) OVER (PARTITION BY sample_id) AS share
FROM {network("din_attention", 3, _ATTENTION_INPUTS)})"""

ATTENTION_SOFTMAX = f"SELECT sample_id, shares AS attention, pooled FROM {_attention_pool_sql(_SOFTMAX_WEIGHTS, 32)}"


def _sigmoid_attention_sql(history_column: str) -> str:
    entity = "goods" if history_column.endswith("goods") else "cate"
    embedding_sql = (
        f"coalesce({history_column.split('_')[0]}_vector::DOUBLE[], {zero_vector(10)})"
    )
    candidates_sql = f"""(
SELECT sample_id, {history_column}, {embedding_sql} AS q FROM encoded_samples LEFT JOIN {entity}_vectors USING ({entity}_id))"""
    inputs_sql = f"""(
SELECT sample_id, place, h, h || list_transform(q, lambda e, i: h[i] - e) || q || {_PRODUCT} AS x
FROM (SELECT sample_id, place, q, {embedding_sql} AS h
      FROM (SELECT sample_id, q, unnest(range(1, 21)) AS place, unnest({history_column}) AS {entity}_id FROM {candidates_sql})
      LEFT JOIN {entity}_vectors USING ({entity}_id) WHERE {entity}_id <> 0))"""
    weights_sql = f"(SELECT *, x[1] AS share FROM {network(f'gate_{history_column}', 3, inputs_sql)})"
    return f"""
SELECT sample_id, shares AS gates, pooled || q AS interest
FROM {_attention_pool_sql(weights_sql, 10)} JOIN {candidates_sql} USING (sample_id)"""


ATTENTION_SIGMOID = _sigmoid_attention_sql("hist_goods")

MULTI_INTEREST = f"""
SELECT sample_id, a.interest || b.interest || c.interest || d.interest AS interests
FROM ({_sigmoid_attention_sql("hist_goods")}) a JOIN ({_sigmoid_attention_sql("neg_goods")}) b USING (sample_id)
JOIN ({_sigmoid_attention_sql("hist_cates")}) c USING (sample_id) JOIN ({_sigmoid_attention_sql("neg_cates")}) d USING (sample_id)"""
