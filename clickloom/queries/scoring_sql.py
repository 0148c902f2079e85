"""DuckDB reference queries for the scoring jobs."""

from __future__ import annotations

from clickloom.queries.embeddings_sql import (
    ASSEMBLE_WIDE_DIN_INPUTS,
    ATTENTION_SOFTMAX,
    FM_TERMS,
    MULTI_INTEREST,
    SEQUENCE_EMBEDDING,
    WEIGHTED_EMBEDDING,
    WIDE_DEEP_INPUTS,
    slot_vector,
    weighted_fields,
)
from clickloom.queries.shared_sql import (
    THRESHOLD_BIN_200,
    LOG_LOSS,
    network,
    pairwise_auc_sql,
)

_WIDE_LOGIT = f"""({slot_vector("wide_bias", "0")}[1]::DOUBLE + {slot_vector("wide_age", "age_index")}[1]
    + {slot_vector("wide_day", "day_slot")}[1] + {slot_vector("wide_cross", "cross_slot")}[1])"""
_DEEP_LOGITS = network("wd_deep", 4, WIDE_DEEP_INPUTS)

SCORED_IMPRESSIONS = f"""(
SELECT trace_id, dt, label, 1 / (1 + exp(-{_WIDE_LOGIT} - x[1])) AS probability FROM {_DEEP_LOGITS})"""

SCORE_WIDE = f"SELECT trace_id, 1 / (1 + exp(-{_WIDE_LOGIT})) AS probability FROM {WIDE_DEEP_INPUTS}"

SCORE_DEEP = f"SELECT trace_id, 1 / (1 + exp(-x[1])) AS probability FROM {_DEEP_LOGITS}"

SCORE_WIDE_DEEP = f"SELECT trace_id, probability FROM {SCORED_IMPRESSIONS}"

EVALUATE_WIDE_DEEP_DAILY = f"""
WITH scores AS MATERIALIZED (SELECT * FROM {SCORED_IMPRESSIONS} WHERE label IN (0, 1))
SELECT * FROM (SELECT dt, count(*) AS row_count, avg(label) AS label_mean, avg(probability) AS prediction_mean,
                      {LOG_LOSS} AS log_loss FROM scores GROUP BY dt)
LEFT JOIN {pairwise_auc_sql("scores", "dt", THRESHOLD_BIN_200, 0.5)} USING (dt)"""

SCORE_DEEPFM = f"""
WITH terms AS MATERIALIZED (
    SELECT sample_id, [first_order, second_order, x[1]] AS t
    FROM ({FM_TERMS}) JOIN {network("fm_deep", 3, f"(SELECT sample_id, embedded AS x FROM ({WEIGHTED_EMBEDDING}))")}
    USING (sample_id))
SELECT sample_id, a.x[1] AS probability, b.x[1] AS fm_probability, c.x[1] AS deep_probability
FROM {network("mix_both", 1, "(SELECT sample_id, t AS x FROM terms)")} a
JOIN {network("mix_fm", 1, "(SELECT sample_id, t[1:2] AS x FROM terms)")} b USING (sample_id)
JOIN {network("mix_deep", 1, "(SELECT sample_id, t[3:3] AS x FROM terms)")} c USING (sample_id)"""

_SIDE_INPUTS = f"""(
SELECT sample_id, flatten(list(e ORDER BY place)) || any_value(continuous_value)::DOUBLE[] AS x
FROM {weighted_fields("side_vector", 4)} JOIN encoded_samples USING (sample_id) GROUP BY sample_id)"""
_HEAD_INPUTS = f"""(
SELECT sample_id, goods_id, embedded::DOUBLE[] || pooled || x AS x
FROM ({SEQUENCE_EMBEDDING}) JOIN ({ATTENTION_SOFTMAX}) USING (sample_id)
JOIN {network("din_side", 1, _SIDE_INPUTS)} USING (sample_id) WHERE position_no = 0)"""

SCORE_DIN = f"""
SELECT sample_id, 1 / (1 + exp(-x[1] - coalesce(bias, 0))) AS probability
FROM {network("din_head", 3, _HEAD_INPUTS)} LEFT JOIN goods_vectors USING (goods_id)"""


def _with_wide_branch(prefix: str, deep_inputs: str) -> str:
    concatenated = f"(SELECT sample_id, x || wide_input::DOUBLE[] AS x FROM {network(f'{prefix}_deep', 3, deep_inputs)})"
    return f"SELECT sample_id, x[1] AS probability FROM {network(f'{prefix}_out', 1, concatenated)}"


SCORE_WIDE_DIN = _with_wide_branch(
    "wdin",
    f"""(SELECT sample_id, wide_input, deep_input::DOUBLE[] || interests AS x
         FROM ({ASSEMBLE_WIDE_DIN_INPUTS}) JOIN ({MULTI_INTEREST}) USING (sample_id))""",
)

SCORE_WITHOUT_ATTENTION = _with_wide_branch(
    "plain",
    f"(SELECT sample_id, wide_input, deep_input::DOUBLE[] AS x FROM ({ASSEMBLE_WIDE_DIN_INPUTS}))",
)

COMPARE_STORED_MODELS = f"""
WITH deepfm AS MATERIALIZED ({SCORE_DEEPFM}),
scores AS MATERIALIZED (
    SELECT model_name, label, probability FROM encoded_samples JOIN (
        SELECT 'deepfm' AS model_name, sample_id, probability FROM deepfm
        UNION ALL SELECT 'fm', sample_id, fm_probability FROM deepfm
        UNION ALL SELECT 'din', * FROM ({SCORE_DIN})
        UNION ALL SELECT 'wide_din', * FROM ({SCORE_WIDE_DIN})
        UNION ALL SELECT 'without_attention', * FROM ({SCORE_WITHOUT_ATTENTION})) USING (sample_id)
    WHERE sample_set = 'test' AND label IN (0, 1))
SELECT * FROM (SELECT model_name, count(*) AS row_count, avg(probability) AS prediction_mean, {LOG_LOSS} AS log_loss
               FROM scores GROUP BY model_name)
LEFT JOIN {pairwise_auc_sql("scores", "model_name", THRESHOLD_BIN_200, 0.5)} USING (model_name)"""
