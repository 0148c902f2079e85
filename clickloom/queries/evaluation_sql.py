"""DuckDB reference SQL for the evaluation jobs. ROC AUC is computed directly from its pairwise definition."""

from __future__ import annotations

from clickloom.queries.shared_sql import (
    THRESHOLD_BIN_200,
    CLIPPED_PROBABILITY,
    LOG_LOSS,
    pairwise_auc_sql,
)

_EPOCH_KEYS = "run_name, epoch_no"
_VALID_SCORES = "(SELECT * FROM score_log WHERE label IN (0, 1) AND NOT isnan(probability) AND probability BETWEEN 0 AND 1)"
_WEIGHTED_SCORES = (
    f"(SELECT * FROM {_VALID_SCORES} WHERE weight >= 0 AND NOT isnan(weight))"
)
_CLASS_COUNTS = (
    "count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives"
)


def _auc_sql(rank_sql: str, tie_weight: float) -> str:
    return f"""
SELECT * FROM (SELECT {_EPOCH_KEYS}, {_CLASS_COUNTS} FROM {_VALID_SCORES} GROUP BY ALL)
LEFT JOIN {pairwise_auc_sql(_VALID_SCORES, _EPOCH_KEYS, rank_sql, tie_weight)} USING ({_EPOCH_KEYS})"""


def _rates(threshold: str) -> str:
    positive_rate_sql = f"avg((probability >= {threshold})::INTEGER)"
    return f"{positive_rate_sql} FILTER (label = 1) AS true_positive_rate, {positive_rate_sql} FILTER (label = 0) AS false_positive_rate"


THRESHOLD_RATES = f"SELECT {_EPOCH_KEYS}, {_CLASS_COUNTS}, {_rates('0.5')} FROM {_VALID_SCORES} GROUP BY ALL"

ROC_CURVE = f"""
SELECT {_EPOCH_KEYS}, k::INTEGER AS threshold_no, k / 999 AS threshold, {_rates("k / 999")}
FROM {_VALID_SCORES}, range(1000) thresholds(k) GROUP BY {_EPOCH_KEYS}, k"""

AUC_GRID = _auc_sql(
    "len(list_filter(range(1000), lambda k: k / 999 <= probability))", 0
)

AUC_ROC = _auc_sql(THRESHOLD_BIN_200, 0.5)

AUC_EXACT = _auc_sql("probability", 0.5)

AUC_WEIGHTED = f"""
SELECT * FROM (SELECT {_EPOCH_KEYS}, sum(weight * label) AS positive_weight, sum(weight * (1 - label)) AS negative_weight
               FROM {_WEIGHTED_SCORES} GROUP BY ALL)
LEFT JOIN {pairwise_auc_sql(_WEIGHTED_SCORES, _EPOCH_KEYS, THRESHOLD_BIN_200, 0.5, "weight")} USING ({_EPOCH_KEYS})"""

MEAN_LOSSES = f"""
SELECT {_EPOCH_KEYS}, count(*) AS row_count, {LOG_LOSS} AS log_loss, avg(pow(label - probability, 2)) AS mse
FROM {_VALID_SCORES} GROUP BY ALL"""

RANKING_LOG_LOSS = f"""
SELECT {_EPOCH_KEYS}, {LOG_LOSS} AS log_loss,
       sum(label * pow(greatest(least(coalesce(z - m, 0), 0), -100), 2)) / (sum(label) + count(*)) AS rank_penalty,
       log_loss * (1 + rank_penalty) AS ranking_loss
FROM (SELECT *, max(z) FILTER (label = 0) OVER (PARTITION BY {_EPOCH_KEYS}) AS m
      FROM (SELECT *, ln({CLIPPED_PROBABILITY} / (1 - {CLIPPED_PROBABILITY})) AS z FROM {_VALID_SCORES}))
GROUP BY {_EPOCH_KEYS}"""

BINARY_REPORT = f"""
SELECT {_EPOCH_KEYS}, {LOG_LOSS} AS log_loss, avg(((probability > 0.5) = (label = 1))::INTEGER) AS accuracy,
       greatest(avg(label), 1 - avg(label)) AS baseline_accuracy,
       avg(label) FILTER (probability > 0.5) AS precision_rate,
       avg((probability > 0.5)::INTEGER) FILTER (label = 1) AS recall_rate, any_value(auc) AS auc_roc,
       avg(share_from_bin) FILTER (label = 1) AS auc_pr, avg(label) AS label_mean, avg(probability) AS prediction_mean
FROM (SELECT *, avg(label) OVER (PARTITION BY {_EPOCH_KEYS} ORDER BY bin DESC) AS share_from_bin
      FROM (SELECT *, {THRESHOLD_BIN_200} AS bin FROM {_VALID_SCORES}))
JOIN ({AUC_ROC}) USING ({_EPOCH_KEYS}) GROUP BY {_EPOCH_KEYS}"""

BEST_EPOCH = f"""
WITH areas AS MATERIALIZED (SELECT * FROM ({AUC_GRID}) WHERE auc IS NOT NULL),
marked AS (
    SELECT *, NOT EXISTS (
        FROM areas e WHERE e.run_name = a.run_name AND e.epoch_no < a.epoch_no AND e.auc >= a.auc) AS improves
    FROM areas a),
stops AS (
    SELECT run_name, min(epoch_no) AS stop_epoch
    FROM (FROM marked QUALIFY NOT improves AND NOT lag(improves) OVER (PARTITION BY run_name ORDER BY epoch_no))
    GROUP BY ALL)
SELECT run_name, max(epoch_no) FILTER (improves) AS best_epoch, max(auc) AS best_auc, max(epoch_no) AS last_epoch,
       count(stop_epoch) > 0 AS stopped_early
FROM marked LEFT JOIN stops USING (run_name) WHERE stop_epoch IS NULL OR epoch_no <= stop_epoch GROUP BY run_name"""
