"""DuckDB reference queries for the streaming jobs' output after all available data is processed."""

from __future__ import annotations

from clickloom.queries.evaluation_sql import AUC_ROC, MEAN_LOSSES
from clickloom.queries.features_sql import scaled_index_values_sql
from clickloom.queries.scoring_sql import SCORED_IMPRESSIONS

STREAM_ENCODE_SAMPLES = scaled_index_values_sql("impressions", "trace_id, dt", "DOUBLE")

STREAM_SCORE_IMPRESSIONS = f"SELECT trace_id, dt, probability FROM {SCORED_IMPRESSIONS}"

STREAM_LABEL_COUNTS = "SELECT dt, coalesce(label, -999) AS label, count(*) AS row_count FROM impressions GROUP BY ALL"

STREAM_EVALUATION = f"""
SELECT run_name, epoch_no, positives, negatives, log_loss, auc
FROM ({AUC_ROC}) JOIN ({MEAN_LOSSES}) USING (run_name, epoch_no)"""
