"""Check that every job with a SQL equivalent returns the same result as that SQL."""

from __future__ import annotations

from importlib import import_module

import pytest

from tests.helpers import assert_same_table, run_sql


def _collect_statements() -> dict:
    statements = {}
    for name in (
        "features",
        "files",
        "preparation",
        "embeddings",
        "scoring",
        "evaluation",
        "streams",
    ):
        job_module = import_module(f"clickloom.queries.{name}")
        sql_module = import_module(f"clickloom.queries.{name}_sql")
        for job_name, job in vars(job_module).items():
            if getattr(job, "__module__", None) == job_module.__name__ and hasattr(
                sql_module, job_name.upper()
            ):
                statements[job_name] = (job, getattr(sql_module, job_name.upper()))
    return statements


STATEMENTS = _collect_statements()


def _assert_job_matches_sql(name: str, spark, tables_dir: str) -> None:
    job, statement = STATEMENTS[name]
    assert_same_table(job(spark, tables_dir), run_sql(statement, tables_dir))


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_case_rows(name, spark, awkward_tables):
    _assert_job_matches_sql(name, spark, awkward_tables)


@pytest.mark.parametrize(
    "name",
    [
        "vocab_table_index",
        "encode_index_value",
        "quantile_splits_exact",
        "tsv_read",
        "prepare_din_softmax",
        "sequence_embedding",
        "masked_sum_pool",
        "fm_terms",
        "score_wide_deep",
        "score_deepfm",
        "score_din",
        "score_wide_din",
        "ranking_log_loss",
        "auc_exact",
        "stream_score_impressions",
    ],
)
def test_matches_sql_with_broadcast_disabled(name, spark, awkward_tables, large_tables):
    large_tables()
    _assert_job_matches_sql(name, spark, awkward_tables)


@pytest.mark.parametrize(
    "name",
    [
        "feature_stats",
        "bucket_occupancy",
        "vocabulary_export",
        "state_roundtrip",
        "prepare_deepfm_bucketed",
        "compare_stored_models",
        "stream_label_counts",
    ],
)
def test_matches_sql_on_empty_input(name, spark, empty_tables):
    _assert_job_matches_sql(name, spark, empty_tables)
