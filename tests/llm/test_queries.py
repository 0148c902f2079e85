from __future__ import annotations

import zlib

import pyarrow.parquet as pq
import pytest

from clickloom.llm import queries, queries_sql
from tests.helpers import assert_same_table, compute_roc_auc, run_sql


def read(data_dir: str, table_name: str):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pandas()


@pytest.mark.parametrize("name", [name for name in vars(queries_sql) if name.isupper()])
def test_job_matches_reference_sql(spark, tiny_tables, name):
    expected = run_sql(getattr(queries_sql, name), tiny_tables)
    assert_same_table(getattr(queries, name.lower())(spark, tiny_tables), expected)


def test_license_scan_detects_all_declared_licenses(spark, tables):
    docs_pdf = read(tables, "documents").merge(
        queries.license_scan(spark, tables).toPandas()
    )
    has_notice = docs_pdf["text"].str.contains(
        r"(?m)^(?:All rights reserved|(?:This work is l|L)icensed under|Released under)"
    )
    assert has_notice.any() and list(docs_pdf["licenses"].map(len) > 0) == list(
        has_notice
    )


def test_shards_preserve_text_and_are_balanced(spark, tiny_tables):
    docs_pdf = read(tiny_tables, "documents").merge(
        queries.shuffled_shards(spark, tiny_tables).toPandas()
    )
    assert list(docs_pdf["text_crc32"]) == [
        zlib.crc32(text.encode()) for text in docs_pdf["text"]
    ]
    assert set(docs_pdf["shard"].value_counts()) == {len(docs_pdf) // 40}


def test_page_texts_exclude_markup_and_footers(spark, tiny_tables):
    pages_pdf = queries.page_texts(spark, tiny_tables).toPandas()
    assert (
        len(pages_pdf) == len(read(tiny_tables, "pages"))
        and pages_pdf["n_chars"].min() > 0
    )
    assert not pages_pdf["text"].str.contains("</|©|track").any()


def test_tokenization_round_trips_every_document(spark, tiny_tables):
    assert queries.token_ids(spark, tiny_tables).where("NOT round_trip").isEmpty()


def test_toxicity_auc_and_accuracy_on_holdout_set(spark, tables):
    scored_pdf = (
        read(tables, "labels")
        .merge(queries.toxicity_scores(spark, tables).toPandas())
        .query("held_out")
    )
    assert compute_roc_auc(scored_pdf["toxic"], scored_pdf["score"]) > 0.8
    assert (scored_pdf["toxic"] == scored_pdf["predicted"]).mean() > 0.92


def test_language_detection_accuracy_on_holdout_set(spark, tables):
    docs_pdf = (
        read(tables, "documents")
        .merge(queries.languages(spark, tables).toPandas())
        .query("held_out")
    )
    assert (docs_pdf["lang"] == docs_pdf["lang_pred"]).mean() > 0.98
