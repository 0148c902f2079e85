from __future__ import annotations

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from clickloom.llm.queries import get_tokenizer_path
from clickloom.llm.tokenization import decode
from tests.llm.corpora import (
    DOCS_SCHEMA,
    replace_random_words,
    generate_words,
    text,
    with_conflicting_columns,
)


@pytest.fixture
def write_tables(table, tmp_path):
    def write(docs, labels, benchmark_items) -> str:
        docs_df = with_conflicting_columns(
            table(DOCS_SCHEMA, *docs).withColumn("n_chars", length("text").cast("long"))
        )
        docs_df.write.parquet(f"{tmp_path}/documents.parquet")
        table("doc_id long, toxic int", *labels).write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        table("item_id long, text string", *benchmark_items).write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write


def test_each_stage_removes_only_its_injected_cases(spark, write_tables):
    # "zorgl" is a made-up word that stands in for an insult.
    toxic_docs = {
        i: text(generate_words(i, 40), ["zorgl"], generate_words(-i, 40))
        for i in range(100, 130)
    }
    clean_docs = {i: text(generate_words(i, 120)) for i in range(100)} | {
        300: None,
        301: "",
        None: text(generate_words("long", 50_000)),
    }
    benchmark_words = generate_words("item", 30)
    injected_docs = {
        200: clean_docs[1],
        201: text(replace_random_words(generate_words(2, 120), 0, 1)),
        202: text(generate_words(202, 70), generate_words(3, 120)[30:90]),
        203: text(generate_words(203, 70), benchmark_words[5:20]),
    }
    labels = [(doc_id, int(doc_id in toxic_docs)) for doc_id in range(125)]
    data_dir = write_tables(
        [*(clean_docs | toxic_docs | injected_docs).items(), (4, clean_docs[4])],
        labels,
        [(1, text(benchmark_words))],
    )
    decoded_rows = decode(
        corpus_pipeline.run(spark, data_dir), get_tokenizer_path()
    ).collect()
    assert dict(decoded_rows) == clean_docs | {
        202: text(generate_words(202, 70))
    } and len(decoded_rows) == len(dict(decoded_rows))


def test_stages_preserve_schema_on_empty_input(spark, write_tables):
    data_dir = write_tables([], [], [])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = [stage(spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES]
    assert all(result_df.isEmpty() for result_df in results)
    assert all(result_df.dtypes == docs_df.dtypes for result_df in results[:-1])
