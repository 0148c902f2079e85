"""Clean and tokenize a corpus: drop toxic documents, near-duplicates, repeated passages and benchmark contamination.

Each stage takes a SparkSession, the documents returned by the previous stage, and the input table directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.llm import decontamination, substring_dedup, tokenization
from clickloom.llm.near_duplicates import NearDuplicateDetector
from clickloom.llm.queries import get_tokenizer_path
from clickloom.llm.toxicity import ToxicityModel
from clickloom.runtime import store
from clickloom.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled data in ``sf_dir``. Empty documents are kept."""
    model = ToxicityModel.fit(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return model.drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, and all rows with no words or a null id."""
    return NearDuplicateDetector(shingle_words=5, threshold=0.8).drop(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen 20-word spans and drop documents that lose all words. Already empty documents are kept."""
    return substring_dedup.deduplicate_substrings(docs, window=20)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a 10-word span of a benchmark item or an entire shorter item. Keep empty documents."""
    return decontamination.decontaminate(
        docs, read_table(spark, sf_dir, "benchmark"), window=10
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return doc_id, token_ids and n_tokens for each document. Null text yields null token_ids."""
    return tokenization.encode(docs, get_tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
