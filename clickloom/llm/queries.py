"""Predefined corpus queries. Each takes a SparkSession and a directory of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from clickloom.llm import (
    decontamination,
    html_extraction,
    licenses,
    sharding,
    substring_dedup,
    tokenization,
)
from clickloom.llm.language_id import LanguageModel
from clickloom.llm.near_duplicates import NearDuplicateDetector
from clickloom.llm.nearest import VoronoiJoin, quantize
from clickloom.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel
from clickloom.sources.tables import read_table


def get_tokenizer_path() -> str:
    """Return the path of the SentencePiece model, based on the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licenses that each document matches as a whole or declares on a standalone line."""
    return licenses.scan_licenses(read_table(spark, sf_dir, "documents"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the ids of the matching items."""
    docs = read_table(spark, sf_dir, "documents")
    benchmark = read_table(spark, sf_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shuffle documents into 40 shards balanced by row count, returning each row's shard, slot, size and checksum."""
    return sharding.shuffle_into_shards(
        read_table(spark, sf_dir, "documents"), shards=40
    ).select(
        "doc_id",
        (octet_length(_text_or_empty()).cast("long") + 16).alias("size"),
        crc32(_text_or_empty().cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = html_extraction.extract_main_text(read_table(spark, sf_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbors of every 50th id by quantized inner product, excluding self-matches."""
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", quantize(col("embedding")).alias("vector")
    )
    return VoronoiJoin(k=5).search(vectors.where(col("vec_id") % 50 == 0), vectors)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs whose three-word shingles have Jaccard similarity >= 0.85."""
    return NearDuplicateDetector(shingle_words=3, threshold=0.85).groups(
        read_table(spark, sf_dir, "documents")
    )


def token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids and report whether they decode to the original text."""
    return tokenization.encode(
        read_table(spark, sf_dir, "documents"), get_tokenizer_path(), verify=True
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(1, folds=3)
    scores = ToxicityModel.fit(
        docs, read_table(spark, sf_dir, "labels").where(~held_out)
    ).score(docs)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language and flag low-confidence results, holding out a quarter from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(2, folds=4)
    predictions = LanguageModel.fit(docs.where(~held_out)).identify(docs)
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        col("closest").alias("lang_pred"),
        col("margin").alias("score"),
        (col("language") != col("closest")).alias("rejected"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate 20-word sequences, returning each document's word counts and a hash of its remaining words."""
    deduped = substring_dedup.deduplicate_substrings_with_stats(
        read_table(spark, sf_dir, "documents"), window=20
    )
    normalized_text = trim(
        regexp_replace(_text_or_empty(), r"[\t-\r ]{2,}|[\t-\r]", " ")
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))


def _in_fold(fold: int, folds: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)
