"""Queries that return the stored models' inputs, embeddings and pooled histories as DataFrames."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat

from clickloom.models import scoring
from clickloom.models.wide_din import WideDin
from clickloom.operators import embeddings
from clickloom.queries.rides import DEEPFM, DIN, WIDE_DEEP, WIDE_DIN
from clickloom.queries.stored import (
    WideDeepFeatures,
    load_stored_vectors,
    load_stored_weights,
)
from clickloom.runtime import spread
from clickloom.sources.tables import read_table


def assemble_wide_deep_inputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the wide-and-deep model's sparse wide input and dense deep input from raw impressions.

    ``wide_ids`` lists the active one-hot indices; ``deep_input`` holds the scaled amount and the place embedding.
    """
    encoded_df = WideDeepFeatures.load(spark, sf_dir).encode(
        spread(read_table(spark, sf_dir, "impressions"))
    )
    vectors = load_stored_vectors(
        spark, sf_dir, [feature.tensor for feature in WIDE_DEEP.embedded]
    )
    return WIDE_DEEP.assemble(encoded_df, vectors).select(
        "trace_id", "wide_ids", "deep_input"
    )


def assemble_wide_din_inputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the wide interest network's one-hot wide input and embedded deep input."""
    vectors = load_stored_vectors(
        spark, sf_dir, [feature.tensor for feature in WIDE_DIN.embedded]
    )
    return WIDE_DIN.assemble(_samples(spark, sf_dir), vectors).select(
        "sample_id", "wide_input", "deep_input"
    )


def embedding_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each impression to its stored goods embedding, category embedding and goods bias.

    Null and unmatched ids get zeros, so no impressions are dropped.
    """
    impressions = read_table(spark, sf_dir, "impressions").select(
        "trace_id", "goods_id", "cate_id"
    )
    joined_df = _with_din_vectors(impressions, sf_dir, "goods_bias")
    return joined_df.select(
        *impressions.columns, "goods_vector", "cate_vector", "goods_bias"
    )


def sequence_embedding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Concatenate the goods and category embeddings for each candidate and each non-padding history position.

    Position 0 is the candidate. Candidates and histories share embedding tables so their vectors are comparable.
    """
    history_cols = {
        feature.candidate: feature.history for feature in (DIN.item, DIN.category)
    }
    exploded_df = embeddings.explode_sequences(
        _samples(spark, sf_dir), ["sample_id"], history_cols
    )
    embedding_col = concat("goods_vector", "cate_vector").alias("embedded")
    return _with_din_vectors(exploded_df, sf_dir).select(
        *exploded_df.columns, embedding_col
    )


def masked_sum_pool(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum-pool the embeddings of each sample's clicked goods, masking out padding.

    This is the baseline that attention pooling replaces: the result does not depend on the candidate.
    """
    vectors = (
        read_table(spark, sf_dir, "goods_vectors")
        .select("goods_id", "din_vector")
        .toDF("id", "vector")
    )
    return embeddings.masked_sum_pool(
        _samples(spark, sf_dir), "sample_id", "hist_goods", vectors, DIN.item.width
    )


def fm_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the stored factorization machine's linear and pairwise terms for each sample.

    The pairwise term sums the dot products of all field pairs without materializing the pairs.
    """
    fm_params = read_table(spark, sf_dir, "feature_vectors").select(
        "feature_id", "fm_weight", "fm_vector"
    )
    vectors = fm_params.toDF("id", "weight", "vector")
    return embeddings.fm_terms(
        _samples(spark, sf_dir), "sample_id", vectors, DEEPFM.width
    )


def weighted_embedding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the flattened, value-weighted embedding input for DeepFM's deep network."""
    weights = load_stored_weights(spark, sf_dir, [DEEPFM.tensor], networks=[])
    return scoring.weighted_embedding(
        _samples(spark, sf_dir), ["sample_id"], weights, DEEPFM
    )


def attention_softmax(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pool each click history with softmax attention conditioned on the candidate.

    Weights sum to 1 over the non-padding positions. Padding has zero weight, and an empty history pools to zeros.
    """
    weights = load_stored_weights(
        spark, sf_dir, [DIN.item.tensor, DIN.category.tensor], ["din_attention"]
    )
    return scoring.softmax_attention(
        _samples(spark, sf_dir), ["sample_id"], weights, DIN
    )


def attention_sigmoid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pool each clicked-goods history with independent sigmoid gates and append the candidate embedding.

    The gates are not normalised, so a long history of related goods gives a larger-magnitude vector than a short one.
    """
    pooled_df = _compute_gated_interests(
        spark,
        sf_dir,
        replace(WIDE_DIN, interests=WIDE_DIN.interests[:1]),
        with_gates=True,
    )
    return pooled_df.select("sample_id", "gates", col("interests").alias("interest"))


def multi_interest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each sample's full interest vector from its clicked and non-clicked goods and categories."""
    return _compute_gated_interests(spark, sf_dir, WIDE_DIN, with_gates=False)


def _samples(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(read_table(spark, sf_dir, "encoded_samples"))


def _with_din_vectors(
    rows: DataFrame, sf_dir: str, *extra_goods_cols: str
) -> DataFrame:
    goods_df, categories_df = (
        read_table(rows.sparkSession, sf_dir, name)
        for name in ("goods_vectors", "cate_vectors")
    )
    goods_df = goods_df.withColumnsRenamed(
        {"din_vector": "goods_vector", "bias": "goods_bias"}
    )
    embedding_tables = {
        "goods_id": goods_df.select("goods_id", "goods_vector", *extra_goods_cols),
        "cate_id": categories_df.select(
            "cate_id", col("din_vector").alias("cate_vector")
        ),
    }
    embedding_dims = {"goods_vector": DIN.item.width, "cate_vector": DIN.category.width}
    return embeddings.embedding_lookup(rows, embedding_tables, embedding_dims)


def _compute_gated_interests(
    spark: SparkSession, sf_dir: str, model: WideDin, with_gates: bool
) -> DataFrame:
    tensors = [interest.tensor for interest in model.interests]
    weights = load_stored_weights(
        spark,
        sf_dir,
        tensors,
        [f"gate_{interest.history}" for interest in model.interests],
    )
    return scoring.gated_interests(
        _samples(spark, sf_dir), ["sample_id"], weights, model, with_gates
    )
