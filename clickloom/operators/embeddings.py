"""Embedding lookups, pooling and factorization machine terms as joins and aggregates, entirely inside the JVM.

Null and unmatched ids resolve to zeros.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    explode_outer,
    inline_outer,
    lit,
    posexplode,
)

from clickloom.functions.categories import (
    CategoricalFeature,
    Embedded,
    category_index_or_null,
)
from clickloom.functions.history import PADDING_ID
from clickloom.functions.onehot import onehot_or_zeros, zeros
from clickloom.operators.lookup import (
    LookupTable,
    lookup_join,
    skewed_lookup_join,
    measure_bytes_by,
)


def embedding_lookup(
    df: DataFrame, tables: Mapping[str, DataFrame], widths: Mapping[str, int]
) -> DataFrame:
    """Left join each embedding table to ``df``. ``tables`` maps each join key to its table.

    ``widths`` gives the width of each vector column; the other columns are scalars.
    """
    fields = [
        field
        for key, table in tables.items()
        for field in table.schema
        if field.name != key
    ]
    defaults = {
        f.name: (zeros(widths[f.name]) if f.name in widths else lit(0)).cast(f.dataType)
        for f in fields
    }
    joined_df = lookup_join(
        df, *[LookupTable(table, [key]) for key, table in tables.items()]
    )
    return joined_df.select(
        *df.columns,
        *[coalesce(name, default).alias(name) for name, default in defaults.items()],
    )


def explode_sequences(
    samples: DataFrame, keep_cols: Sequence[str], histories: Mapping[str, str]
) -> DataFrame:
    """Explode each sample into one row for the candidate (``position_no`` 0) and one per non-padding history position.

    ``histories`` maps each candidate column to its history column; the first determines the padding mask. Dropping
    padding here keeps its very frequent id from skewing downstream joins.
    """
    sequences = [
        concat(array(candidate), history).alias(candidate)
        for candidate, history in histories.items()
    ]
    exploded_df = samples.select(
        *keep_cols, posexplode(arrays_zip(*sequences)).alias("position_no", "ids")
    )
    is_not_padding = (col("position_no") == 0) | (
        col(next(iter(histories))) != PADDING_ID
    )
    return exploded_df.select(*keep_cols, "position_no", "ids.*").where(is_not_padding)


def masked_sum_pool(
    samples: DataFrame, key: str, history_col: str, embeddings_df: DataFrame, width: int
) -> DataFrame:
    """Count each sample's non-padding history positions and sum their embeddings from an ``(id, vector)`` table."""
    exploded_df = samples.select(
        key, explode_outer(array_remove(history_col, PADDING_ID)).alias("id")
    )
    sums = [coalesce(F.sum(col("vector")[i]), lit(0.0)) for i in range(width)]
    return (
        skewed_lookup_join(exploded_df, LookupTable(embeddings_df, ["id"]))
        .groupBy(key)
        .agg(
            count("id").cast("int").alias("position_count"),
            array(*sums).alias("pooled"),
        )
    )


def fm_terms(
    samples: DataFrame, key: str, embeddings_df: DataFrame, width: int
) -> DataFrame:
    """Compute the first- and second-order terms of each index/value sample from an ``(id, weight, vector)`` table.

    Avoids materializing pairs by computing ``0.5 * (squared sum - sum of squares)`` over the field vectors.
    """
    fields_df = samples.select(
        key,
        inline_outer(arrays_zip("feature_index", "feature_value")).alias("id", "value"),
    )
    value = col("value").cast("double")
    factors = [col("vector")[i] * value for i in range(width)]
    squared_sum = reduce(add, [F.sum(factor) * F.sum(factor) for factor in factors])
    sum_of_squares = F.sum(reduce(add, [factor * factor for factor in factors]))
    return (
        skewed_lookup_join(fields_df, LookupTable(embeddings_df, ["id"]))
        .groupBy(key)
        .agg(
            coalesce(F.sum(col("weight") * value), lit(0.0)).alias("first_order"),
            coalesce(0.5 * (squared_sum - sum_of_squares), lit(0.0)).alias(
                "second_order"
            ),
        )
    )


def embed_categories(
    df: DataFrame,
    features: Sequence[Embedded],
    embeddings_df: DataFrame,
    output_col: str,
) -> DataFrame:
    """Add the features' embeddings, concatenated in order, from a ``(tensor, row_id, weights)`` table."""
    selected_df = embeddings_df.where(
        col("tensor").isin([feature.tensor for feature in features])
    )
    sizes = measure_bytes_by(selected_df, "tensor")
    indices, lookups, vectors = {}, [], []
    for i, feature in enumerate(features):
        index_col = f"_slot_{i}"
        vector_col = f"_vector_{i}"
        indices[index_col] = category_index_or_null(feature.category)
        table = (
            embeddings_df.where(col("tensor") == feature.tensor)
            .select("row_id", "weights")
            .toDF(index_col, vector_col)
        )
        lookups.append(LookupTable(table, [index_col], sizes.get(feature.tensor, 0)))
        vectors.append(coalesce(vector_col, zeros(feature.width)))
    return lookup_join(df.withColumns(indices), *lookups).select(
        *df.columns, concat(*vectors).alias(output_col)
    )


def encode_wide_one_hot(categories: Sequence[CategoricalFeature]) -> Column:
    """One-hot encode the categorical features and concatenate the vectors in order."""
    return concat(
        *[onehot_or_zeros(category.slot(), category.size) for category in categories]
    )


def wide_ids(categories: Sequence[CategoricalFeature]) -> Column:
    """Return the non-zero indices of :func:`encode_wide_one_hot`, for inputs too wide for a dense vector."""
    offsets = accumulate((category.size for category in categories), initial=0)
    ids = [
        (category_index_or_null(category) + offset).cast("int")
        for category, offset in zip(categories, offsets)
    ]
    return array_compact(array(*ids))
