"""Fit the wide model to convergence as a regularized logistic regression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    from_json,
    lit,
    size,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from clickloom.functions.categories import Embedded
from clickloom.models.wide_deep import BIAS_TENSOR
from clickloom.operators.embeddings import wide_ids
from clickloom.runtime import checkpoint, create_small_dataframe
from clickloom.sources.samples import filter_labelled


def count_patterns(samples: DataFrame, wide_features: Sequence[Embedded]) -> DataFrame:
    """Return the ``count`` of labelled samples for each distinct pair of sparse ``features`` vector and label.

    This is the only scan of the samples. The counts fully determine the loss, and the number of patterns is bounded
    by the feature cardinalities, so the cost of the solver's iterations does not depend on the number of samples.
    """
    indices = wide_ids([feature.category for feature in wide_features]).alias("indices")
    patterns_df = (
        filter_labelled(samples)
        .groupBy(indices, col("label").cast("double").alias("label"))
        .count()
    )
    vector_size = sum(feature.category.size for feature in wide_features)
    ones = array_repeat(lit(1.0), size("indices"))
    # A JSON round trip is the only way to build a sparse ML vector with built-in functions.
    sparse = struct(
        lit(0).alias("type"),
        lit(vector_size).alias("size"),
        "indices",
        ones.alias("values"),
    )
    vector = from_json(
        to_json(struct(sparse.alias("features"))),
        StructType().add("features", VectorUDT()),
    )
    return checkpoint(
        patterns_df.select(vector["features"].alias("features"), "label", "count")
    )


def fit_wide(
    patterns_df: DataFrame,
    wide_features: Sequence[Embedded],
    l2: float,
    l1: float = 0.0,
) -> DataFrame:
    """Fit on the output of :func:`count_patterns` and return a ``coefficient`` per ``tensor`` and ``slot_no``.

    The objective is the mean log loss plus ``l2`` times half the sum of squared weights plus ``l1`` times the sum of
    absolute weights. The bias is not regularized and features are not standardized.
    """
    slots = [
        (feature.tensor, slot_no)
        for feature in wide_features
        for slot_no in range(feature.category.size)
    ]
    bias, coefficients = 0.0, [0.0] * len(slots)
    if not patterns_df.isEmpty():
        estimator = LogisticRegression(
            weightCol="count",
            regParam=l1 + l2,
            elasticNetParam=l1 / (l1 + l2) if l1 else 0.0,
            standardization=False,
            tol=1e-8,
            maxIter=2000,
        )
        model = estimator.fit(patterns_df)
        bias, coefficients = model.intercept, model.coefficients.toArray().tolist()
    rows = [
        (BIAS_TENSOR, 0, bias),
        *((*slot, coefficient) for slot, coefficient in zip(slots, coefficients)),
    ]
    return create_small_dataframe(
        patterns_df.sparkSession, rows, "tensor string, slot_no int, coefficient double"
    )
