"""Wide & Deep (Cheng et al. 2016): a linear model for memorization plus a deep network for generalization."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, exp, lit

from clickloom.functions.categories import Embedded, Indexed, category_index_or_null
from clickloom.models.architecture import Architecture, EmbeddingTableSpec
from clickloom.models.layers import (
    Layer,
    Networks,
    ForwardPass,
    ForwardResult,
    stack_layers,
)
from clickloom.models.tensors import Tensor
from clickloom.operators.embeddings import embed_categories, wide_ids
from clickloom.settings import storable

BIAS_TENSOR = "wide_bias"
MODEL_TYPES = ("wide", "deep", "wide_deep")

# The bias is modeled as the weight of a categorical feature whose index is always 0.
_BIAS = Embedded(BIAS_TENSOR, Indexed("bias"))


@storable
@dataclass(frozen=True)
class WideDeep(Architecture):
    """The logit sums a bias, one weight per ``wide`` feature, and a ReLU MLP over ``numeric`` and ``embedded``."""

    wide: tuple[Embedded, ...] = ()
    numeric: tuple[str, ...] = ()
    embedded: tuple[Embedded, ...] = ()
    hidden: tuple[int, ...] = (100, 80, 30)
    spread: float = 0.05

    def form(self, model_type: str) -> WideDeep:
        """Return a copy with only the 'wide' component, only the 'deep' component, or both ('wide_deep')."""
        if model_type not in MODEL_TYPES:
            raise ValueError(
                f"unknown model type {model_type!r}; choose one of {MODEL_TYPES}"
            )
        return replace(
            self,
            **{"wide": {"numeric": (), "embedded": ()}, "deep": {"wide": ()}}.get(
                model_type, {}
            ),
        )

    def inputs(self) -> dict[str, Column]:
        inputs = {
            feature.category.name: category_index_or_null(feature.category)
            for feature in (*self.wide, *self.embedded)
        }
        if self.wide:
            inputs[_BIAS.category.name] = lit(0).cast("bigint")
        return inputs | {name: col(name).cast("double") for name in self.numeric}

    def tables(self) -> list[EmbeddingTableSpec]:
        wide_specs = [
            EmbeddingTableSpec(term.tensor, 1, (term.category.name,), is_wide=True)
            for term in self._linear_terms
        ]
        return wide_specs + category_tables(self.embedded, self.spread)

    def networks(self) -> Networks:
        width = len(self.numeric) + sum(feature.width for feature in self.embedded)
        if not width:
            return {}
        return {
            "wd_deep": (
                *stack_layers(width, self.hidden, "relu"),
                Layer((width, *self.hidden)[-1], 1, "linear"),
            )
        }

    def start(self, tensors: dict[str, Tensor], base_logit: float) -> None:
        tensors[
            BIAS_TENSOR if self.wide else f"wd_deep.{len(self.hidden) + 1}.bias"
        ] = Tensor.of([base_logit])

    def logits(self, forward: ForwardPass) -> ForwardResult:
        terms, terms_backward = concat_embeddings(forward, self._linear_terms)
        wide = terms.sum(axis=1, keepdims=True)
        if not (self.numeric or self.embedded):
            return wide, lambda gradient: terms_backward(
                np.broadcast_to(gradient, terms.shape)
            )
        embeddings, embeddings_backward = concat_embeddings(forward, self.embedded)
        deep, deep_backward = forward.network(
            "wd_deep",
            np.hstack([*map(forward.numbers, self.numeric), embeddings]),
            dropout=True,
        )

        def backward(gradient: np.ndarray) -> None:
            terms_backward(np.broadcast_to(gradient, terms.shape))
            embeddings_backward(deep_backward(gradient)[:, len(self.numeric) :])

        return wide + deep, backward

    def assemble(self, df: DataFrame, embeddings_df: DataFrame) -> DataFrame:
        """Add the model's inputs as columns: the sparse ``wide_ids`` and the dense ``deep_input``."""
        numeric_values = array(*self.numeric).cast("array<double>")
        return embed_categories(
            df, self.embedded, embeddings_df, "deep_input"
        ).withColumns(
            {
                "wide_ids": wide_ids([feature.category for feature in self.wide]),
                "deep_input": concat(
                    numeric_values, col("deep_input").cast("array<double>")
                ),
            }
        )

    def score_wide(self, df: DataFrame, embeddings_df: DataFrame) -> DataFrame:
        """Add the ``probability`` predicted by the wide component alone, using only joins."""
        bias = embeddings_df.where(
            (col("tensor") == BIAS_TENSOR) & (col("row_id") == 0)
        ).first()
        terms_df = embed_categories(df, self.wide, embeddings_df, "terms")
        logit = sum(
            (col("terms")[i] for i in range(len(self.wide))),
            lit(bias.weights[0] if bias else 0.0),
        )
        return terms_df.select(
            *df.columns, (1.0 / (1.0 + exp(-logit))).alias("probability")
        )

    @property
    def _linear_terms(self) -> tuple[Embedded, ...]:
        return (_BIAS, *self.wide) if self.wide else ()


def category_tables(
    features: tuple[Embedded, ...], init_scale: float
) -> list[EmbeddingTableSpec]:
    """Return the specs of the embedding tables read by :func:`concat_embeddings`."""
    return [
        EmbeddingTableSpec(
            feature.tensor, feature.width, (feature.category.name,), init_scale
        )
        for feature in features
    ]


def concat_embeddings(
    forward: ForwardPass, features: tuple[Embedded, ...]
) -> ForwardResult:
    """Look up and concatenate the embeddings of the given features."""
    return forward.join(
        [
            forward.embed(f.tensor, forward.ids(f.category.name), f.width)
            for f in features
        ]
    )
