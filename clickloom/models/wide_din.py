"""Deep Interest Network with a wide component and sigmoid attention over clicked and non-clicked histories."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame

from clickloom.functions.categories import (
    CategoricalFeature,
    Embedded,
    category_index_or_null,
)
from clickloom.functions.history import PADDING_ID
from clickloom.models.architecture import Architecture, EmbeddingTableSpec
from clickloom.models.din import Interest, interest_inputs
from clickloom.models.layers import (
    Layer,
    Networks,
    ForwardPass,
    ForwardResult,
    stack_layers,
    sum_by_group,
)
from clickloom.models.tensors import Tensor
from clickloom.models.wide_deep import category_tables, concat_embeddings
from clickloom.operators.embeddings import embed_categories, encode_wide_one_hot
from clickloom.settings import storable


@storable
@dataclass(frozen=True)
class WideDin(Architecture):
    """An MLP over ``embedded`` and attention-pooled ``interests``; one-hot ``wide`` features feed the output layer.

    Attention weights are not normalized, so the pooled vector preserves the intensity of the interest.
    """

    wide: tuple[CategoricalFeature, ...]
    embedded: tuple[Embedded, ...]
    interests: tuple[Interest, ...] = ()
    gate: tuple[int, ...] = (32, 16)
    hidden: tuple[int, ...] = (128, 80, 40)
    spread: float = 0.05

    def without_attention(self) -> WideDin:
        """Return a copy without history features, for use as a baseline or fallback."""
        return replace(self, interests=())

    def inputs(self) -> dict[str, Column]:
        categories = dict.fromkeys(
            [*self.wide, *(feature.category for feature in self.embedded)]
        )
        return {
            category.name: category_index_or_null(category) for category in categories
        } | interest_inputs(self.interests)

    def tables(self) -> list[EmbeddingTableSpec]:
        return category_tables(self.embedded, self.spread) + [
            interest.table(self.spread) for interest in self.interests
        ]

    def networks(self) -> Networks:
        deep_width = sum(feature.width for feature in self.embedded) + sum(
            2 * interest.width for interest in self.interests
        )
        networks = {
            self._deep: stack_layers(deep_width, self.hidden, "relu", "before"),
            self._output: (
                Layer(
                    self.hidden[-1] + sum(category.size for category in self.wide),
                    1,
                    "sigmoid",
                ),
            ),
        }
        for interest in self.interests:
            layers = stack_layers(4 * interest.width, self.gate, "relu", "before")
            networks[f"gate_{interest.history}"] = (
                *layers,
                Layer(self.gate[-1], 1, "sigmoid"),
            )
        return networks

    def start(self, tensors: dict[str, Tensor], base_logit: float) -> None:
        tensors[f"{self._output}.1.kernel"].weights[:] = 0.0
        tensors[f"{self._output}.1.bias"] = Tensor.of([base_logit])

    def logits(self, forward: ForwardPass) -> ForwardResult:
        parts = [
            concat_embeddings(forward, self.embedded),
            *(self.attend(forward, interest)[1] for interest in self.interests),
        ]
        deep_input, input_backward = forward.join(parts)
        deep, deep_backward = forward.network(self._deep, deep_input, dropout=True)
        wide = [
            forward.ids(category.name)[:, None] == np.arange(category.size)
            for category in self.wide
        ]
        logits, output_backward = forward.network(
            self._output, np.hstack([deep, *wide]), as_logit=True
        )
        return logits, lambda gradient: input_backward(
            deep_backward(output_backward(gradient)[:, : deep.shape[1]])
        )

    def attend(
        self, forward: ForwardPass, interest: Interest
    ) -> tuple[np.ndarray, ForwardResult]:
        """Return the attention weights, and the weighted history sum concatenated with the candidate embedding.

        Padding positions are skipped and get a weight of zero.
        """
        ids = forward.ids(interest.history)
        mask = ids != PADDING_ID
        sample_idx = np.nonzero(mask)[0]
        candidate, candidate_backward = forward.embed(
            interest.tensor, forward.ids(interest.candidate), interest.width
        )
        h, history_backward = forward.embed(interest.tensor, ids[mask], interest.width)
        q = candidate[sample_idx]
        scores, gate_backward = forward.network(
            f"gate_{interest.history}", np.hstack([h, h - q, q, q * h])
        )
        attention_weights = np.zeros(mask.shape, forward.dtype)
        attention_weights[mask] = scores[:, 0]

        def backward(gradient: np.ndarray) -> None:
            grad_pooled, grad_candidate = np.hsplit(gradient, 2)
            grad_weighted = grad_pooled[sample_idx]
            grad_h, grad_diff, grad_q, grad_prod = np.hsplit(
                gate_backward((grad_weighted * h).sum(axis=1, keepdims=True)), 4
            )
            history_backward(
                scores * grad_weighted + grad_h + grad_diff + grad_prod * q
            )
            candidate_backward(
                grad_candidate
                + sum_by_group(
                    sample_idx, grad_q - grad_diff + grad_prod * h, len(forward)
                )
            )

        return attention_weights, (
            np.hstack([sum_by_group(sample_idx, scores * h, len(forward)), candidate]),
            backward,
        )

    def assemble(self, df: DataFrame, embeddings_df: DataFrame) -> DataFrame:
        """Add the non-history inputs as columns: ``wide_input`` and ``deep_input``."""
        embedded_df = embed_categories(df, self.embedded, embeddings_df, "deep_input")
        return embedded_df.withColumn("wide_input", encode_wide_one_hot(self.wide))

    @property
    def _deep(self) -> str:
        return "wdin_deep" if self.interests else "plain_deep"

    @property
    def _output(self) -> str:
        return "wdin_out" if self.interests else "plain_out"
