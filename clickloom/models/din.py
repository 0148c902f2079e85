"""Deep Interest Network (Zhou et al. 2018) with softmax attention over a single click history."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col

from clickloom.functions.history import PADDING_ID
from clickloom.models.architecture import Architecture, EmbeddingTableSpec, id_inputs
from clickloom.models.layers import (
    Layer,
    Networks,
    ForwardPass,
    ForwardResult,
    stack_layers,
    sum_by_group,
)
from clickloom.models.tensors import Tensor
from clickloom.operators.dictionary import FeatureDictionary
from clickloom.settings import storable


@storable
@dataclass(frozen=True)
class Interest:
    """A padded history column and a candidate column of the same id type, sharing the embedding table ``tensor``."""

    history: str
    candidate: str
    tensor: str
    width: int

    def table(self, spread: float) -> EmbeddingTableSpec:
        return EmbeddingTableSpec(
            self.tensor, self.width, (self.candidate, self.history), spread
        )


def interest_inputs(interests: tuple[Interest, ...]) -> dict[str, Column]:
    """Return the candidate and history input columns for the given interests."""
    return id_inputs(
        [interest.candidate for interest in interests],
        [interest.history for interest in interests],
    )


@storable
@dataclass(frozen=True)
class Din(Architecture):
    """An MLP over the candidate, pooled history and side features, with a per-item bias added to the logit.

    Attributes:
        item: the item history, which determines the padding mask.
        category: the category history, aligned by position with the item history.
        side_columns: the columns holding the ids and values of ``field_count`` sparse fields, and
            ``continuous_count`` continuous features.
    """

    item: Interest
    category: Interest
    field_count: int
    continuous_count: int
    side_columns: tuple[str, str, str] = (
        "feature_index",
        "feature_value",
        "continuous_value",
    )
    side_width: int = 4
    attention: tuple[int, ...] = (80, 40)
    hidden: tuple[int, ...] = (80, 40)
    spread: float = 0.05
    side_tensor: str = "side_features"
    bias_tensor: str = "item_bias"

    def sized_for(self, dictionary: FeatureDictionary) -> Din:
        return replace(self, field_count=len(dictionary.fields))

    def inputs(self) -> dict[str, Column]:
        id_column, *numeric_columns = self.side_columns
        numeric_inputs = {name: col(name) for name in numeric_columns}
        return (
            interest_inputs((self.item, self.category))
            | id_inputs(lists=[id_column])
            | numeric_inputs
        )

    def tables(self) -> list[EmbeddingTableSpec]:
        return [
            self.item.table(self.spread),
            self.category.table(self.spread),
            EmbeddingTableSpec(
                self.side_tensor, self.side_width, self.side_columns[:1], self.spread
            ),
            EmbeddingTableSpec(self.bias_tensor, 1, (self.item.candidate,)),
        ]

    def networks(self) -> Networks:
        width = self.item.width + self.category.width
        side_input_width = self.field_count * self.side_width + self.continuous_count
        return {
            "din_attention": (
                *stack_layers(4 * width, self.attention, "sigmoid"),
                Layer(self.attention[-1], 1, "linear"),
            ),
            "din_side": (Layer(side_input_width, width, "sigmoid", "after"),),
            "din_head": (
                *stack_layers(3 * width, self.hidden, "sigmoid", "after"),
                Layer(self.hidden[-1], 1, "linear", "after"),
            ),
        }

    def start(self, tensors: dict[str, Tensor], base_logit: float) -> None:
        tensors[f"din_head.{len(self.hidden) + 1}.beta"] = Tensor.of([base_logit])

    def logits(self, fwd: ForwardPass) -> ForwardResult:
        features, features_backward = fwd.join([self.attend(fwd)[1], self._side(fwd)])
        head, head_backward = fwd.network("din_head", features, dropout=True)
        bias, bias_backward = fwd.embed(
            self.bias_tensor, fwd.ids(self.item.candidate), 1
        )

        def backward(gradient: np.ndarray) -> None:
            bias_backward(gradient)
            features_backward(head_backward(gradient))

        return head + bias, backward

    def attend(self, fwd: ForwardPass) -> tuple[np.ndarray, ForwardResult]:
        """Return per-position attention weights, and the candidate embedding concatenated with the pooled history.

        Padding positions are skipped.
        """
        mask = fwd.ids(self.item.history) != PADDING_ID
        sample_idx = np.nonzero(mask)[0]
        interests = (self.item, self.category)
        candidate, candidate_backward = fwd.join(
            [fwd.embed(i.tensor, fwd.ids(i.candidate), i.width) for i in interests]
        )
        h, history_backward = fwd.join(
            [fwd.embed(i.tensor, fwd.ids(i.history)[mask], i.width) for i in interests]
        )
        q = candidate[sample_idx]
        temperature = h.shape[1] ** 0.5
        scores, scores_backward = fwd.network(
            "din_attention", np.hstack([q, h, q - h, q * h])
        )

        attention = np.full(mask.shape, np.finfo(fwd.dtype).min)
        attention[mask] = scores[:, 0] / temperature
        attention = np.exp(attention - attention.max(axis=1, keepdims=True)) * mask
        attention /= np.maximum(attention.sum(axis=1, keepdims=True), 1)
        weights = attention[mask][:, None]
        pooled = sum_by_group(sample_idx, weights * h, len(fwd))

        def backward(gradient: np.ndarray) -> None:
            grad_candidate, grad_pooled = np.hsplit(gradient, 2)
            grad_weighted = grad_pooled[sample_idx]
            grad_scores = (
                weights
                * (grad_weighted * (h - pooled[sample_idx])).sum(axis=1, keepdims=True)
                / temperature
            )
            grad_q, grad_h, grad_diff, grad_prod = np.hsplit(
                scores_backward(grad_scores), 4
            )
            history_backward(
                weights * grad_weighted + grad_h - grad_diff + grad_prod * q
            )
            candidate_backward(
                grad_candidate
                + sum_by_group(sample_idx, grad_q + grad_diff + grad_prod * h, len(fwd))
            )

        return attention, (np.hstack([candidate, pooled]), backward)

    def _side(self, fwd: ForwardPass) -> ForwardResult:
        id_column, value_column, continuous_column = self.side_columns
        embeddings, embeddings_backward = fwd.embed(
            self.side_tensor, fwd.ids(id_column), self.side_width
        )
        weights = fwd.numbers(value_column)[:, :, None]
        flat = (embeddings * weights).reshape(len(fwd), -1)
        side, side_backward = fwd.network(
            "din_side", np.hstack([flat, fwd.numbers(continuous_column)]), dropout=True
        )

        def backward(gradient: np.ndarray) -> None:
            embeddings_backward(
                side_backward(gradient)[:, : flat.shape[1]].reshape(embeddings.shape)
                * weights
            )

        return side, backward
