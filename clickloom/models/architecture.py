"""What scoring and training need to know about a kind of model."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import expr

from clickloom.functions.quoting import identifier
from clickloom.models.layers import Networks, ForwardPass, ForwardResult
from clickloom.models.tensors import Tensor
from clickloom.operators.dictionary import FeatureDictionary


@dataclass(frozen=True)
class EmbeddingTableSpec:
    """A tensor with one row per id.

    Attributes:
        inputs: the inputs whose ids are looked up in it.
        spread: a row that training meets for the first time starts uniformly within plus or minus this.
        is_wide: whether it belongs to a linear part, which may have an optimizer of its own.
        linear_width: how many of a row's first numbers are linear weights rather than an embedding.
    """

    name: str
    width: int
    inputs: tuple[str, ...]
    spread: float = 0.0
    is_wide: bool = False
    linear_width: int = 0


class Architecture(ABC):
    """The wiring of a click model, without weights."""

    @abstractmethod
    def inputs(self) -> dict[str, Column]:
        """The expressions over a sample that the model reads; ids are bigints or lists of them."""

    @abstractmethod
    def tables(self) -> list[EmbeddingTableSpec]:
        """The model's id tables."""

    @abstractmethod
    def networks(self) -> Networks:
        """The layers of each dense network in a fresh model."""

    @abstractmethod
    def start(self, tensors: dict[str, Tensor], base_logit: float) -> None:
        """Adjust freshly drawn tensors so that the untrained model predicts about the base click rate."""

    @abstractmethod
    def logits(self, run: ForwardPass) -> ForwardResult:
        """A column of one logit per sample, and the way back for its gradient."""

    def sized_for(self, dictionary: FeatureDictionary) -> Self:
        """This architecture with the numbers of ids and fields of a fitted dictionary, if it depends on them."""
        return self


def id_inputs(
    scalars: Iterable[str] = (), lists: Iterable[str] = ()
) -> dict[str, Column]:
    """Inputs for columns that already hold ids."""
    types = dict.fromkeys(scalars, "bigint") | dict.fromkeys(lists, "array<bigint>")
    return {
        name: expr(f"CAST({identifier(name)} AS {id_type})")
        for name, id_type in types.items()
    }
