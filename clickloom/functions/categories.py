"""Categorical feature encodings that map raw columns to indices into a model's weights."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, nullif

from clickloom.functions.hashing import encode_cross_key, md5_bucket
from clickloom.functions.onehot import list_index
from clickloom.settings import storable


@storable
@dataclass(frozen=True)
class Listed:
    """A feature encoded as its index in a small vocabulary, or -1 if out of vocabulary.

    A numeric vocabulary also matches numeric strings.
    """

    column: str
    values: tuple

    @property
    def name(self) -> str:
        return f"{self.column}_index"

    @property
    def size(self) -> int:
        return len(self.values)

    def slot(self) -> Column:
        value = col(self.column)
        return list_index(
            value if isinstance(self.values[0], str) else value.try_cast("double"),
            self.values,
        )


@storable
@dataclass(frozen=True)
class Hashed:
    """A feature hashed into ``size`` buckets."""

    column: str
    size: int

    @property
    def name(self) -> str:
        return f"{self.column}_slot"

    def slot(self) -> Column:
        return md5_bucket(col(self.column), self.size)


@storable
@dataclass(frozen=True)
class Crossed:
    """A feature cross of raw columns or :class:`Listed` indices, hashed into ``size`` buckets."""

    parts: tuple[str | Listed, ...]
    size: int

    @property
    def name(self) -> str:
        return "_by_".join(
            part if isinstance(part, str) else part.name for part in self.parts
        )

    def slot(self) -> Column:
        values = [
            col(part) if isinstance(part, str) else part.slot() for part in self.parts
        ]
        return md5_bucket(encode_cross_key(values), self.size)


@storable
@dataclass(frozen=True)
class Indexed:
    """A column that already holds a vocabulary id, or -1. It has no fixed size, so it can only be embedded."""

    column: str

    @property
    def name(self) -> str:
        return f"{self.column}_slot"

    def slot(self) -> Column:
        return col(self.column)


CategoricalFeature = Listed | Hashed | Crossed | Indexed


@storable
@dataclass(frozen=True)
class Embedded:
    """A categorical feature mapped to ``width``-dimensional vectors in the embedding table ``tensor``."""

    tensor: str
    category: CategoricalFeature
    width: int = 1


def category_index_or_null(feature: CategoricalFeature) -> Column:
    """Return the feature's category index as a bigint, with -1 mapped to null."""
    return nullif(feature.slot().cast("bigint"), lit(-1))
