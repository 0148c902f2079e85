"""Specifications for a job's date range and the role of each column."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import col

from clickloom.settings import storable


@dataclass(frozen=True)
class Days:
    """An inclusive range of ``yyyyMMdd`` dates."""

    start: str
    end: str
    column: str = "dt"

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(f"start {self.start} lies after end {self.end}")

    def condition(self) -> Column:
        """Return a predicate on the raw date column, which allows partition pruning."""
        return col(self.column).between(self.start, self.end)


@storable
@dataclass(frozen=True)
class Cross:
    """A feature cross whose columns are hashed together into ``slots`` buckets."""

    columns: tuple[str, ...]
    slots: int

    def __post_init__(self) -> None:
        if not self.columns or isinstance(self.columns, str):
            raise ValueError(f"a cross needs a list of columns, not {self.columns!r}")
        if not isinstance(self.slots, int) or self.slots < 1:
            raise ValueError(f"a cross needs a positive slot count, not {self.slots!r}")

    @classmethod
    def parse(cls, config: Mapping) -> Cross:
        """Parse and validate a ``{"columns": [...], "slots": n}`` config entry."""
        if not isinstance(config, Mapping):
            raise ValueError(f"a cross needs 'columns' and 'slots', not {config!r}")
        columns = config.get("columns")
        return cls(
            tuple(columns) if isinstance(columns, list) else columns,
            config.get("slots"),
        )

    @property
    def name(self) -> str:
        return "hash_" + "_".join(self.columns)


@storable
@dataclass(frozen=True)
class FeatureSpec:
    """Column roles. Each preprocessing job uses the roles that its model supports.

    Attributes:
        continuous: numeric columns to scale or bucketize.
        categorical: integer or string columns to look up in a vocabulary or keep as they are.
        hashed: high-cardinality columns to hash, each with its number of hash buckets.
        crosses: feature crosses to hash.
        candidates: ID columns of the candidate item.
        histories: comma-separated IDs of earlier items, oldest first.
        history_length: number of most recent IDs to keep per history.
        extra: passthrough columns, such as a sample weight.
    """

    continuous: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()
    hashed: dict[str, int] = field(default_factory=dict)
    crosses: tuple[Cross, ...] = ()
    candidates: tuple[str, ...] = ()
    histories: tuple[str, ...] = ()
    history_length: int = 20
    extra: tuple[str, ...] = ()
    row_id: str = "trace_id"

    def __post_init__(self) -> None:
        assigned_columns = [
            *self.continuous,
            *self.categorical,
            *self.candidates,
            *self.histories,
        ]
        duplicates = sorted(
            {name for name in assigned_columns if assigned_columns.count(name) > 1}
        )
        if duplicates:
            raise ValueError(f"columns with more than one role: {duplicates}")

    @property
    def features(self) -> list[str]:
        cross_columns = [name for cross in self.crosses for name in cross.columns]
        names = [
            *self.categorical,
            *self.continuous,
            *self.hashed,
            *cross_columns,
            *self.candidates,
            *self.histories,
        ]
        return list(dict.fromkeys(names))

    @property
    def columns(self) -> list[str]:
        """All columns required from a sample scan."""
        return [self.row_id, "label", *self.features, *self.extra]
