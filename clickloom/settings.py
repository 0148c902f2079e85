"""JSON serialization of the frozen feature and model dataclasses, for config files and saved models."""

from __future__ import annotations

import dataclasses
from typing import Any, TypeVar

_TYPE_KEY = "@type"
_CLASS_REGISTRY: dict[str, type] = {}

T = TypeVar("T")


def storable(cls: type[T]) -> type[T]:
    """Register a dataclass for deserialization. :func:`from_jsonable` only instantiates registered classes."""
    _CLASS_REGISTRY[cls.__name__] = cls
    return cls


def to_jsonable(value: Any) -> Any:
    """Recursively convert a value to JSON-serializable dicts, lists and scalars."""
    if dataclasses.is_dataclass(value):
        fields = {
            field.name: to_jsonable(getattr(value, field.name))
            for field in dataclasses.fields(value)
        }
        return {_TYPE_KEY: type(value).__name__, **fields}
    if isinstance(value, dict):
        return {key: to_jsonable(item) for key, item in value.items()}
    if isinstance(value, (list, tuple)):
        return [to_jsonable(item) for item in value]
    return value


def apply_overrides(base: Any, overrides: Any) -> Any:
    """Merge overrides into serialized settings. A dataclass keeps its other fields unless its type changes."""
    if not (
        isinstance(base, dict) and isinstance(overrides, dict) and _TYPE_KEY in base
    ):
        return overrides
    if overrides.get(_TYPE_KEY, base[_TYPE_KEY]) != base[_TYPE_KEY]:
        return overrides
    return base | {
        key: apply_overrides(base.get(key), override)
        for key, override in overrides.items()
    }


def from_jsonable(value: Any) -> Any:
    """Deserialize the output of :func:`to_jsonable`. Lists are converted to tuples."""
    if isinstance(value, list):
        return tuple(from_jsonable(item) for item in value)
    if not isinstance(value, dict):
        return value
    items = {
        key: from_jsonable(item) for key, item in value.items() if key != _TYPE_KEY
    }
    if _TYPE_KEY not in value:
        return items
    if value[_TYPE_KEY] not in _CLASS_REGISTRY:
        raise ValueError(
            f"unknown type {value[_TYPE_KEY]!r}; known types are {sorted(_CLASS_REGISTRY)}"
        )
    return _CLASS_REGISTRY[value[_TYPE_KEY]](**items)
