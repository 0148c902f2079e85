"""Parse behaviour histories (comma-separated ids, oldest first) into fixed-length arrays.

Apply :func:`truncate_history`, :func:`split_tokens` and :func:`left_pad_ids` in that order. Store each step in its own
column so Spark evaluates it once, however often the next step references it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    concat,
    lit,
    size,
    split,
    substring_index,
    when,
)

PADDING_ID = 0

# Comma-separated ids of 1 to 18 ASCII digits, so each always fits in a bigint.
_ID_LIST_PATTERN = r"\A[0-9]{1,18}+(?:,[0-9]{1,18}+)*+\z"


def truncate_history(history: Column, max_length: int) -> Column:
    """Return the last ``max_length`` tokens as a string, or null for an empty history (null, '' or '0')."""
    return when(~history.isin("", "0"), substring_index(history, ",", -max_length))


def has_invalid_token(truncated_history: Column) -> Column:
    """Check whether a truncated history has an invalid id. Older tokens are never used, so they are not validated."""
    return coalesce(~truncated_history.rlike(_ID_LIST_PATTERN), lit(False))


def split_tokens(truncated_history: Column) -> Column:
    """Split a truncated history into an array, preserving empty tokens. Null becomes an empty array."""
    return coalesce(split(truncated_history, ","), array())


def left_pad_ids(tokens: Column, length: int) -> Column:
    """Cast the tokens to bigints and left-pad the array to ``length``. All tokens must be valid ids."""
    padding = array_repeat(lit(PADDING_ID), length - size(tokens))
    return concat(padding, tokens.cast("array<bigint>"))
