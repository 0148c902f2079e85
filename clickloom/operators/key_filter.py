"""Pre-filtering of wide rows before a shuffle, against a key set that may be too large to broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, coalesce, col, expr, lit

from clickloom.functions.quoting import identifier
from clickloom.operators.lookup import get_broadcast_threshold
from clickloom.runtime import store

_WORD_BYTES = 64


class KeyBloomFilter:
    """A blocked Bloom filter (Putze et al. 2007) over ``keys_df``, stored as a table within the broadcast threshold.

    Each key sets four bits of one 64-bit word. More keys raise the false positive rate but never cause false negatives.
    """

    def __init__(self, keys_df: DataFrame) -> None:
        word_count = max(
            1, get_broadcast_threshold(keys_df.sparkSession) // _WORD_BYTES
        )
        hash_sql = f"xxhash64({', '.join(map(identifier, keys_df.columns))})"
        self._word_no = expr(f"pmod({hash_sql} >> 24, {word_count})")
        self._bits = expr(
            " | ".join(
                f"(1L << int(({hash_sql} >> {shift}) & 63))"
                for shift in range(0, 24, 6)
            )
        )
        words_df = keys_df.groupBy(self._word_no.alias("_word_no")).agg(
            bit_or(self._bits).alias("_word")
        )
        self._words = broadcast(store(words_df, "key-filter"))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches. Key types must match those of ``keys_df``."""
        joined_df = df.join(self._words, self._word_no == col("_word_no"), "left")
        might_match = coalesce("_word", lit(0)).bitwiseAND(self._bits) == self._bits
        return joined_df.where(might_match).drop("_word_no", "_word"), joined_df.where(
            ~might_match
        ).drop("_word_no", "_word")
