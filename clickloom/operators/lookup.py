"""Skew-resistant left joins to lookup tables."""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    FloatType,
    IntegerType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from clickloom.functions.quoting import identifier
from clickloom.runtime import checkpoint, run_concurrently

BROADCAST_SETTING = "spark.clickloom.broadcastBytes"
HOT_KEY_SETTING = "spark.clickloom.rowsPerKey"
DEFAULT_BROADCAST_BYTES = 64 << 20
DEFAULT_ROWS_PER_KEY = 100_000

# Caps the broadcast list of salted keys. Any further keys are joined unsalted, with the same result.
_MAX_SALTED_KEYS = 100_000
_ROW_OVERHEAD_BYTES = 16
_HASHABLE = (NumericType, StringType, BooleanType, DateType, TimestampType)

Name = TypeVar("Name", bound=Hashable)


@dataclass(frozen=True)
class LookupTable:
    """A table with at most one row per ``key``. Pass ``size_bytes`` if known to avoid an extra scan."""

    table: DataFrame
    key: Sequence[str]
    size_bytes: int | None = None

    def measured(self) -> LookupTable:
        """Return this table with ``size_bytes`` populated, so repeated lookups do not recompute it."""
        return (
            self
            if self.size_bytes is not None
            else replace(self, size_bytes=measure_bytes(self.table))
        )


def lookup_join(rows: DataFrame, *lookups: LookupTable) -> DataFrame:
    """Left join each lookup table to ``rows``. The added columns are null for null or unmatched keys.

    Tables whose combined size fits the broadcast threshold are broadcast to avoid a shuffle. The rest use a shuffle
    join with hot keys salted, and are joined first, while the rows are still narrow.
    """
    spark = rows.sparkSession
    if any(lookup.size_bytes is None for lookup in lookups):
        lookups = run_concurrently(spark, *(lookup.measured for lookup in lookups))
    broadcast_indices = select_broadcast_tables(
        spark, {i: lookup.size_bytes for i, lookup in enumerate(lookups)}
    )
    shuffle_lookups = [
        lookup for i, lookup in enumerate(lookups) if i not in broadcast_indices
    ]
    joined_df = salted_join(rows, *shuffle_lookups) if shuffle_lookups else rows
    for i in sorted(broadcast_indices):
        joined_df = joined_df.join(
            broadcast(lookups[i].table), list(lookups[i].key), "left"
        )
    return joined_df


def salted_join(rows: DataFrame, *lookups: LookupTable) -> DataFrame:
    """Like :func:`lookup_join`, but always use a salted shuffle join. One scan finds the hot keys for all tables.

    The salt is derived from a row's content and input partition, so it is stable across task retries. Only duplicate
    rows within the same partition always share a salt.
    """
    hot_keys_df = broadcast(_frequent_keys(rows, [lookup.key for lookup in lookups]))
    hashable_cols = [
        identifier(field.name)
        for field in rows.schema
        if isinstance(field.dataType, _HASHABLE)
    ]
    joined_df = rows.withColumn(
        "_draw", F.hash(lit(0), *hashable_cols).cast("bigint") + spark_partition_id()
    )

    def add_salt(df: DataFrame, key: Sequence[str], salt: Column) -> DataFrame:
        hashed_df = df.withColumn("_fingerprint", _fingerprint(df, key))
        return hashed_df.join(hot_keys_df, "_fingerprint", "left").select(
            *df.columns, salt.alias("_salt")
        )

    salt_count = coalesce("_salts", lit(1))
    for lookup in lookups:
        left_df = add_salt(joined_df, lookup.key, pmod("_draw", salt_count).cast("int"))
        right_df = add_salt(
            lookup.table, lookup.key, explode(sequence(lit(0), salt_count - 1))
        )
        joined_df = left_df.join(
            right_df.hint("merge"), [*lookup.key, "_salt"], "left"
        ).drop("_salt")
    return joined_df.drop("_draw")


def skewed_lookup_join(rows: DataFrame, lookup: LookupTable) -> DataFrame:
    """Like :func:`lookup_join`, but for input dominated by a few hot keys, such as the exploded ids of samples.

    If the table is too large to broadcast, its hot keys are joined separately, usually with a broadcast join.
    This scans ``rows`` a second time, but shuffles only the rows with cold keys.
    """
    lookup = lookup.measured()
    if select_broadcast_tables(rows.sparkSession, {"table": lookup.size_bytes}):
        return lookup_join(rows, lookup)
    hot_keys_df = broadcast(_frequent_keys(rows, [lookup.key]))

    def filter_by_hot_keys(df: DataFrame, how: str) -> DataFrame:
        return df.join(
            hot_keys_df, _fingerprint(df, lookup.key) == col("_fingerprint"), how
        )

    hot_df = lookup_join(
        filter_by_hot_keys(rows, "left_semi"),
        LookupTable(
            checkpoint(filter_by_hot_keys(lookup.table, "left_semi")), lookup.key
        ),
    )
    cold_df = filter_by_hot_keys(rows, "left_anti").join(
        lookup.table.hint("merge"), list(lookup.key), "left"
    )
    return hot_df.unionByName(cold_df)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def select_broadcast_tables(
    spark: SparkSession, sizes: Mapping[Name, int]
) -> list[Name]:
    """Select tables, smallest first, while their combined size in bytes fits the broadcast threshold."""
    threshold = get_broadcast_threshold(spark)
    names_by_size = sorted(sizes, key=lambda name: (sizes[name], name))
    return [
        name
        for name, total in zip(names_by_size, accumulate(map(sizes.get, names_by_size)))
        if total <= threshold
    ]


def measure_bytes(table: DataFrame) -> int:
    """Estimate the uncompressed size of a table in bytes."""
    return table.agg(F.sum(row_bytes(table.schema))).collect()[0][0] or 0


def measure_bytes_by(table: DataFrame, group_col: str) -> dict[str, int]:
    """Estimate the uncompressed size of each group in bytes. ``group_col`` should have low cardinality."""
    return dict(table.groupBy(group_col).agg(F.sum(row_bytes(table.schema))).collect())


def row_bytes(schema: StructType) -> Column:
    """Estimate the uncompressed size of a row of scalars, strings, structs, and arrays of numbers or numeric structs."""
    return expr(f"{_ROW_OVERHEAD_BYTES}L + {_row_size_sql(schema, prefix='')}")


def _row_size_sql(schema: StructType, prefix: str) -> str:
    terms = [str(8 * len(schema))]
    for field in schema:
        col_path = prefix + identifier(field.name)
        kind = field.dataType
        if isinstance(kind, (StringType, BinaryType)):
            terms.append(f"coalesce(octet_length({col_path}), 0)")
        elif isinstance(kind, ArrayType):
            terms.append(
                f"coalesce(array_size({col_path}), 0) * {_element_size_bytes(kind.elementType)}L"
            )
        elif isinstance(kind, StructType):
            terms.append(_row_size_sql(kind, f"{col_path}."))
    return " + ".join(terms)


def _element_size_bytes(kind: DataType) -> int:
    if isinstance(kind, StructType):
        return _ROW_OVERHEAD_BYTES + 8 * len(kind)
    return 4 if isinstance(kind, (FloatType, IntegerType)) else 8


def _fingerprint(df: DataFrame, key: Sequence[str]) -> Column:
    """Hash the join key's column names and values, so the hot key list stays small regardless of key length."""
    # An int on one side of a join must hash to the same value as a bigint on the other.
    is_integer = {
        name: isinstance(df.schema[name].dataType, IntegralType) for name in key
    }
    return xxhash64(
        lit(list(key)),
        *[col(name).cast("bigint") if is_integer[name] else name for name in key],
    )


def _frequent_keys(rows: DataFrame, keys: Sequence[Sequence[str]]) -> DataFrame:
    """Return the fingerprint and salt count of each key (including null) with too many rows for one task."""
    spark = rows.sparkSession
    rows_per_key = int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_ROWS_PER_KEY)))
    hot_keys_df = (
        rows.select(
            explode(array(*(_fingerprint(rows, key) for key in keys))).alias(
                "_fingerprint"
            )
        )
        .groupBy("_fingerprint")
        .agg(ceil(count("*") / rows_per_key).cast("int").alias("_salts"))
        .where(col("_salts") > 1)
        .orderBy(desc("_salts"))
        .limit(_MAX_SALTED_KEYS)
    )
    return spark.createDataFrame(hot_keys_df.toArrow())
