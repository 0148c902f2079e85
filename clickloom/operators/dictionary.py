"""Feature dictionary that maps field values to contiguous global ids."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, broadcast, col, expr, lit
from pyspark.sql.types import IntegralType

from clickloom.functions.missing import fill_missing_numeric
from clickloom.functions.quoting import identifier, text_literal
from clickloom.operators.lookup import (
    LookupTable,
    select_broadcast_tables,
    row_bytes,
    salted_join,
)
from clickloom.operators.ordering import add_row_numbers
from clickloom.operators.vocabulary import ABSENT_ID, vocabulary
from clickloom.runtime import checkpoint, create_small_dataframe
from clickloom.settings import storable

BUCKETED = "bucketed"
SPARSE = "sparse"
CONTINUOUS = "continuous"

# Maximum size of the broadcast table shared by the smallest fields.
_SHARED_LOOKUP_BYTES = 1 << 20

_ENTRY_SCHEMA = "feature_id bigint, field string, field_no int, field_value string, is_unknown boolean, entry_no bigint"

log = logging.getLogger(__name__)


@storable
@dataclass(frozen=True)
class Field:
    """The id range of one field. Bucketed and sparse fields reserve their last id for unknown values."""

    name: str
    kind: str
    first_id: int
    id_count: int
    size_bytes: int = 0

    @property
    def last_id(self) -> int:
        return self.first_id + self.id_count - 1


@dataclass(frozen=True)
class FeatureDictionary:
    """Ordered fields and a table with one row per id, where ``entry_no`` is the index within the field."""

    fields: tuple[Field, ...]
    entries: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession) -> FeatureDictionary:
        return cls((), create_small_dataframe(spark, [], _ENTRY_SCHEMA))

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        sparse: Sequence[str],
        continuous: Sequence[str] = (),
        bucketed: Mapping[str, int] | None = None,
    ) -> FeatureDictionary:
        """Assign id ranges to the bucketed, sparse and continuous fields, in that order.

        Sparse values are indexed in UTF-8 byte order, in parallel regardless of cardinality; only one count per
        field is collected to the driver. ``bucketed`` maps each bucketed field to its number of bucket ids.
        """
        vocab_df = (
            add_row_numbers(
                vocabulary(df, sparse), ["field"], ["field_value"], "entry_no"
            )
            if sparse
            else None
        )
        return cls._laid_out(
            df.sparkSession, vocab_df, sparse, continuous, bucketed or {}
        )

    @classmethod
    def published(cls, vocabularies: Mapping[str, DataFrame]) -> FeatureDictionary:
        """Build sparse fields from existing ``<field>_id``/value tables, keeping the lowest id of each value."""
        vocab_dfs = [
            table.select(
                lit(name).alias("field"),
                col(name).alias("field_value"),
                col(f"{name}_id").alias("id"),
            )
            for name, table in vocabularies.items()
        ]
        vocab_df = (
            reduce(DataFrame.union, vocab_dfs)
            .groupBy("field", "field_value")
            .agg(F.min("id").alias("entry_no"))
        )
        return cls._laid_out(
            vocab_df.sparkSession, checkpoint(vocab_df), list(vocabularies), (), {}
        )

    @classmethod
    def _laid_out(
        cls,
        spark: SparkSession,
        vocab_df: DataFrame | None,
        sparse: Sequence[str],
        continuous: Sequence[str],
        bucketed: Mapping[str, int],
    ) -> FeatureDictionary:
        sizes = _sizes_by_field(vocab_df) if sparse else {}
        layout = [
            *((name, BUCKETED, count, 0) for name, count in bucketed.items()),
            *((name, SPARSE, *sizes.get(name, (0, 0))) for name in sparse),
            *((name, CONTINUOUS, 0, 0) for name in continuous),
        ]
        fields, next_id = [], 0
        for name, kind, value_count, size_bytes in layout:
            fields.append(Field(name, kind, next_id, value_count + 1, size_bytes))
            next_id += value_count + 1
        if fields:
            log.info("the dictionary has %d ids in %d fields", next_id, len(fields))
        entries_df = create_small_dataframe(
            spark, _build_static_entries(fields), _ENTRY_SCHEMA
        ).coalesce(1)
        return cls(
            tuple(fields),
            (
                entries_df.unionByName(_build_value_entries(vocab_df, fields))
                if sparse
                else entries_df
            ),
        )

    @property
    def id_count(self) -> int:
        return sum(field.id_count for field in self.fields)

    def with_feature_index(
        self, df: DataFrame, output_col: str = "feature_index"
    ) -> DataFrame:
        """Add an array with one feature id per field. Bucketed columns must already hold their bucket index.

        Small sparse fields share one broadcast, larger ones are broadcast separately, and the rest use a shuffle join.
        """
        ids = expr(
            f"CAST(array({', '.join(map(_feature_id_sql, self.fields))}) AS array<bigint>)"
        )
        return self._with_sparse_ids(df).select(*df.columns, ids.alias(output_col))

    def with_value_ids(self, df: DataFrame) -> DataFrame:
        """Add ``<field>_id`` for each sparse field: the value's index within the field, or -1 if it is unknown."""
        ids = [
            expr(
                f"coalesce({_lookup_id_column(field)} - {field.first_id}, {ABSENT_ID})"
            ).alias(f"{field.name}_id")
            for field in self._sparse_fields
        ]
        return self._with_sparse_ids(df).select(*df.columns, *ids)

    @property
    def _sparse_fields(self) -> list[Field]:
        return [field for field in self.fields if field.kind == SPARSE]

    def _with_sparse_ids(self, df: DataFrame) -> DataFrame:
        key_fields = {f"_{field.name}_value": field for field in self._sparse_fields}
        key_exprs = [
            f"{identifier(field.name)} AS {identifier(key)}"
            for key, field in key_fields.items()
        ]
        filled_df = fill_missing_numeric(df.selectExpr("*", *key_exprs), key_fields)
        # Keep integer join keys numeric, which is much cheaper than casting every value to a string.
        types = {
            key: (
                "bigint"
                if isinstance(filled_df.schema[key].dataType, IntegralType)
                else "string"
            )
            for key in key_fields
        }
        keyed_df = filled_df.withColumns(
            {
                key: expr(f"CAST({identifier(key)} AS {types[key]})")
                for key in key_fields
            }
        )
        broadcast_keys = select_broadcast_tables(
            df.sparkSession,
            {key: field.size_bytes for key, field in key_fields.items()},
        )
        shuffle_lookups = [
            self._ids_by_value(f, key, types[key])
            for key, f in key_fields.items()
            if key not in broadcast_keys
        ]
        joined_df = (
            salted_join(keyed_df, *shuffle_lookups) if shuffle_lookups else keyed_df
        )
        shared_fields = {}
        for key, total_bytes in zip(
            broadcast_keys,
            accumulate(key_fields[key].size_bytes for key in broadcast_keys),
        ):
            if total_bytes <= _SHARED_LOOKUP_BYTES:
                shared_fields[key] = key_fields[key]
            else:
                joined_df = joined_df.join(
                    broadcast(
                        self._ids_by_value(key_fields[key], key, types[key]).table
                    ),
                    key,
                    "left",
                )
        return self._with_broadcast_ids(joined_df, shared_fields)

    def _with_broadcast_ids(
        self, df: DataFrame, key_fields: Mapping[str, Field]
    ) -> DataFrame:
        """Join the same table once per key column, so that Spark builds and broadcasts it only once."""
        entries_df = self.entries.where(
            col("field").isin([field.name for field in key_fields.values()])
        )
        ids_df = entries_df.selectExpr(
            "concat(field_no, ':', field_value)", "feature_id"
        )
        for key, field in key_fields.items():
            field_no = self.fields.index(field)
            lookup_df = broadcast(
                ids_df.toDF(f"_entry_{field_no}", f"_{field.name}_id")
            )
            df = df.join(
                lookup_df,
                expr(f"_entry_{field_no} = concat('{field_no}:', {identifier(key)})"),
                "left",
            )
        return df

    def _ids_by_value(self, field: Field, key: str, key_type: str) -> LookupTable:
        key_sql = f"try_cast(field_value AS {key_type})"
        # Keep only values that round-trip through the cast, so that '07' never matches 7.
        entries_df = self.entries.where(
            f"field = {text_literal(field.name)} AND string({key_sql}) = field_value"
        )
        lookup_df = entries_df.selectExpr(
            f"{key_sql} AS {identifier(key)}",
            f"feature_id AS {_lookup_id_column(field)}",
        )
        return LookupTable(lookup_df, [key], field.size_bytes)


def _sizes_by_field(vocab_df: DataFrame) -> dict[str, tuple[int, int]]:
    """Return each field's vocabulary size and lookup table size in bytes."""
    entry_bytes = row_bytes(vocab_df.select("field_value", "entry_no").schema)
    sizes_df = vocab_df.groupBy("field").agg(F.max("entry_no") + 1, F.sum(entry_bytes))
    return {
        field: (value_count, size_bytes)
        for field, value_count, size_bytes in sizes_df.collect()
    }


def _lookup_id_column(field: Field) -> str:
    return identifier(f"_{field.name}_id")


def _feature_id_sql(field: Field) -> str:
    if field.kind == SPARSE:
        return f"coalesce({_lookup_id_column(field)}, {field.last_id})"
    if field.kind == BUCKETED:
        return f"{identifier(field.name)} + {field.first_id}L"
    return str(field.first_id)


def _build_static_entries(fields: Sequence[Field]) -> list[tuple]:
    """Build the entries that depend only on the id layout: buckets, unknown ids and continuous fields."""
    entries = []
    for field_no, field in enumerate(fields):
        buckets = range(field.id_count - 1) if field.kind == BUCKETED else ()
        entries += [
            (field.first_id + bucket, field.name, field_no, str(bucket), False, bucket)
            for bucket in buckets
        ]
        entries.append(
            (
                field.last_id,
                field.name,
                field_no,
                None,
                field.kind != CONTINUOUS,
                field.id_count - 1,
            )
        )
    return entries


def _build_value_entries(vocab_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    field_no = (
        array_position(lit([field.name for field in fields]), col("field")) - 1
    ).cast("int")
    first_id = lit([field.first_id for field in fields])[field_no]
    return vocab_df.select(
        (first_id + col("entry_no")).alias("feature_id"),
        "field",
        field_no.alias("field_no"),
        "field_value",
        lit(False).alias("is_unknown"),
        "entry_no",
    )
