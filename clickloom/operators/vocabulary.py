"""Vocabularies of categorical features.

Values are compared as exact strings, with integers formatted in decimal. Numeric nulls are treated as the regular
value -999, and null strings are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id, when

from clickloom.functions.missing import fill_missing_numeric
from clickloom.functions.quoting import identifier, text_literal
from clickloom.operators.lookup import LookupTable, lookup_join
from clickloom.operators.ordering import add_row_numbers

ABSENT_ID = -1

# Per-partition sketches are merged into this many groups before the final single-task merge.
_SKETCH_MERGE_GROUPS = 1000


def unpivot_fields(
    rows: DataFrame, fields: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``fields`` into ``(field, field_value)`` rows, so any number of fields can be processed in one scan."""
    strings_df = fill_missing_numeric(rows, fields).select(
        *id_cols, *[col(name).cast("string") for name in fields]
    )
    return strings_df.unpivot(list(id_cols), list(fields), "field", "field_value")


def vocabulary(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the distinct values of each field with their ``row_count``."""
    values = unpivot_fields(rows, fields).where(col("field_value").isNotNull())
    return values.groupBy("field", "field_value").agg(count("*").alias("row_count"))


def assign_value_ids(rows: DataFrame, field: str) -> DataFrame:
    """Assign a zero-based ``<field>_id`` to each distinct non-empty value, in UTF-8 byte order."""
    values = rows.select(col(field).cast("string")).where(col(field) != "").distinct()
    return add_row_numbers(values, [], [field], f"{field}_id").select(
        f"{field}_id", field
    )


def deduplicate_vocabulary(vocab_df: DataFrame, field: str) -> LookupTable:
    """Build the lookup table for :func:`index_values` from a stored vocabulary, keeping the lowest id per value."""
    return LookupTable(
        vocab_df.groupBy(field).agg(F.min(f"{field}_id").alias(f"{field}_id")), [field]
    ).measured()


def index_values(rows: DataFrame, id_lookup: LookupTable) -> DataFrame:
    """Add ``<field>_id`` from a :func:`deduplicate_vocabulary` lookup table, using -1 for unmatched values."""
    (field,) = id_lookup.key
    return lookup_join(rows, id_lookup).fillna(ABSENT_ID, [f"{field}_id"])


def estimate_id_counts(
    rows: DataFrame, fields: Sequence[str], precision: int = 15
) -> DataFrame:
    """Estimate the number of dictionary ids per field, using HyperLogLog sketches to avoid shuffling the values.

    A sketch has ``2 ** precision`` registers; the default gives ``id_count`` a standard error of 0.6%. The number of
    rows with a value, ``row_count``, is exact.
    """
    partial_aggs, final_aggs = [], []
    for i, name in enumerate(fields):
        # Hash values first, because the sketch ignores empty strings.
        hash_expr = (
            f"if({identifier(name)} IS NULL, NULL, xxhash64({identifier(name)}))"
        )
        partial_aggs += [
            f"count({hash_expr}) AS rows_{i}",
            f"hll_sketch_agg({hash_expr}, {precision}) AS sketch_{i}",
        ]
        # An unmerged sketch's estimate depends on insertion order. Union it with itself to make it order-independent.
        estimate = f"hll_sketch_estimate(hll_union(hll_union_agg(sketch_{i}), hll_union_agg(sketch_{i})))"
        counts = f"coalesce(sum(rows_{i}), 0) AS row_count, {estimate} + 1 AS id_count"
        final_aggs.append(f"struct({text_literal(name)} AS field, {counts})")
    return (
        fill_missing_numeric(rows, fields)
        .groupBy(spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .agg(*map(expr, partial_aggs))
        .selectExpr(f"array({', '.join(final_aggs)}) AS fields")
        .selectExpr("inline(fields)")
    )


def unknown_rates(
    rows: DataFrame, vocab_df: DataFrame, fields: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute out-of-vocabulary counts and rates against ``vocab_df``, per field and group.

    Rows are pre-aggregated by value, so a frequent value enters the join only once per group.
    """
    value_counts = (
        unpivot_fields(rows, fields, by).groupBy("field", "field_value", *by).count()
    )
    known_values = vocab_df.select("field", "field_value", lit(True).alias("is_known"))
    is_unknown = col("is_known").isNull()
    return (
        value_counts.join(known_values, ["field", "field_value"], "left")
        .groupBy("field", *by)
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_unknown, col("count")).otherwise(0)).alias("unknown_count"),
            count(when(is_unknown, col("field_value"))).alias("new_value_count"),
        )
        .withColumn("unknown_rate", col("unknown_count") / col("row_count"))
    )
