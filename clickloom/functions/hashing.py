"""Feature hashing based only on a value's string form, so buckets match across training, test and serving."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    conv,
    lit,
    md5,
    octet_length,
    pmod,
    substring,
    xxhash64,
)

NULL_TOKEN = "None"


def hash_feature(value: Column, num_buckets: int) -> Column:
    """Hash a value to a bucket in 1..num_buckets, reserving 0 for padding. Null is hashed as the string 'None'."""
    text = coalesce(value.cast("string"), lit(NULL_TOKEN))
    return pmod(xxhash64(text), lit(num_buckets)) + 1


def hash_cross(values: list[Column], num_buckets: int) -> Column:
    """Join the non-null values with '_' and hash the result to a bucket in 1..num_buckets."""
    return hash_feature(
        concat_ws("_", *[value.cast("string") for value in values]), num_buckets
    )


def md5_bucket(value: Column, num_buckets: int) -> Column:
    """Return a value's zero-based bucket: the first 60 bits of the MD5 of its string form, modulo ``num_buckets``.

    MD5 is slower than :func:`hash_feature`, but any serving language can reproduce it.
    """
    hash_prefix = conv(substring(md5(value.cast("string")), 1, 15), 16, 10).cast(
        "bigint"
    )
    return (hash_prefix % num_buckets).cast("int")


def encode_cross_key(values: list[Column]) -> Column:
    """Concatenate the values as ``<byte length>:<text>``. The length prefix makes the key unambiguous."""
    strings = [value.cast("string") for value in values]
    return concat(
        *[concat(octet_length(text).cast("string"), lit(":"), text) for text in strings]
    )
