"""Convert between ``Example`` protocol buffers and the columns of an Arrow batch."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickloom.settings import storable

try:
    from google.protobuf import descriptor_pb2, message_factory, text_format
    from google.protobuf.message import DecodeError
except ImportError:
    message_factory = None

UNPARSABLE = "the record does not parse"

# The Example message holds a map from names to features, each a list of bytes, floats or integers. "Flattened" is
# wire-compatible with "Features", but merges all entries into one list of names and one of serialized features.
_PROTO_DESCRIPTOR = """
name: "example.proto" syntax: "proto3"
message_type { name: "Example" field { name: "features" number: 1 type_name: ".Features" } }
message_type {
  name: "Features"
  field { name: "feature" number: 1 label: LABEL_REPEATED type_name: ".Features.FeatureEntry" }
  nested_type {
    name: "FeatureEntry" options { map_entry: true }
    field { name: "key" number: 1 type: TYPE_STRING }
    field { name: "value" number: 2 type_name: ".Feature" }
  }
}
message_type {
  name: "Feature" oneof_decl { name: "kind" }
  field { name: "bytes_list" number: 1 type_name: ".BytesList" oneof_index: 0 }
  field { name: "float_list" number: 2 type_name: ".FloatList" oneof_index: 0 }
  field { name: "int64_list" number: 3 type_name: ".Int64List" oneof_index: 0 }
}
message_type { name: "BytesList" field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_BYTES } }
message_type { name: "FloatList" field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_FLOAT } }
message_type { name: "Int64List" field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_INT64 } }
message_type { name: "Flattened" field { name: "entries" number: 1 type_name: ".Entries" } }
message_type {
  name: "Entries"
  field { name: "names" number: 1 label: LABEL_REPEATED type: TYPE_BYTES }
  field { name: "features" number: 2 label: LABEL_REPEATED type: TYPE_BYTES }
}
"""
# Maps each feature kind to its protobuf list field and Arrow type.
_KINDS = {
    "bytes": ("bytes_list", pa.binary()),
    "text": ("bytes_list", pa.string()),
    "float": ("float_list", pa.float32()),
    "int": ("int64_list", pa.int64()),
}


@storable
@dataclass(frozen=True)
class Feature:
    """A feature spec: a scalar of the given ``kind`` (int, float, text, bytes), or a list of fixed ``length``."""

    name: str
    kind: str
    length: int | None = None
    required: bool = True

    def __post_init__(self) -> None:
        if self.kind not in _KINDS:
            raise ValueError(
                f"{self.name} has the kind {self.kind!r}, which is none of {sorted(_KINDS)}"
            )

    @property
    def value_count(self) -> int:
        return 1 if self.length is None else self.length

    @property
    def arrow_type(self) -> pa.DataType:
        value_type = _KINDS[self.kind][1]
        return value_type if self.length is None else pa.list_(value_type)


def decode_examples(
    payloads: pa.Array, features: Sequence[Feature]
) -> tuple[list[pa.Array], pa.Array]:
    """Decode Examples into one column per feature, plus each record's first validation error (null if valid)."""
    entries, is_unparsable = _parse_entries(payloads)
    columns = []
    errors = [pc.if_else(is_unparsable, UNPARSABLE, None)]
    for feature in features:
        feature_entries = entries.filter(
            pc.equal(entries["name"], feature.name.encode())
        )
        valid_entries = feature_entries.filter(
            _matches_feature_spec(feature, feature_entries["feature"])
        )
        is_present, is_valid = (
            np.bincount(batch["record"], minlength=len(payloads)) > 0
            for batch in (feature_entries, valid_entries)
        )
        columns.append(
            _decode_values(feature, valid_entries["feature"]).take(
                pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
            )
        )
        errors.append(
            pc.if_else(
                ~is_present & feature.required, f"{feature.name} is absent", None
            )
        )
        errors.append(
            pc.if_else(
                is_present & ~is_valid,
                f"{feature.name} has the wrong kind or length",
                None,
            )
        )
    return columns, pc.coalesce(*errors)


def encode_examples(batch: pa.RecordBatch) -> pa.Array:
    """Serialize each row as an Example. Columns may be int64, float32, string, binary or lists; nulls are omitted.

    A protobuf message is the concatenation of its fields, so Arrow can encode a whole batch without a per-row loop.
    """
    entries = [
        _encode_map_entries(name, column).fill_null(b"")
        for name, column in zip(batch.schema.names, batch.columns)
    ]
    return _encode_length_delimited(1, _concat_elementwise(*entries))


@cache
def _get_message_classes() -> dict[str, type]:
    if message_factory is None:
        raise ImportError(
            "reading TFRecord files needs the protobuf package on every executor"
        )
    return message_factory.GetMessages(
        [text_format.Parse(_PROTO_DESCRIPTOR, descriptor_pb2.FileDescriptorProto())]
    )


def _parse_entries(payloads: pa.Array) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return one ``(record, name, feature)`` row per feature in the batch, and a mask of unparsable records.

    Each record is parsed and reserialized. This validates it and normalizes every list to the canonical encoding, so
    that all later steps can be vectorized.
    """
    parse_example = _get_message_classes()["Example"].FromString
    serialized_maps = []
    feature_counts = []
    for payload in payloads.fill_null(b"").to_numpy(zero_copy_only=False):
        try:
            features = parse_example(payload).features
        except DecodeError:
            feature_counts.append(-1)
            continue
        features.DiscardUnknownFields()
        serialized_maps.append(features.SerializeToString())
        feature_counts.append(len(features.feature))
    entries = (
        _get_message_classes()["Flattened"]
        .FromString(b"".join(serialized_maps))
        .entries
    )
    feature_counts = np.array(feature_counts, np.int64)
    columns = {
        "record": np.repeat(
            np.arange(len(feature_counts)), np.maximum(feature_counts, 0)
        ),
        "name": pa.array(entries.names[:], pa.binary()),
        "feature": pa.array(entries.features[:], pa.large_binary()),
    }
    return pa.record_batch(columns), feature_counts < 0


def _matches_feature_spec(feature: Feature, serialized: pa.Array) -> np.ndarray:
    """Return a mask of the serialized features that have the expected kind and value count."""
    message_cls = _get_message_classes()["Feature"]
    list_field = _KINDS[feature.kind][0]
    expected_count = feature.value_count
    if list_field == "bytes_list":
        messages = map(
            message_cls.FromString, serialized.to_numpy(zero_copy_only=False)
        )
        return np.array(
            [len(message.bytes_list.value) == expected_count for message in messages],
            bool,
        )
    # Compare numeric lists with an all-zero template. The first byte identifies the kind. Floats are fixed-width, and
    # each varint (integer values, tags and length prefixes alike) ends in its only byte below 0x80.
    template = message_cls(
        **{list_field: {"value": [0] * expected_count}}
    ).SerializeToString()
    same_kind = pc.starts_with(serialized, template[:1]).to_numpy(zero_copy_only=False)
    sizes = pc.binary_length(serialized).to_numpy()
    if list_field == "float_list":
        return same_kind & (sizes == len(template))
    cumulative_varint_counts = _sizes_to_offsets(
        np.frombuffer(_concat_bytes(serialized), np.uint8) < 0x80
    )
    return same_kind & (
        np.diff(cumulative_varint_counts[_sizes_to_offsets(sizes)])
        == sum(byte < 0x80 for byte in template)
    )


def _decode_values(feature: Feature, serialized: pa.Array) -> pa.Array:
    """Decode features that match the spec. When concatenated, they parse as a single message with all the values."""
    list_field, value_type = _KINDS[feature.kind]
    raw_values = getattr(
        _get_message_classes()["Feature"].FromString(_concat_bytes(serialized)),
        list_field,
    ).value
    if list_field != "bytes_list":
        values = pa.array(np.array(raw_values, value_type.to_pandas_dtype()))
    elif feature.kind == "text":
        values = pa.array(
            [value.decode(errors="replace") for value in raw_values[:]], value_type
        )
    else:
        values = pa.array(raw_values[:], value_type)
    if feature.length is None:
        return values
    return pa.ListArray.from_arrays(
        np.arange(len(serialized) + 1, dtype=np.int32) * feature.length, values
    )


def _concat_bytes(chunks: pa.Array) -> bytes:
    return pc.binary_join(
        pa.LargeListArray.from_arrays([0, len(chunks)], chunks), _binary_scalar(b"")
    )[0].as_py()


def _encode_map_entries(name: str, column: pa.Array) -> pa.Array:
    """Encode each row's value as a feature map entry, preserving nulls."""
    key = _encode_length_delimited(1, pa.array([name.encode()]))[0]
    dict_encoded = (
        column.dictionary_encode() if pa.types.is_integer(column.type) else None
    )
    features = _encode_features(
        column if dict_encoded is None else dict_encoded.dictionary
    )
    entries = _encode_length_delimited(
        1, _concat_elementwise(key, _encode_length_delimited(2, features))
    )
    return entries if dict_encoded is None else entries.take(dict_encoded.indices)


def _encode_features(column: pa.Array) -> pa.Array:
    if pa.types.is_list(column.type):
        values, counts = (
            column.flatten(),
            column.value_lengths().fill_null(0).to_numpy(),
        )
    else:
        values, counts = column.drop_null(), column.is_valid().to_numpy(
            zero_copy_only=False
        )
    if values.null_count:
        raise ValueError("a list with a null entry cannot be stored in a record")

    def concat_per_row(chunks: pa.Array) -> pa.Array:
        null_mask = column.is_null() if column.null_count else None
        return pc.binary_join(
            pa.LargeListArray.from_arrays(
                _sizes_to_offsets(counts), chunks, mask=null_mask
            ),
            _binary_scalar(b""),
        )

    if pa.types.is_integer(values.type):
        return _encode_length_delimited(
            3,
            _encode_length_delimited(
                1, concat_per_row(_encode_varints(values.to_numpy()))
            ),
        )
    if pa.types.is_floating(values.type):
        return _encode_length_delimited(
            2,
            _encode_length_delimited(
                1, concat_per_row(values.view(pa.binary(4)).cast(pa.large_binary()))
            ),
        )
    return _encode_length_delimited(
        1, concat_per_row(_encode_length_delimited(1, values))
    )


def _encode_length_delimited(field_number: int, payloads: pa.Array) -> pa.Array:
    """Encode each payload as a length-delimited field by prefixing its tag and length."""
    payloads = payloads.cast(pa.large_binary())
    lengths = _encode_varints(pc.binary_length(payloads).fill_null(0).to_numpy())
    return _concat_elementwise(
        _binary_scalar(bytes([field_number << 3 | 2])), lengths, payloads
    )


def _encode_varints(values: np.ndarray) -> pa.Array:
    """Encode integers as varints: 7-bit groups, least significant first, with a continuation bit on all but the last."""
    values = values.astype(np.int64).view(np.uint64)
    max_bytes = max(1, -(-int(values.max(initial=0)).bit_length() // 7))
    data = np.empty((len(values), max_bytes), np.uint8)
    byte_mask = np.ones((len(values), max_bytes), bool)
    sizes = np.ones(len(values), np.int64)
    for byte_index in range(max_bytes - 1):
        has_more = values > 0x7F
        data[:, byte_index] = values.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        byte_mask[:, byte_index + 1] = has_more
        sizes += has_more
        values >>= 7
    data[:, -1] = values
    buffers = [
        None,
        pa.py_buffer(_sizes_to_offsets(sizes)),
        pa.py_buffer(data[byte_mask]),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)


def _concat_elementwise(*parts: pa.Array | pa.Scalar) -> pa.Array:
    return pc.binary_join_element_wise(*parts, _binary_scalar(b""))


def _binary_scalar(value: bytes) -> pa.Scalar:
    return pa.scalar(value, pa.large_binary())


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
