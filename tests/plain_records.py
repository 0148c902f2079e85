"""A slow, record-by-record TFRecord reference implementation using protobuf, for validating the columnar one."""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from functools import cache

from google.protobuf import descriptor_pb2, message_factory, text_format
from google.protobuf.message import DecodeError

from clickloom.sources.tfrecord import Feature

_SCHEMA = """
name: "example.proto" syntax: "proto3"
message_type { name: "BytesList" field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_BYTES } }
message_type { name: "FloatList" field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_FLOAT } }
message_type { name: "IntList" field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_INT64 } }
message_type {
  name: "Feature" oneof_decl { name: "kind" }
  field { name: "bytes" number: 1 type_name: ".BytesList" oneof_index: 0 }
  field { name: "float" number: 2 type_name: ".FloatList" oneof_index: 0 }
  field { name: "int" number: 3 type_name: ".IntList" oneof_index: 0 }
}
message_type {
  name: "Entry"
  field { name: "key" number: 1 type: TYPE_STRING }
  field { name: "value" number: 2 type_name: ".Feature" }
}
message_type { name: "Features" field { name: "entry" number: 1 label: LABEL_REPEATED type_name: ".Entry" } }
message_type { name: "Example" field { name: "features" number: 1 type_name: ".Features" } }
"""

Example = message_factory.GetMessages(
    [text_format.Parse(_SCHEMA, descriptor_pb2.FileDescriptorProto())]
)["Example"]


def serialize(**features: list) -> bytes:
    example = Example()
    for name, values in features.items():
        getattr(
            example.features.entry.add(key=name).value, type(values[0]).__name__
        ).value.extend(values)
    return example.SerializeToString()


def parse(payload: bytes, features: Sequence[Feature]) -> tuple | None:
    """Return the values of the declared features, or None if the record is malformed."""
    try:
        feature_map = {
            entry.key: entry.value
            for entry in Example.FromString(payload).features.entry
        }
    except DecodeError:
        return None
    row = []
    for feature in features:
        kind = "bytes" if feature.kind == "text" else feature.kind
        if feature.name not in feature_map and not feature.required:
            row.append(None)
            continue
        if (
            feature.name not in feature_map
            or feature_map[feature.name].WhichOneof("kind") != kind
        ):
            return None
        values = list(getattr(feature_map[feature.name], kind).value)
        if len(values) != (1 if feature.length is None else feature.length):
            return None
        values = (
            [value.decode(errors="replace") for value in values]
            if feature.kind == "text"
            else values
        )
        row.append(values[0] if feature.length is None else values)
    return tuple(row)


def masked_crc32c(data: bytes) -> bytes:
    crc = 0xFFFFFFFF
    for byte in data:
        crc = _crc_table_entry((crc ^ byte) & 0xFF) ^ (crc >> 8)
    crc ^= 0xFFFFFFFF
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)


def frame_records(*payloads: bytes) -> bytes:
    lengths = [struct.pack("<Q", len(payload)) for payload in payloads]
    return b"".join(
        part + masked_crc32c(part) for pair in zip(lengths, payloads) for part in pair
    )


def iter_payloads(content: bytes) -> Iterator[bytes]:
    offset = 0
    while offset + 8 <= len(content):
        payload = content[offset + 12 :][: struct.unpack_from("<Q", content, offset)[0]]
        if not content.startswith(frame_records(payload), offset):
            return
        yield payload
        offset += len(payload) + 16


@cache
def _crc_table_entry(crc: int) -> int:
    for _ in range(8):
        crc = crc >> 1 ^ 0x82F63B78 if crc & 1 else crc >> 1
    return crc
