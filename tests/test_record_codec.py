"""Check the TFRecord Example codec against a reference implementation. All corrupt input here is synthetic."""

from __future__ import annotations

import io
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.sources.tfrecord.example import (
    UNPARSABLE,
    Feature,
    decode_examples,
    encode_examples,
)
from tests.helpers import assert_same_rows
from tests.plain_records import parse, serialize

FEATURES = [
    Feature("id", "int"),
    Feature("ids", "int", 3),
    Feature("values", "float", 2),
    Feature("name", "text"),
]
OPTIONAL_FEATURES = [
    Feature(feature.name, feature.kind, feature.length, required=False)
    for feature in FEATURES
]
VALID_PAYLOAD = serialize(
    id=[-1], ids=[0, 300, 2**62], values=[0.5, -2.0], name=["Café".encode()]
)

INTEGERS = st.integers(-(2**63), 2**63 - 1)
ROWS = st.tuples(
    st.none() | INTEGERS,
    st.none() | st.lists(INTEGERS, min_size=3, max_size=3),
    st.none() | st.lists(st.floats(width=32, allow_nan=False), min_size=2, max_size=2),
    st.none() | st.text(max_size=200),
)


def decode(payloads, features=FEATURES) -> list:
    columns, errors = decode_examples(pa.array(payloads, pa.binary()), features)
    rows = zip(*(column.to_pylist() for column in columns))
    return [None if error else row for row, error in zip(rows, errors.to_pylist())]


def field(number: int, body: bytes) -> bytes:
    return bytes([number << 3 | 2, len(body)]) + body


@given(st.lists(ROWS, min_size=2, max_size=6))
@settings(deadline=None)
def test_encoded_rows_round_trip_with_both_decoders(rows):
    schema = pa.schema([(feature.name, feature.arrow_type) for feature in FEATURES])
    payloads = encode_examples(
        pa.record_batch(list(zip(*rows)), schema=schema).slice(1)
    ).to_pylist()
    assert [parse(payload, OPTIONAL_FEATURES) for payload in payloads] == rows[1:]
    assert decode(payloads, OPTIONAL_FEATURES) == rows[1:]


def test_decoder_matches_protobuf_on_mutated_and_truncated_payloads():
    mutated = [
        VALID_PAYLOAD[:i] + bytes([byte]) + VALID_PAYLOAD[i + 1 :]
        for i in range(len(VALID_PAYLOAD))
        for byte in range(256)
    ]
    payloads = mutated + [VALID_PAYLOAD[:i] for i in range(len(VALID_PAYLOAD))]
    assert_same_rows(
        enumerate(decode(payloads)),
        enumerate(parse(payload, FEATURES) for payload in payloads),
        0,
    )


@pytest.mark.parametrize(
    "entries",
    [
        pytest.param(
            [field(1, b"x") + field(2, field(3, b"\x08\x01\x08\x02"))], id="unpacked"
        ),
        pytest.param(
            [field(2, field(3, field(1, b"\x01") + b"\x08\x02")) + field(1, b"x")],
            id="value first, mixed",
        ),
        pytest.param(
            [field(1, b"x") + field(2, field(3, b"\x08\x01") + field(3, b"\x08\x02"))],
            id="merged lists",
        ),
        pytest.param(
            [
                field(1, b"x")
                + field(
                    2,
                    field(3, b"\x08\x09")
                    + field(1, b"")
                    + field(3, b"\x08\x01\x08\x02"),
                )
            ],
            id="later kind wins",
        ),
        pytest.param(
            [field(1, b"x"), field(1, b"x") + field(2, field(3, b"\x08\x01\x08\x02"))],
            id="later name wins",
        ),
        pytest.param(
            [
                field(1, b"x")
                + field(2, b"\x49" + bytes(8) + field(3, field(1, b"\x01\x02")))
            ],
            id="unknown",
        ),
    ],
)
def test_unusual_but_valid_encodings(entries):
    payload = b"".join(field(1, field(1, entry)) for entry in entries)
    features = [Feature("x", "int", 2)]
    assert decode([payload], features) == [parse(payload, features)] == [([1, 2],)]


def test_unpacked_floats():
    payload = field(
        1,
        field(1, field(1, b"x") + field(2, field(2, b"\x0d" + struct.pack("<f", 1.5)))),
    )
    assert decode([payload], [Feature("x", "float")]) == [(1.5,)]


def test_decoder_reports_first_error_per_record():
    payloads = [
        VALID_PAYLOAD,
        b"\xff",
        b"",
        serialize(id=[1.0]),
        serialize(id=[1], ids=[1, 2]),
    ]
    assert decode_examples(pa.array(payloads), FEATURES)[1].to_pylist() == [
        None,
        UNPARSABLE,
        "id is absent",
        "id has the wrong kind or length",
        "ids has the wrong kind or length",
    ]


def test_encoder_rejects_null_list_elements():
    with pytest.raises(ValueError, match="null entry"):
        encode_examples(pa.record_batch({"ids": [[1, None]]}))
