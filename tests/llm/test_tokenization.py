from __future__ import annotations

import itertools
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from clickloom.llm.queries import get_tokenizer_path
from clickloom.llm.tokenization import Codec, decode, encode
from clickloom.llm.viterbi import Segmenter, likeliest_path
from tests.llm.corpora import DOCS_SCHEMA, with_conflicting_columns


@cache
def codec_and_library(kind: str) -> tuple[Codec, SentencePieceProcessor]:
    """Load the public BPE model, or convert it to a unigram model with a user-defined symbol and no byte fallback."""
    model = ModelProto.FromString(Path(get_tokenizer_path()).read_bytes())
    if kind == "unigram":
        model.trainer_spec.model_type, model.trainer_spec.byte_fallback = (
            TrainerSpec.UNIGRAM,
            False,
        )
        del model.pieces[3:259]
        for piece_id, piece in enumerate(model.pieces):
            piece.score = -4 - piece_id // 64 / 64
        model.pieces.add(piece="<sep>", type=ModelProto.SentencePiece.USER_DEFINED)
    return Codec(model.SerializeToString()), SentencePieceProcessor(
        model_proto=model.SerializeToString()
    )


fragments = st.sampled_from(
    [
        " ",
        " " * 19,
        "the",
        "ing",
        "a" * 37,
        "=" * 23,
        "\n",
        "<s>",
        "<sep>",
        "▁",
        "梦",
        "𓀀",
    ]
)


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(fragments | st.text(max_size=5)).map("".join), min_size=1, max_size=3
    )
)
def test_encode_and_decode_match_sentencepiece(kind, texts):
    codec, reference = codec_and_library(kind)
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        assert ids.tolist() == reference.encode(text)
        assert codec.decode(ids) == reference.decode(ids.tolist())


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
def test_document_encoding_matches_sentencepiece_with_and_without_spaces(
    kind, tiny_tables
):
    codec, reference = codec_and_library(kind)
    texts = pq.read_table(f"{tiny_tables}/documents.parquet")["text"].to_pylist()
    texts += ["".join(filter(str.isalpha, text.lower())) for text in texts[:40]]
    assert [ids.tolist() for ids in codec.encode(texts)] == reference.encode(texts)


def test_segmenter_emits_tokens_before_stream_ends():
    scores = {"a": -2.0, "b": -2.0, "c": -2.0, "ab": -3.0, "bc": -1.0}
    token_stream = Segmenter(
        dict(zip(scores, range(5))), likeliest_path(scores)
    ).stream(itertools.cycle(b"abc"))
    assert (
        list(itertools.islice(itertools.chain.from_iterable(token_stream), 6))
        == [0, 4] * 3
    )


def test_edge_case_rows_round_trip(table):
    rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, "  two\x00\n"),
        (3, "ab" * 150_000),
        (4, "𓀀 <s>"),
    ]
    encoded_df = encode(
        with_conflicting_columns(table(DOCS_SCHEMA, *rows)),
        get_tokenizer_path(),
        verify=True,
    )
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids or [])
        for row in encoded_df.collect()
    )
    assert decode(encoded_df, get_tokenizer_path()).collect() == rows
    assert encode(table(DOCS_SCHEMA), get_tokenizer_path()).isEmpty()


def test_invalid_token_ids_decode_to_placeholders(table):
    token_ids_df = table(
        "doc_id long, token_ids array<int>",
        (1, [1, 264, 2]),
        (2, [None, 10**6]),
        (3, [258]),
    )
    assert [
        row.text for row in decode(token_ids_df, get_tokenizer_path()).collect()
    ] == ["a", " ⁇  ⁇ ", "�"]
