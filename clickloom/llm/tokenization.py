"""SentencePiece encoding and decoding of whole documents, without a shuffle.

Both unigram and BPE models are segmented with the streaming search in :mod:`clickloom.llm.viterbi`. The
``sentencepiece`` package only reads the model file and applies its normalisation rules.
"""

from __future__ import annotations

import re
import threading
from collections.abc import Callable, Collection, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from clickloom.llm.arrays import counts_to_offsets, run_start_mask
from clickloom.llm.tasks import pieces
from clickloom.llm.viterbi import Segmenter, likeliest_path, merge_path
from clickloom.runtime import Batches, map_batches

_PieceType = ModelProto.SentencePiece
_PATH_RULES = {TrainerSpec.UNIGRAM: likeliest_path, TrainerSpec.BPE: merge_path}
_SPACE = "▁"
# The first code points that need two, three and four bytes in UTF-8.
_UTF8_LIMITS = (0x80, 0x800, 0x10000)
_IDLE_TIMEOUT_SECONDS = 3
# In unigram models, a user-defined symbol competes with other pieces, with this score for each byte after the first.
_RESERVED_BONUS = np.float32(0.1)

_idle_codecs: dict[bytes, Codec] = {}


def encode(docs_df: DataFrame, model_file: str, verify: bool = False) -> DataFrame:
    """Tokenize each row of ``docs_df`` and return ``doc_id``, ``token_ids`` and ``n_tokens``.

    Null text yields null ids and empty text yields an empty array; both have 0 tokens. Duplicate rows are preserved.
    Control token names in the text are treated as ordinary characters.

    Args:
        model_file: path to the SentencePiece model on the driver.
        verify: decode the ids and add a ``round_trip`` column indicating whether the result matches the input. It is
            false if normalisation changes the text, the model lacks a character, or the text has a literal "▁".
    """
    schema = (
        f"doc_id {_get_doc_id_type(docs_df)}, token_ids array<int>, n_tokens long"
        + ", round_trip boolean" * verify
    )
    encode_partition = partial(
        _run_with_cached_codec,
        Path(model_file).read_bytes(),
        partial(_encode_batch, verify),
    )
    return map_batches(docs_df.select("doc_id", "text"), encode_partition, schema)


def decode(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode the ``token_ids`` of each row and return ``doc_id`` and ``text``.

    A null array yields null text. Control tokens are dropped, null elements and out-of-vocabulary ids decode as the
    unknown token, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    decode_partition = partial(
        _run_with_cached_codec, Path(model_file).read_bytes(), _decode_batch
    )
    return map_batches(
        encoded_df.select("doc_id", "token_ids"),
        decode_partition,
        f"doc_id {_get_doc_id_type(encoded_df)}, text string",
    )


class Codec:
    """Worker-side encoder and decoder for a SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        proto = ModelProto.FromString(model)
        if proto.trainer_spec.model_type not in _PATH_RULES:
            raise ValueError("only unigram and byte-pair models are supported")
        scores = {
            entry.piece: entry.score
            for entry in proto.pieces
            if entry.type == _PieceType.NORMAL
        }
        vocab_by_type: dict[int, dict[str, int]] = {
            piece_type: {} for piece_type in _PieceType.Type.values()
        }
        for token_id, entry in enumerate(proto.pieces):
            vocab_by_type[entry.type][entry.piece] = token_id

        search_vocab = vocab_by_type[_PieceType.NORMAL]
        self._reserved = vocab_by_type[_PieceType.USER_DEFINED]
        if proto.trainer_spec.model_type == TrainerSpec.UNIGRAM:
            scores |= {
                symbol: float(_RESERVED_BONUS * (len(symbol.encode()) - 1))
                for symbol in self._reserved
            }
            search_vocab = search_vocab | self._reserved
            self._reserved = {}
        self._byte_ids = np.array(
            [
                token_id
                for _, token_id in sorted(vocab_by_type[_PieceType.BYTE].items())
            ],
            np.int32,
        )
        (self._unknown_id,) = vocab_by_type[_PieceType.UNKNOWN].values()
        self._normalize = SentencePieceProcessor(model_proto=model).normalize
        self._segmenter = Segmenter(
            search_vocab, _PATH_RULES[proto.trainer_spec.model_type](scores)
        )
        self._split_reserved = _make_splitter(self._reserved)

        self._surfaces = pa.array(
            [_surface_bytes(entry, proto.trainer_spec) for entry in proto.pieces],
            pa.large_binary(),
        )
        self._is_control = np.array(
            [entry.type == _PieceType.CONTROL for entry in proto.pieces]
        )
        add_dummy_prefix = proto.normalizer_spec.add_dummy_prefix
        self._added_spaces = [
            int(add_dummy_prefix and entry.piece.startswith(_SPACE))
            for entry in proto.pieces
        ]

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        split_texts = [
            self._split_reserved(self._normalize(text or "")) for text in texts
        ]
        ids, offsets = self._segmenter.segment(
            [part for parts in split_texts for part in parts]
        )
        ids_per_part = iter(
            np.split(*self._without_foreign_characters(ids, offsets[1:-1]))
        )
        return [
            np.concatenate(
                [self._unless_reserved(part, next(ids_per_part)) for part in parts]
            )
            for parts in split_texts
        ]

    def decode(self, ids: np.ndarray) -> str:
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        ids = ids[~self._is_control[ids]]
        if not len(ids):
            return ""
        surfaces = self._surfaces.take(ids)
        utf8_bytes = surfaces.buffers()[2][
            self._added_spaces[ids[0]] : surfaces.total_values_length
        ]
        return str(utf8_bytes, "utf-8", "replace")

    def _without_foreign_characters(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace out-of-vocabulary characters with byte fallback ids or one unknown id per run, and adjust offsets."""
        is_oov = ids < 0
        counts = np.ones(len(ids), np.int64)
        if len(self._byte_ids):
            code_points = (~ids[is_oov]).astype("<u4")
            counts[is_oov] += np.searchsorted(_UTF8_LIMITS, code_points, "right")
            replacements = self._byte_ids[
                np.frombuffer(str(code_points, "utf-32-le").encode(), np.uint8)
            ]
        else:
            counts[is_oov & ~run_start_mask(is_oov)] = 0
            counts[offsets[offsets < len(ids)]], replacements = 1, self._unknown_id
        ids = np.repeat(ids, counts)
        ids[ids < 0] = replacements
        return ids, counts_to_offsets(counts)[offsets]

    def _unless_reserved(self, part: str, ids: np.ndarray) -> np.ndarray:
        return np.int32([self._reserved[part]]) if part in self._reserved else ids


def _run_with_cached_codec(
    model: bytes, convert: Callable[[Codec, pa.RecordBatch], Batches], batches: Batches
) -> Batches:
    """Convert batches, reusing the codec across a worker's tasks to keep its caches warm. Idle codecs expire."""
    codec = _idle_codecs.pop(model, None) or Codec(model)
    for batch in batches:
        yield from convert(codec, batch)
    _idle_codecs[model] = codec
    eviction_timer = threading.Timer(_IDLE_TIMEOUT_SECONDS, _idle_codecs.clear)
    eviction_timer.daemon = True
    eviction_timer.start()


def _encode_batch(verify: bool, codec: Codec, batch: pa.RecordBatch) -> Batches:
    for chunk in pieces(batch["text"]):
        texts = batch["text"][chunk].to_pylist()
        token_ids = [
            None if text is None else ids
            for text, ids in zip(texts, codec.encode(texts))
        ]
        columns = {
            "doc_id": batch["doc_id"][chunk],
            "token_ids": pa.array(token_ids, pa.list_(pa.int32())),
        }
        columns["n_tokens"] = (
            columns["token_ids"].value_lengths().fill_null(0).cast(pa.int64())
        )
        if verify:
            columns["round_trip"] = [
                ids is None or codec.decode(ids) == text
                for ids, text in zip(token_ids, texts)
            ]
        yield pa.record_batch(columns)


def _decode_batch(codec: Codec, batch: pa.RecordBatch) -> Batches:
    texts = [
        codec.decode(ids.values.fill_null(-1).to_numpy()) if ids.is_valid else None
        for ids in batch["token_ids"]
    ]
    yield pa.record_batch(
        {"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())}
    )


def _make_splitter(symbols: Collection[str]) -> Callable[[str], list[str]]:
    """Return a function that splits text on user-defined symbols, keeping each symbol as a separate part."""
    if not symbols:
        return lambda text: [text]
    return re.compile(
        f"({'|'.join(map(re.escape, sorted(symbols, key=len, reverse=True)))})"
    ).split


def _surface_bytes(entry: ModelProto.SentencePiece, trainer_spec: TrainerSpec) -> bytes:
    if entry.type == _PieceType.BYTE:
        return bytes([int(entry.piece[1:-1], 16)])
    return (
        trainer_spec.unk_surface
        if entry.type == _PieceType.UNKNOWN
        else entry.piece.replace(_SPACE, " ")
    ).encode()


def _get_doc_id_type(df: DataFrame) -> str:
    return df.schema["doc_id"].dataType.simpleString()
