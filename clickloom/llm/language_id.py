"""Compression-based language identification: pick the language whose Zstandard dictionary compresses a text best.

Each dictionary is raw text in one language. Texts are compressed in short chunks, since back-references within a long
text would soon outweigh the dictionary. If a fast pass is inconclusive, a thorough pass with more dictionaries is run.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, when

from clickloom.llm.arrays import records
from clickloom.llm.sampling import sample_per_label, text_bytes
from clickloom.llm.tasks import make_text_udf
from clickloom.runtime import checkpoint

UNDETERMINED = "und"

_CHUNK_BYTES = 2048
_NUM_DICTIONARIES = 4
# Oversampling factor relative to the total dictionary size, so that no single document fills a dictionary.
_VARIETY = 4
_CONFIDENCE_MARGIN = 0.9
_NON_LETTER_PATTERN = r" ?[^\pL\pM ][^\pL\pM]*"
# Zstandard stores barely compressible input uncompressed. This padding makes even one word worth compressing.
_PADDING = bytes(40)
_FAST_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY,
    "min_match": 4,
    "search_log": 3,
}
_THOROUGH_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_BTULTRA,
    "min_match": 3,
    "search_log": 5,
    "target_length": 64,
}


@dataclass(frozen=True)
class LanguageModel:
    """Raw-content dictionaries for each language, ordered from most to least common language."""

    dictionaries: Mapping[str, Sequence[bytes]]

    @classmethod
    def fit(
        cls, docs: DataFrame, dictionary_bytes: int = 48 << 10, max_languages: int = 256
    ) -> LanguageModel:
        """Fit a model on the ``text`` and ``lang`` columns, skipping rows with a null language or no letters.

        Samples at most 16 times ``dictionary_bytes`` per language, plus one document. Raises ValueError if there are
        more than ``max_languages`` languages.
        """
        labeled_docs = (
            docs.select(col("lang").alias("label"), "text")
            .dropna()
            .where(col("text").rlike(r"\p{L}"))
        )
        counts = checkpoint(labeled_docs.groupBy("label").count())
        if counts.count() > max_languages:
            raise ValueError(f"the documents name more than {max_languages} languages")
        sample = sample_per_label(
            labeled_docs, text_bytes(), _VARIETY * _NUM_DICTIONARIES * dictionary_bytes
        ).toArrow()
        languages = [
            row.label for row in counts.orderBy(desc("count"), "label").collect()
        ]
        texts = {
            language: sample.filter(pc.field("label") == language)["text"]
            for language in languages
        }
        return cls(
            {
                language: _build_dictionaries(texts[language], dictionary_bytes)
                for language in languages
            }
        )

    def identify(self, docs: DataFrame, min_margin: float = 0.25) -> DataFrame:
        """Return doc_id, the ``closest`` language, its ``margin`` and the accepted ``language`` for each document.

        The margin is the number of bytes saved over the runner-up, normalized by the square root of the compressed
        size (the rate at which noise grows) and mapped to [0, 1]. It is 1 if there is no runner-up. If the margin is
        below ``min_margin``, ``language`` is "und". Ties are broken in favor of the more common language.

        If the text is null or has no letters, or the model has no languages, both language columns are "und" and the
        margin is 0. Duplicate rows are preserved.
        """
        spark = docs.sparkSession
        broadcast_model = spark.sparkContext.broadcast(self)
        predict_udf = make_text_udf(
            spark,
            lambda texts: broadcast_model.value._judge(texts),
            "closest string, margin double",
        )
        predictions = docs.select(
            "doc_id", predict_udf("text").alias("verdict")
        ).select("doc_id", "verdict.*")
        accepted_language = when(col("margin") >= min_margin, col("closest")).otherwise(
            UNDETERMINED
        )
        return predictions.withColumn("language", accepted_language)

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        letter_mask = pc.match_substring_regex(texts, r"\p{L}").to_pylist()
        predictions = [
            (
                self._closest(content)
                if has_letter and self.dictionaries
                else (UNDETERMINED, 0.0)
            )
            for content, has_letter in zip(_contents(texts), letter_mask)
        ]
        closest, margins = zip(*predictions)
        return records(closest=pa.array(closest), margin=pa.array(margins))

    def _closest(self, content: bytes) -> tuple[str, float]:
        languages = list(self.dictionaries)
        chunks = _split_chunks(content + _PADDING, _CHUNK_BYTES)
        if len(languages) == 1:
            return languages[0], 1.0
        for pass_compressors in self._compressors:
            sizes = [
                sum(
                    len(compressor.compress(chunk))
                    for compressor in compressors
                    for chunk in chunks
                )
                for compressors in pass_compressors
            ]
            smallest, runner_up = sorted(sizes)[:2]
            margin = math.tanh((runner_up - smallest) / (2 * math.sqrt(smallest)))
            if margin >= _CONFIDENCE_MARGIN:
                break
        return languages[sizes.index(smallest)], margin

    @cached_property
    def _compressors(self) -> list[list[list[zstandard.ZstdCompressor]]]:
        """Compressors indexed by pass (fast, then thorough), language and dictionary."""
        fast = [
            [_build_compressor(dicts[0], _FAST_ZSTD_PARAMS)]
            for dicts in self.dictionaries.values()
        ]
        return [
            fast,
            [
                [_build_compressor(content, _THOROUGH_ZSTD_PARAMS) for content in dicts]
                for dicts in self.dictionaries.values()
            ],
        ]


def _build_dictionaries(texts: pa.ChunkedArray, size: int) -> list[bytes]:
    """Build dictionaries from deduplicated text chunks in hash order. They overlap if there is too little text."""
    chunks = {
        chunk for content in _contents(texts) for chunk in _split_chunks(content, 256)
    }
    shuffled = b"".join(sorted(chunks, key=lambda chunk: (zlib.crc32(chunk), chunk)))
    starts = [len(shuffled) * i // _NUM_DICTIONARIES for i in range(_NUM_DICTIONARIES)]
    return [(shuffled[start:] + shuffled[:start])[:size] for start in starts]


def _build_compressor(
    dictionary: bytes, search_params: Mapping[str, int]
) -> zstandard.ZstdCompressor:
    window_log = max(len(dictionary), 2 * _CHUNK_BYTES).bit_length()
    parameters = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        window_log=window_log,
        hash_log=window_log,
        chain_log=window_log + 1,
        **search_params,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=parameters)


def _contents(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Normalize texts to lowercase, space-padded bytes, dropping the digits and punctuation that languages share."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts.fill_null("")), _NON_LETTER_PATTERN, " "
    )
    return [
        b" %b " % content for content in normalized.cast(pa.large_binary()).to_pylist()
    ]


def _split_chunks(content: bytes, size: int) -> list[bytes]:
    return [content[start : start + size] for start in range(0, len(content), size)]
