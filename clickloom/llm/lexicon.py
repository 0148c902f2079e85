"""Word, prefix and suffix features for the toxicity network.

Each feature has a row in the embedding table and an evidence score, which measures its association with toxic texts
beyond chance. Evidence helps the network focus on the few words in a long text that determine its label.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from clickloom.llm.arrays import mix, run_start_mask
from clickloom.llm.tasks import pieces
from clickloom.llm.words import ALPHANUMERIC, Words

_PREFIX_BYTES = (3, 4, 5, 6, 7, 8)
_SUFFIX_BYTES = (4, 5, 6)
_UNICODE_PUNCTUATION_PATTERN = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"
# Evidence uses a lower confidence bound on a feature's toxic rate, this many standard errors below the estimate.
_WILSON_Z_SCORE = 2.5
_MAX_EVIDENCE = 4.0


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts encoded as word IDs. Each row of ``features`` holds the hashes of one distinct word, then its affixes."""

    words: np.ndarray
    bounds: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        words = Words.split(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), _UNICODE_PUNCTUATION_PATTERN, " "
            ),
            ALPHANUMERIC,
        )
        word_ids, hashes = pd.factorize(words.hashes())
        occurrence_idx = np.empty(len(hashes), np.int64)
        occurrence_idx[word_ids] = np.arange(len(word_ids))
        starts = words.starts[occurrence_idx]
        stops = words.stops[occurrence_idx]
        # For words shorter than the affix length, the affix includes the adjacent space.
        sizes = {
            size: np.minimum(stops - starts + 1, size)
            for size in {*_PREFIX_BYTES, *_SUFFIX_BYTES}
        }
        affixes = [words.packed(starts, sizes[size]) for size in _PREFIX_BYTES]
        affixes += [
            words.packed(stops - sizes[size], sizes[size]) for size in _SUFFIX_BYTES
        ]
        features = mix(np.column_stack([hashes, *affixes])) + np.arange(
            len(affixes) + 1, dtype=np.uint64
        )
        return cls(word_ids.astype(np.int32), words.bounds, features)

    @classmethod
    def of_sample(cls, texts: pa.Array) -> TokenizedTexts:
        """Apply :meth:`of` in chunks, for inputs too large to tokenize at once."""
        merged = cls.of(texts[:0])
        for chunk_slice in pieces(texts):
            chunk = cls.of(texts[chunk_slice])
            word_ids = (
                pd.Index(merged.features[:, 0])
                .get_indexer(chunk.features[:, 0])
                .astype(np.int32)
            )
            new_idx = np.flatnonzero(word_ids < 0)
            word_ids[new_idx] = len(merged.features) + np.arange(len(new_idx))
            merged = cls(
                np.append(merged.words, word_ids[chunk.words]),
                np.append(merged.bounds, chunk.bounds[1:] + len(merged.words)),
                np.concatenate([merged.features, chunk.features[new_idx]]),
            )
        return merged


@dataclass(frozen=True)
class EncodedTexts:
    """Network inputs: the embedding ``rows`` of each distinct word, and two evidence scores per token.

    The scores are the word's own evidence and the maximum evidence of its affixes.
    """

    words: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray
    evidence: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """The feature vocabulary. Feature ``i`` maps to row ``i + 1``; row 0 is reserved for out-of-vocabulary features.

    ``evidence`` and ``share`` (the fraction of sampled texts containing a feature) are indexed by row.
    """

    features: np.ndarray
    evidence: np.ndarray
    share: np.ndarray

    @classmethod
    def learn(
        cls, tokens: TokenizedTexts, labels: np.ndarray, max_features: int
    ) -> tuple[Lexicon, EncodedTexts]:
        """Select the top ``max_features`` by evidence, then document frequency. Return the lexicon and encoded sample.

        The sample's evidence is computed leave-one-out to avoid label leakage, so training texts resemble unseen ones.
        """
        doc_idx = np.repeat(
            np.arange(len(labels), dtype=np.int32), np.diff(tokens.bounds)
        )
        toxic_freq, doc_freq = _count_document_frequencies(
            doc_idx, tokens.words, labels
        )
        base_rate = (toxic_freq.sum() + 1) / (doc_freq.sum() + 2)

        top_features = None
        loo_evidence = np.zeros((2, len(tokens.features), 2), np.float32)
        for column_idx, column in enumerate(tokens.features.T):
            features, word_to_feature = np.unique(column, return_inverse=True)
            toxic_freq, doc_freq = _count_document_frequencies(
                doc_idx, word_to_feature.astype(np.int32)[tokens.words], labels
            )
            stats = pd.DataFrame(
                {
                    "feature": features,
                    "evidence": _compute_evidence(toxic_freq, doc_freq, base_rate),
                    "seen": doc_freq,
                }
            )
            top_features = pd.concat([top_features, stats[doc_freq > 1]]).nlargest(
                max_features, ["evidence", "seen", "feature"]
            )
            for held_out_label, max_evidence in enumerate(
                loo_evidence[:, :, min(column_idx, 1)]
            ):
                loo_toxic_freq = np.clip(toxic_freq - held_out_label, 0, doc_freq - 1)
                np.maximum(
                    max_evidence,
                    _compute_evidence(loo_toxic_freq, doc_freq - 1, base_rate)[
                        word_to_feature
                    ],
                    out=max_evidence,
                )

        row_stats = np.pad(
            [top_features["evidence"], top_features["seen"] / len(labels)],
            ((0, 0), (1, 0)),
        ).astype(np.float32)
        lexicon = cls(top_features["feature"].to_numpy(), *row_stats)
        evidence = loo_evidence[labels.astype(np.int8)[doc_idx], tokens.words]
        return lexicon, EncodedTexts(
            tokens.words, tokens.bounds, lexicon._rows(tokens), evidence
        )

    def read(self, tokens: TokenizedTexts) -> EncodedTexts:
        rows = self._rows(tokens)
        evidence = np.column_stack(
            [self.evidence[rows[:, 0]], self.evidence[rows[:, 1:]].max(axis=1)]
        )
        return EncodedTexts(
            tokens.words, tokens.bounds, rows, evidence.take(tokens.words, axis=0)
        )

    def _rows(self, tokens: TokenizedTexts) -> np.ndarray:
        return (
            self._index.get_indexer(tokens.features.ravel())
            .astype(np.int32)
            .reshape(tokens.features.shape)
            + 1
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.features)


def _compute_evidence(
    toxic_freq: np.ndarray, doc_freq: np.ndarray, base_rate: float
) -> np.ndarray:
    """Compute the log odds ratio of the Wilson lower bound to the base rate, clipped to [0, ``_MAX_EVIDENCE``]."""
    margin = _WILSON_Z_SCORE * np.sqrt(
        toxic_freq * (doc_freq - toxic_freq) / np.maximum(doc_freq, 1)
        + _WILSON_Z_SCORE**2 / 4
    )
    lower_bound = np.maximum(
        (toxic_freq + _WILSON_Z_SCORE**2 / 2 - margin)
        / (doc_freq + _WILSON_Z_SCORE**2),
        base_rate,
    )
    return np.minimum(
        np.log(lower_bound * (1 - base_rate) / ((1 - lower_bound) * base_rate)),
        _MAX_EVIDENCE,
    ) * (doc_freq > 1)


def _count_document_frequencies(
    doc_idx: np.ndarray, feature_ids: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the toxic documents and the total documents that contain each feature ID."""
    pairs = doc_idx.astype(np.int64)
    pairs <<= 32
    pairs |= feature_ids
    pairs.sort()
    pair_features, pair_docs = pairs[run_start_mask(pairs)].view("<i4").reshape(-1, 2).T
    doc_freq = np.bincount(pair_features)
    return (
        np.bincount(pair_features[(labels == 1)[pair_docs]], minlength=len(doc_freq)),
        doc_freq,
    )
