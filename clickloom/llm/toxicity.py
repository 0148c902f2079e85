"""Toxicity scoring with a bidirectional recurrent network over word and character features.

The network scores overlapping windows of a text, and the top few local maxima (peaks) are summed into its log odds.
Toxic content therefore has the same weight regardless of document length, while a single ambiguous word is not enough
to flag a document. Labels are document-level, so training runs in rounds: each finds the peaks of every sampled text
and fits them to its label.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from clickloom.llm.arrays import concat_ranges, run_start_mask
from clickloom.llm.lexicon import Lexicon, EncodedTexts, TokenizedTexts
from clickloom.llm.recurrent import init_parameters, sigmoid, window_logits
from clickloom.llm.sampling import sample_per_label, text_bytes
from clickloom.llm.tasks import broadcast_if_small, make_text_udf
from clickloom.runtime import checkpoint

log = logging.getLogger(__name__)

TOXICITY_THRESHOLD = 0.7
_WINDOWS_PER_BATCH = 512
# Initial log odds of a text with no toxic windows.
_INITIAL_CLEAN_LOG_ODDS = -4.0


@dataclass(frozen=True)
class ToxicityOptions:
    """Network and training hyperparameters.

    Attributes:
        window: window size in words. Windows start every ``stride`` words; the last is aligned to the end of the text.
        peaks: number of top peaks used to score a text. A peak is a window that scores higher than its neighbours.
        sample_rows: maximum number of training documents per label.
        sample_bytes: maximum bytes of text per label taken from those documents. May be exceeded by one document.
        toxic_share: fraction of each batch drawn from toxic texts.
        embedding_rate: learning rate for a feature present in every text. Rarer features use a lower rate to avoid
            overfitting.
        dropout: fraction of words whose embeddings are masked in each training step.
    """

    window: int = 32
    stride: int = 24
    peaks: int = 3
    lexicon_size: int = 30_000
    embedding_width: int = 7
    hidden_width: int = 16
    sample_rows: int = 20_000
    sample_bytes: int = 8 << 20
    rounds: int = 4
    steps_per_round: int = 75
    batch_size: int = 48
    toxic_share: float = 1 / 3
    rate: float = 0.01
    embedding_rate: float = 0.01
    dropout: float = 0.1
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.stride <= self.window:
            raise ValueError(
                "the stride must be between 1 and the window, or words would go unread"
            )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier whose size depends only on its options."""

    options: ToxicityOptions
    lexicon: Lexicon
    parameters: dict[str, np.ndarray]

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        options: ToxicityOptions = ToxicityOptions(),
    ) -> ToxicityModel:
        """Train on a bounded sample of the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels_df``.

        Other labels are ignored, and a document with conflicting labels is treated as toxic. If either class has no
        text containing words, training is skipped and the model scores every text 0.
        """
        valid_labels_df = labels_df.where(col("toxic").cast("int").isin(0, 1)).groupBy(
            "doc_id"
        )
        valid_labels_df = valid_labels_df.agg(
            F.max(col("toxic").cast("int")).alias("label")
        )
        matched_labels_df = checkpoint(
            valid_labels_df.join(
                docs_df.select("doc_id").distinct(), "doc_id", "left_semi"
            )
        )
        sampled_labels_df = broadcast_if_small(
            checkpoint(sample_per_label(matched_labels_df, lit(1), options.sample_rows))
        )
        texts_df = (
            docs_df.select("doc_id", "text")
            .join(sampled_labels_df, "doc_id")
            .select("label", "text")
            .dropna()
        )
        sample = sample_per_label(
            texts_df, text_bytes(), options.sample_bytes
        ).toArrow()
        sample = sample.sort_by([("label", "ascending"), ("text", "ascending")])
        return cls.train(
            sample["text"].combine_chunks(), sample["label"].to_numpy(), options
        )

    @classmethod
    def train(
        cls, texts: pa.Array, labels: np.ndarray, options: ToxicityOptions
    ) -> ToxicityModel:
        """Train on an in-memory sample using Adam."""
        rng = np.random.default_rng(options.seed)
        lexicon, encoded = Lexicon.learn(
            TokenizedTexts.of_sample(texts), labels, options.lexicon_size
        )
        parameters = init_parameters(
            rng, 2 * options.embedding_width + 2, options.hidden_width
        )
        parameters["embeddings"] = np.zeros(
            (len(lexicon.evidence), options.embedding_width), np.float32
        )
        parameters["clean_odds"] = np.full(1, _INITIAL_CLEAN_LOG_ODDS, np.float32)
        model = cls(options, lexicon, parameters)
        windows = _Windows.over(encoded, options)
        if len(np.unique(labels[windows.texts])) < 2:
            log.warning(
                "there are not both toxic and clean texts to learn from, so every text will score 0"
            )
            parameters["clean_odds"][:] = -np.inf
            return model

        learning_rates = dict.fromkeys(parameters, options.rate)
        learning_rates["embeddings"] = options.embedding_rate * lexicon.share[:, None]
        optimizer = _Adam(
            parameters, learning_rates, options.rounds * options.steps_per_round
        )
        num_positives = round(options.batch_size * options.toxic_share)
        targets = (np.arange(options.batch_size) < num_positives).astype(np.float32)
        for round_index in range(options.rounds):
            peaks = windows.peaks(
                model._logits(encoded, windows)
                if round_index
                else windows.evidence(encoded)
            )
            toxic_peaks, clean_peaks = (
                peaks[labels[windows.texts[peaks[:, 0]]] == label] for label in (1, 0)
            )
            for _ in range(options.steps_per_round):
                sampled_peaks = [
                    rng.choice(toxic_peaks, num_positives),
                    rng.choice(clean_peaks, len(targets) - num_positives),
                ]
                optimizer.step(
                    model._gradients(
                        encoded, windows, np.concatenate(sampled_peaks), targets, rng
                    )
                )
        return model

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` from 0 to 1 for each row. Null texts and texts without words score 0."""
        return docs_df.select(
            "doc_id", self._score(docs_df.sparkSession).alias("score")
        )

    def drop_toxic(
        self, docs_df: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows of ``docs_df`` that score below the threshold."""
        return docs_df.where(self._score(docs_df.sparkSession) < threshold)

    def score_texts(self, texts: pa.Array) -> pa.Array:
        encoded = self.lexicon.read(TokenizedTexts.of(texts))
        windows = _Windows.over(encoded, self.options)
        scores = np.zeros(len(texts))
        logits = self._logits(encoded, windows)
        peaks = windows.peaks(logits)
        scores[windows.texts[peaks[:, 0]]] = self._probabilities(
            np.nonzero(peaks >= 0)[0], logits[peaks[peaks >= 0]]
        )
        return pa.array(scores)

    def _probabilities(
        self, text_indices: np.ndarray, peak_logits: np.ndarray
    ) -> np.ndarray:
        return sigmoid(
            self.parameters["clean_odds"]
            + np.bincount(text_indices, np.logaddexp(0, peak_logits))
        )

    def _score(self, spark: SparkSession) -> Column:
        broadcast_model = spark.sparkContext.broadcast(self)
        return make_text_udf(
            spark, lambda texts: broadcast_model.value.score_texts(texts), "double"
        )("text")

    def _logits(self, encoded: EncodedTexts, windows: _Windows) -> np.ndarray:
        embeddings = self._embed(encoded.rows)
        logits = np.empty(len(windows.texts))
        for start in range(0, len(logits), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            positions, token_mask = windows.take(batch).tokens()
            inputs = _inputs(
                embeddings.take(encoded.words[positions], 0),
                encoded.evidence.take(positions, 0),
                token_mask,
            )
            logits[batch] = window_logits(self.parameters, inputs, token_mask)[0]
        return logits

    def _gradients(
        self,
        encoded: EncodedTexts,
        windows: _Windows,
        peaks: np.ndarray,
        targets: np.ndarray,
        rng: np.random.Generator,
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean log loss for a batch of texts, each represented by a row of ``peaks``."""
        text_indices, (positions, token_mask) = (
            np.nonzero(peaks >= 0)[0],
            windows.take(peaks[peaks >= 0]).tokens(),
        )
        feature_ids = encoded.rows[encoded.words[positions]]
        keep_prob = np.float32(1 - self.options.dropout)
        dropout_mask = ((rng.random(positions.shape) < keep_prob) & token_mask)[
            ..., None
        ] / keep_prob
        inputs = _inputs(
            self._embed(feature_ids) * dropout_mask,
            encoded.evidence[positions],
            token_mask,
        )
        logits, backward = window_logits(self.parameters, inputs, token_mask)
        errors = (
            (self._probabilities(text_indices, logits) - targets) / len(targets)
        ).astype(logits.dtype)
        input_grads, gradients = backward(errors[text_indices] * sigmoid(logits))
        gradients["clean_odds"] = errors.sum(keepdims=True)

        word_grads, affix_grads = np.split(
            input_grads.transpose(0, 2, 1)[..., :-2] * dropout_mask, 2, axis=-1
        )
        num_affixes = feature_ids.shape[-1] - 1
        num_embeddings = len(self.parameters["embeddings"])
        feature_grads = np.stack(
            [word_grads, *[affix_grads / num_affixes] * num_affixes], axis=-2
        ).reshape(feature_ids.size, -1)
        gradients["embeddings"] = np.column_stack(
            [
                np.bincount(feature_ids.ravel(), column, num_embeddings)
                for column in feature_grads.T
            ]
        )
        return gradients

    def _embed(self, feature_ids: np.ndarray) -> np.ndarray:
        """Concatenate each word's embedding with the mean embedding of its affixes."""
        word, *affixes = (
            self.parameters["embeddings"].take(ids, axis=0)
            for ids in np.moveaxis(feature_ids, -1, 0)
        )
        return np.concatenate([word, sum(affixes) / len(affixes)], axis=-1)


@dataclass(frozen=True)
class _Windows:
    """Sliding windows, each stored as a text index, a starting token offset and the end offset of its text."""

    options: ToxicityOptions
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def over(cls, encoded: EncodedTexts, options: ToxicityOptions) -> _Windows:
        lengths = np.diff(encoded.bounds)
        last_start = np.maximum(lengths - options.window, 0)
        counts = (-(-last_start // options.stride) + 1) * (lengths > 0)
        text_indices = np.repeat(np.arange(len(lengths)), counts)
        offsets = np.minimum(
            concat_ranges(np.zeros_like(counts), counts) * options.stride,
            last_start[text_indices],
        )
        return cls(
            options,
            text_indices,
            encoded.bounds[text_indices] + offsets,
            encoded.bounds[text_indices + 1],
        )

    def take(self, indices: np.ndarray | slice) -> _Windows:
        return _Windows(
            self.options, self.texts[indices], self.starts[indices], self.ends[indices]
        )

    def tokens(self) -> tuple[np.ndarray, np.ndarray]:
        """Return token positions and a mask that is false for padding, both indexed by (time step, window)."""
        positions = self.starts + np.arange(self.options.window)[:, None]
        return np.minimum(positions, self.ends - 1), positions < self.ends

    def evidence(self, encoded: EncodedTexts) -> np.ndarray:
        return encoded.evidence.max(axis=1)[self.tokens()[0]].max(axis=0)

    def peaks(self, scores: np.ndarray) -> np.ndarray:
        """Return the window indices of the highest local maxima, one row per text with windows, padded with -1."""
        is_first = run_start_mask(self.texts)
        is_rising = scores > np.roll(scores, 1)
        maxima = np.flatnonzero(
            (is_first | is_rising) & np.roll(is_first | ~is_rising, -1)
        )
        maxima = maxima[np.lexsort((-scores[maxima], self.texts[maxima]))]
        _, starts, row_indices = np.unique(
            self.texts[maxima], return_index=True, return_inverse=True
        )
        rank = np.arange(len(maxima)) - starts[row_indices]
        peaks = np.full((len(starts), self.options.peaks), -1)
        in_top_k = rank < self.options.peaks
        peaks[row_indices[in_top_k], rank[in_top_k]] = maxima[in_top_k]
        return peaks


class _Adam:
    """Adam optimizer with in-place updates and linear learning rate decay to zero."""

    def __init__(
        self,
        parameters: dict[str, np.ndarray],
        learning_rates: dict[str, float | np.ndarray],
        steps: int,
    ) -> None:
        self._parameters = parameters
        self._rates = learning_rates
        self._all_steps = steps
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *values.shape), np.float32)
            for name, values in parameters.items()
        }

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        decay_factor = 1 - self._steps / self._all_steps
        self._steps += 1
        scale = decay_factor * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._parameters[name] -= (
                self._rates[name]
                * scale
                * first_moment
                / (np.sqrt(second_moment) + 1e-6)
            )


def _inputs(
    embeddings: np.ndarray, evidence: np.ndarray, token_mask: np.ndarray
) -> np.ndarray:
    inputs = np.concatenate([embeddings, evidence], axis=-1)
    inputs[~token_mask] = 0
    return inputs.transpose(0, 2, 1)
