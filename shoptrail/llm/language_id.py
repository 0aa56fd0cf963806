"""Language identification with a convolutional network over UTF-8 bytes.

The network applies a byte embedding, convolution filters of several widths over a fixed-length window, max
pooling, and a softmax over languages (following Kim, EMNLP 2014). The model is small: it is trained in NumPy on
a bounded sample, then serialized with the tasks that run inference on every window of every text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import (
    SLICE_BYTES,
    bounded_ranges,
    to_byte_buffer,
    lengths_to_offsets,
)
from shoptrail.llm.documents import text_or_empty

UNDETERMINED = "und"

_PREDICTION_TYPE = "struct<lang_pred: string, score: double>"

# Small enough for the filter activations to fit in the CPU cache.
_WINDOWS_PER_BATCH = 32


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters.

    The training sample is limited to about ``max_per_language`` distinct texts per language and at most
    ``max_documents`` overall. Each text contributes one excerpt of ``excerpt_chars`` characters at a random offset.
    """

    max_documents: int = 20_000
    max_per_language: int = 1000
    excerpt_chars: int = 600
    window_bytes: int = 128
    embedding_size: int = 8
    filter_widths: tuple[int, ...] = (2, 3, 5)
    filters_per_width: int = 16
    steps: int = 600
    batch_size: int = 64
    learning_rate: float = 0.02
    seed: int = 0


class ModelWeights(NamedTuple):
    """Network parameters, or their gradients. Narrow filters are zero-padded to the maximum width."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def byte_grams(self, windows: np.ndarray) -> np.ndarray:
        """Return the byte n-grams that the filters cover, indexed by position and window."""
        return sliding_window_view(
            windows.T, len(self.filters) // self.embedding.shape[1], axis=0
        )

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Return the convolution output, indexed by position, window and filter."""
        patches = self.embedding.take(self.byte_grams(windows), axis=0)
        return (patches.reshape(-1, len(self.filters)) @ self.filters).reshape(
            *patches.shape[:2], -1
        )

    def classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ReLU features and language probabilities for each window."""
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ModelWeights:
        """Compute gradients of the mean cross-entropy loss. Max pooling backpropagates only to the argmax position."""
        activations = self.responses(windows)
        rows = np.arange(len(labels))
        features, logit_grads = self.classify(activations.max(axis=0))
        logit_grads[rows, labels] -= 1
        logit_grads /= len(labels)
        feature_grads = (logit_grads @ self.output.T) * (features > 0)
        argmax_ngrams = self.byte_grams(windows)[
            activations.argmax(axis=0), rows[:, None]
        ]
        patches = self.embedding[argmax_ngrams]
        filter_grads = np.einsum("nfwd,nf->wdf", patches, feature_grads).reshape(
            self.filters.shape
        )
        patch_grads = (feature_grads[:, :, None] * self.filters.T).reshape(
            -1, patches.shape[-1]
        )
        embedding_grads = np.stack(
            [
                np.bincount(argmax_ngrams.ravel(), column, 256)
                for column in patch_grads.T
            ],
            axis=1,
        )
        return ModelWeights(
            embedding_grads,
            filter_grads,
            feature_grads.sum(axis=0),
            features.T @ logit_grads,
            logit_grads.sum(axis=0),
        )


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, window_size: int
) -> np.ndarray:
    """Extract windows of ``window_size`` bytes, zero-padded beyond their ``lengths``."""
    positions = np.arange(window_size)
    return data.take(starts[:, None] + positions, mode="clip") * (
        positions < lengths[:, None]
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. Without labelled data, ``languages`` is empty and ``weights`` is ``None``."""

    languages: Sequence[str]
    weights: ModelWeights | None
    window_bytes: int

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return probabilities by text and language, averaged over each text's windows and weighted by byte count.

        Windows overlap just enough that every byte n-gram is fully contained in one of them.
        """
        data, offsets = to_byte_buffer(texts)
        stride = len(self.weights.byte_grams(np.empty((1, self.window_bytes))))
        window_counts = -(-np.diff(offsets) // stride)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        starts = offsets[text_indices] + stride * (
            np.arange(len(text_indices))
            - lengths_to_offsets(window_counts)[text_indices]
        )
        remaining_bytes = offsets[text_indices + 1] - starts
        pooled = np.empty((len(starts), len(self.weights.filter_bias)), np.float32)
        for begin in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch = slice(begin, begin + _WINDOWS_PER_BATCH)
            windows = _extract_windows(
                data, starts[batch], remaining_bytes[batch], self.window_bytes
            )
            pooled[batch] = self.weights.responses(windows).max(axis=0)
        totals = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            totals,
            text_indices,
            self.weights.classify(pooled)[1]
            * np.minimum(remaining_bytes, stride)[:, None],
        )
        return totals / np.maximum(np.diff(offsets), 1)[:, None]

    def predict(self) -> Column:
        """Return a ``lang_pred, score`` struct column computed from the ``text`` column alone.

        The score is the language's probability over the full text, regardless of length. Ties go to the language
        that sorts first. A text that is null or has no letters gets ``und`` and 0, as does every text if the
        model has no languages (e.g. after fitting on empty input). Duplicate rows get the same prediction.
        """
        undetermined = F.struct(F.lit(UNDETERMINED), F.lit(0.0)).cast(_PREDICTION_TYPE)
        if not self.languages:
            return undetermined

        @F.arrow_udf(_PREDICTION_TYPE)
        def predict_language(texts: pa.Array) -> pa.Array:
            probs = np.empty((len(texts), len(self.languages)))
            for begin, end in bounded_ranges(to_byte_buffer(texts)[1], SLICE_BYTES):
                probs[begin:end] = self.probabilities(texts[begin:end])
            predictions = pa.array(self.languages).take(probs.argmax(axis=1))
            return pa.StructArray.from_arrays(
                [predictions, probs.max(axis=1).clip(0, 1)], ["lang_pred", "score"]
            )

        return F.when(
            _has_letter(text_or_empty()), predict_language(text_or_empty())
        ).otherwise(undetermined)


def _train(
    texts: pa.Array, class_counts: np.ndarray, config: TrainingConfig
) -> ModelWeights:
    """Train with Adam on random windows. ``texts`` must be sorted by language, with ``class_counts`` texts for each.

    Languages are sampled uniformly, and half of the windows are truncated to mimic the last window of a text.
    """
    rng = np.random.default_rng(config.seed)
    window_size = config.window_bytes
    widths = np.repeat(config.filter_widths, config.filters_per_width)
    filter_mask = (
        np.arange(widths.max() * config.embedding_size)[:, None]
        < widths * config.embedding_size
    )
    initial_params = (
        rng.normal(size=(256, config.embedding_size)),
        rng.normal(size=filter_mask.shape)
        * filter_mask
        / np.sqrt(filter_mask.sum(axis=0)),
        np.zeros(len(widths)),
        rng.normal(size=(len(widths), len(class_counts))) / len(widths),
        np.zeros(len(class_counts)),
    )
    weights = ModelWeights(*(param.astype(np.float32) for param in initial_params))
    first_moments = [np.zeros_like(param) for param in initial_params]
    second_moments = [np.zeros_like(param) for param in initial_params]
    data, offsets = to_byte_buffer(texts)
    for step in range(1, config.steps + 1):
        labels = rng.integers(len(class_counts), size=config.batch_size)
        text_indices = lengths_to_offsets(class_counts)[labels] + rng.integers(
            class_counts[labels]
        )
        lengths = np.minimum(
            rng.integers(1, 2 * window_size, len(labels)).clip(max=window_size),
            np.diff(offsets)[text_indices],
        )
        starts = rng.integers(
            offsets[text_indices], offsets[text_indices + 1] - lengths + 1
        )
        gradients = weights.gradients(
            _extract_windows(data, starts, lengths, window_size), labels
        )
        gradients.filters[~filter_mask] = 0
        learning_rate = config.learning_rate * (1 - (step - 1) / config.steps)
        for param, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= (
                learning_rate
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
    return weights


def fit_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``. Rows with no label or no letters are excluded.

    Sampling uses a hash of the text, so the model is independent of row order and other columns, and duplicates
    count once. Each language is downsampled based on its own count, so its rows need not be shuffled to one task.
    """
    text_hash = F.xxhash64(F.lit(config.seed), "text")
    texts = labelled_docs.select(
        F.col("lang").cast("string"), text_or_empty()
    ).withColumn("draw", text_hash)
    texts = texts.filter(F.col("lang").isNotNull() & _has_letter(F.col("text")))
    lang_stats = texts.groupBy("lang").agg(
        F.approx_count_distinct("draw").alias("size"), F.min("draw").alias("least")
    )
    # Estimate each text's rank by hash within its language. The first text of each language has rank exactly 0.
    rank = (
        (F.col("draw").cast("double") - F.col("least").cast("double"))
        / 2.0**64
        * F.col("size")
    )
    excerpt_start = (
        F.pmod(
            "draw", F.greatest(F.length("text") - config.excerpt_chars + 1, F.lit(1))
        )
        + 1
    )
    sample = (
        texts.join(
            F.broadcast(
                lang_stats.orderBy(F.desc("size"), "lang").limit(config.max_documents)
            ),
            "lang",
        )
        .filter(rank < config.max_per_language)
        .select(
            rank.alias("rank"),
            "draw",
            "lang",
            F.substring("text", excerpt_start, config.excerpt_chars).alias("text"),
        )
        .distinct()
        .orderBy("rank", "draw", "lang")
        .limit(config.max_documents)
        .toArrow()
    )
    if not sample.num_rows:
        return LanguageModel((), None, config.window_bytes)
    sample = sample.sort_by([("lang", "ascending"), ("draw", "ascending")])
    languages, class_counts = sample["lang"].value_counts().flatten()
    weights = _train(sample["text"].combine_chunks(), class_counts.to_numpy(), config)
    return LanguageModel(tuple(languages.to_pylist()), weights, config.window_bytes)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose text contains a letter and has a language score of at least ``min_score``, preserving all columns.

    A model with no languages cannot score texts, so every text that contains a letter is kept.
    """
    is_confident = (
        model.predict()["score"] >= min_score if model.languages else F.lit(True)
    )
    return docs.filter(_has_letter(text_or_empty()) & is_confident)
