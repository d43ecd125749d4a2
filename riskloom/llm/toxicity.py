"""Toxicity scoring with a recurrent network over sliding windows of words.

Each word is represented by two vectors: a word embedding and the sum of its character n-gram
embeddings, which generalise to inflections and spellings not seen in training. A text's score is
the maximum over its windows. Training follows the same rule: a document's label is applied to its
current highest-scoring window.

Every word and n-gram is a feature. The most frequent features and those predictive of toxicity have
dedicated embeddings. Out-of-vocabulary features are hashed into a fixed number of shared buckets.
"""

from __future__ import annotations

import io
import json
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from riskloom.llm import ragged
from riskloom.llm.adam import Adam
from riskloom.llm.labelled import LabelledSample, count_labels, collect_labelled_sample
from riskloom.llm.recurrent import ForwardPass, init_weights, sigmoid
from riskloom.llm.texts import map_texts
from riskloom.llm.word_features import (
    WordFeatures,
    WordTable,
    select_features,
    deduplicate_documents,
)
from riskloom.sources.files import read_bytes, write_bytes

THRESHOLD = 0.3
_WINDOW_BATCH_SIZE = 512
_FEATURE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class ToxicitySettings:
    """Network architecture and training hyperparameters.

    ``max_documents`` and ``max_bytes`` limit the size of the labelled training sample.
    ``shared_rows`` is the number of hash buckets for out-of-vocabulary words and n-grams.
    """

    window_words: int = 128
    stride_words: int = 96
    embedding_size: int = 8
    hidden_size: int = 8
    max_documents: int = 4_000
    max_bytes: int = 16 << 20
    epochs: int = 3
    steps_per_epoch: int = 60
    windows_per_step: int = 96
    learning_rate: float = 0.02
    embedding_learning_rate: float = 0.001
    seed: int = 0
    shared_rows: int = 1 << 16

    def __post_init__(self) -> None:
        if not 0 < self.stride_words <= self.window_words:
            raise ValueError(
                "the stride must be positive and leave no gap between windows"
            )
        if self.shared_rows < 1:
            raise ValueError(
                "words outside the vocabulary need at least one shared row"
            )


class _Windows(NamedTuple):
    """Start and end word positions of each window; ``bounds`` holds per-text window offsets."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier with a hashed word and n-gram vocabulary, embeddings and weights."""

    settings: ToxicitySettings
    vocabulary: np.ndarray
    weights: dict[str, np.ndarray]

    def score(self, text: Column | str) -> Column:
        """Return the toxicity probability as a column. Nulls and texts with no words score 0."""
        return map_texts(lambda texts: pa.array(self.scores(texts)), text, "double")

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity probability of each text in an Arrow batch."""
        words = WordTable.of(texts)
        windows = self._windows(words)
        logits = self._logits(self._embed(self._features(words)), words, windows)
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(max_logits, ragged.offsets_to_segment_ids(windows.bounds), logits)
        return sigmoid(max_logits)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a single file."""
        buffer = io.BytesIO()
        settings_json = json.dumps(asdict(self.settings))
        np.savez(
            buffer, settings=settings_json, vocabulary=self.vocabulary, **self.weights
        )
        write_bytes(spark, path, buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by ``save``."""
        arrays = dict(np.load(io.BytesIO(read_bytes(spark, path))))
        settings = ToxicitySettings(**json.loads(arrays.pop("settings").item()))
        # Zero-pad the embeddings so that models saved without hash buckets keep their scores.
        num_missing = (
            len(arrays["vocabulary"]) + settings.shared_rows - len(arrays["embeddings"])
        )
        arrays["embeddings"] = np.pad(arrays["embeddings"], ((0, num_missing), (0, 0)))
        return cls(settings, arrays.pop("vocabulary"), arrays)

    @classmethod
    def train(
        cls, sample: LabelledSample, settings: ToxicitySettings, odds: float
    ) -> ToxicityModel:
        """Train on a collected sample. With no toxic examples, the model scores every text near 0.

        ``odds`` is the ratio of toxic to clean documents in the full labelled dataset. It cannot be
        estimated from the sample, where each class is capped.
        """
        rng = np.random.default_rng(settings.seed)
        deduped_idx = deduplicate_documents(WordTable.of(sample.texts))
        words = WordTable.of(sample.texts.take(deduped_idx))
        labels = sample.labels[deduped_idx]
        vocabulary, log_ratios = select_features(words, labels)
        weights = init_weights(2 * settings.embedding_size, settings.hidden_size, rng)
        # Initialise embeddings along one direction, scaled by each feature's toxicity log ratio.
        direction = rng.choice([-0.1, 0.1], settings.embedding_size)
        log_ratios = np.pad(log_ratios, (0, settings.shared_rows))
        weights["embeddings"] = np.outer(log_ratios, direction).astype(np.float32)
        model = cls(settings, vocabulary, weights)
        if labels.any():
            model._descend(words, labels, rng)
            # Training uses class-balanced sampling, so correct the bias to the true prior odds.
            weights["output_bias"] += np.log(odds)
        else:
            weights["output_bias"][0] = -20
        return model

    def _descend(
        self, words: WordTable, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        settings = self.settings
        features = self._features(words)
        windows = self._windows(words)
        doc_idx = ragged.offsets_to_segment_ids(windows.bounds)
        clean_idx = np.flatnonzero(labels[doc_idx] == 0)
        network_optimiser = Adam(self.weights, settings.learning_rate)
        embedding_optimiser = Adam(self.weights, settings.embedding_learning_rate)
        cum_norm = np.append(
            0, np.cumsum(np.abs(self._embed(features)).sum(axis=1)[words.numbers])
        )
        window_scores = cum_norm[windows.ends] - cum_norm[windows.starts]
        for epoch in range(settings.epochs):
            if epoch:
                window_scores = self._logits(self._embed(features), words, windows)
            top_idx = np.lexsort((window_scores, doc_idx))[windows.bounds[1:] - 1]
            pools = list(
                filter(len, [top_idx[labels == 1], top_idx[labels == 0], clean_idx])
            )
            for _ in range(settings.steps_per_epoch):
                samples_per_pool = settings.windows_per_step // len(pools)
                batch = np.concatenate(
                    [rng.choice(pool, samples_per_pool) for pool in pools]
                )
                word_ids, mask = self._window_words(words, windows, batch)
                gradients = self._gradients(
                    features, word_ids, mask, labels[doc_idx[batch]]
                )
                embedding_optimiser.step({"embeddings": gradients.pop("embeddings")})
                network_optimiser.step(gradients)

    def _gradients(
        self,
        features: WordFeatures,
        word_ids: np.ndarray,
        mask: np.ndarray,
        labels: np.ndarray,
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss for a batch of windows."""
        unique_ids, inverse_idx = np.unique(word_ids, return_inverse=True)
        batch_features = features.of_words(unique_ids)
        vectors = self._embed(batch_features)
        forward_pass = ForwardPass(
            self.weights, vectors[inverse_idx].transpose(0, 2, 1), mask
        )
        grad_logits = (sigmoid(forward_pass.logits) - labels.astype(np.float32)) / len(
            labels
        )
        gradients, grad_inputs = forward_pass.gradients(grad_logits)
        grad_vectors = np.zeros_like(vectors)
        np.add.at(grad_vectors, inverse_idx, grad_inputs.transpose(0, 2, 1))
        grad_sums = (grad_vectors * (1 - vectors**2)).reshape(
            -1, self.settings.embedding_size
        )
        gradients["embeddings"] = np.zeros_like(self.weights["embeddings"])
        for grad_rows, grad_segments in zip(gradients["embeddings"].T, grad_sums.T):
            np.add.at(
                grad_rows,
                batch_features.rows,
                np.repeat(grad_segments, np.diff(batch_features.bounds)),
            )
        return gradients

    def _features(self, words: WordTable) -> WordFeatures:
        return words.features(self.vocabulary, self.settings.shared_rows)

    def _embed(self, features: WordFeatures) -> np.ndarray:
        """Return each word's embedding concatenated with its pooled character n-gram embedding."""
        embeddings = self.weights["embeddings"]
        sums = np.empty(
            (len(features.bounds) - 1, embeddings.shape[1]), embeddings.dtype
        )
        for batch in ragged.iter_batch_slices(features.bounds, _FEATURE_BATCH_SIZE):
            offsets = features.bounds[batch.start : batch.stop + 1]
            vectors = embeddings.take(features.rows[offsets[0] : offsets[-1]], axis=0)
            sums[batch] = ragged.segment_sum(vectors, offsets - offsets[0])
        return np.tanh(sums).reshape(-1, 2 * self.settings.embedding_size)

    def _windows(self, words: WordTable) -> _Windows:
        width = self.settings.window_words
        stride = self.settings.stride_words
        lengths = np.diff(words.bounds)
        window_counts = (lengths > 0) + (
            np.maximum(lengths - width, 0) + stride - 1
        ) // stride
        offsets = ragged.lengths_to_offsets(window_counts)
        doc_idx = ragged.offsets_to_segment_ids(offsets)
        starts = words.bounds[doc_idx] + stride * (
            np.arange(offsets[-1]) - offsets[doc_idx]
        )
        return _Windows(
            starts, np.minimum(starts + width, words.bounds[doc_idx + 1]), offsets
        )

    def _window_words(
        self, words: WordTable, windows: _Windows, batch: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word IDs for a batch of windows, and a mask that is false for padding."""
        positions = (
            windows.starts[batch] + np.arange(self.settings.window_words)[:, None]
        )
        ends = windows.ends[batch]
        return words.numbers[np.minimum(positions, ends - 1)], positions < ends

    def _logits(
        self, vectors: np.ndarray, words: WordTable, windows: _Windows
    ) -> np.ndarray:
        logits = np.empty(len(windows.starts), np.float32)
        for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            word_ids, mask = self._window_words(words, windows, batch)
            inputs = vectors.take(word_ids, axis=0).transpose(0, 2, 1)
            logits[batch] = ForwardPass(self.weights, inputs, mask).logits
        return logits


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train on a size-limited sample of the documents labelled 1 (toxic) or 0 in ``labels_df``.

    Scores are calibrated to the toxicity base rate of all labelled documents, so the meaning of a
    threshold does not depend on the sampling fraction.
    """
    sample = collect_labelled_sample(
        docs_df, labels_df, label_col, settings.max_documents, settings.max_bytes
    )
    num_clean, num_toxic = count_labels(docs_df, labels_df, label_col)
    return ToxicityModel.train(sample, settings, num_toxic / max(num_clean, 1))


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if score >= ``threshold``, else 0).

    Scores depend only on the text and need no shuffle. Every row is scored, regardless of its ID.
    """
    scored_df = docs_df.select("doc_id", model.score("text").alias("score"))
    return scored_df.withColumn(
        "predicted", (scored_df["score"] >= threshold).cast("int")
    )
