"""Language identification with a small convolutional network over raw UTF-8 bytes.

The network embeds the bytes of a fixed-length window, then applies convolutions of several widths,
max pooling and a softmax (Kim, 2014). It is trained in NumPy on a bounded sample of windows. For
inference, a text is split into consecutive windows and their predictions are averaged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, as_column
from skyledger.llm import corpus
from skyledger.llm.batches import iter_chunks, sizes_to_segment_ids, unpack

UNDETERMINED = "und"
WINDOW = 64
EMBEDDING_DIM = 8
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
MAX_TRAINING_TEXTS = 8_000
WINDOWS_PER_TEXT = 6
MAX_LANGUAGES = 2_000
TRAINING_STEPS = 500

# This byte never occurs in valid UTF-8.
_PADDING = 0xFF
_BATCH_WINDOWS = 48
_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class LanguageClassifier:
    """A byte-level CNN. `weights` holds: embedding, one kernel per width, bias, output, output bias."""

    languages: list[str]
    weights: list[np.ndarray]

    @classmethod
    def untrained(
        cls, languages: list[str], num_filters: int, rng: np.random.RandomState
    ) -> LanguageClassifier:
        """Create a classifier with randomly initialised weights."""
        hidden_dim = num_filters * len(FILTER_WIDTHS)
        input_sizes = [width * EMBEDDING_DIM for width in FILTER_WIDTHS]
        kernels = [rng.randn(size, num_filters) / np.sqrt(size) for size in input_sizes]
        output_weights = rng.randn(hidden_dim, len(languages)) / hidden_dim
        embedding = rng.randn(256, EMBEDDING_DIM) / 4
        weights = [
            embedding,
            *kernels,
            np.zeros(hidden_dim),
            output_weights,
            np.zeros(len(languages)),
        ]
        return cls(languages, [weight.astype(np.float32) for weight in weights])

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict the probability of each language for each window."""
        batches = np.array_split(windows, -(-len(windows) // _BATCH_WINDOWS))
        pooled = [
            np.hstack([fmap.max(axis=0) for fmap in self._convolve(batch)[2]])
            for batch in batches
        ]
        return self._classify(np.vstack(pooled))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight array."""
        ngrams, inputs, feature_maps = self._convolve(windows)
        hidden, d_logits = self._classify(
            np.hstack([fmap.max(axis=0) for fmap in feature_maps])
        )
        d_logits[np.arange(len(labels)), labels] -= 1
        d_logits /= len(labels)
        d_pooled = (d_logits @ self.weights[-2].T) * (hidden > 0)

        d_kernels, d_inputs = [], np.zeros_like(inputs)
        for kernel, fmap, d_max in zip(
            self.weights[1:], feature_maps, np.hsplit(d_pooled, len(feature_maps))
        ):
            d_fmap = np.zeros_like(fmap)
            np.put_along_axis(d_fmap, fmap.argmax(axis=0)[None], d_max[None], axis=0)
            d_fmap = d_fmap.reshape(len(inputs), -1)
            d_kernels.append(inputs[:, : len(kernel)].T @ d_fmap)
            d_inputs[:, : len(kernel)] += d_fmap @ kernel.T
        d_bytes = d_inputs.reshape(-1, EMBEDDING_DIM)
        d_embedding = np.column_stack(
            [np.bincount(ngrams.ravel(), column, 256) for column in d_bytes.T]
        )
        return [
            d_embedding,
            *d_kernels,
            d_pooled.sum(axis=0),
            hidden.T @ d_logits,
            d_logits.sum(axis=0),
        ]

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Return the byte n-grams for the widest filter, their embeddings, and a feature map per width.

        Each feature map has shape (position, window, filter).
        """
        max_width = max(FILTER_WIDTHS)
        padded = np.full((WINDOW + max_width - 1, len(windows)), _PADDING, np.intp)
        padded[:WINDOW] = windows.T
        ngrams = np.ascontiguousarray(sliding_window_view(padded, max_width, axis=0))
        inputs = (
            self.weights[0].take(ngrams, axis=0).reshape(-1, max_width * EMBEDDING_DIM)
        )
        feature_maps = [
            inputs[:, : len(kernel)] @ kernel for kernel in self.weights[1:-3]
        ]
        return (
            ngrams,
            inputs,
            [fmap.reshape(WINDOW, len(windows), -1) for fmap in feature_maps],
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bias, output_weights, output_bias = self.weights[-3:]
        hidden = np.maximum(pooled + bias, 0)
        logits = hidden @ output_weights + output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit(
    labelled_df: DataFrame,
    max_texts: int = MAX_TRAINING_TEXTS,
    num_filters: int = FILTERS_PER_WIDTH,
    steps: int = TRAINING_STEPS,
) -> LanguageClassifier:
    """Train on windows from at most `max_texts` rows of `text` and `lang`, balanced across languages.

    Rows with no language or no letters are ignored, and duplicates count once. Training is deterministic
    regardless of row order. Increase `num_filters` and `steps` when there are many languages.
    """
    table = _sample_training_windows(
        labelled_df.select("text", "lang").filter("lang is not null"), max_texts
    ).toArrow()
    table = table.sort_by([("lang", "ascending"), ("window", "ascending")])
    languages, labels = np.unique(table["lang"].to_numpy(), return_inverse=True)
    rng = np.random.RandomState(0)
    model = LanguageClassifier.untrained(languages.tolist(), num_filters, rng)
    if not model.languages:
        return model

    windows, _ = split_into_windows(table["window"])
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in model.weights] for _ in range(2)
    )
    # Adam with linear learning rate decay.
    for step in range(1, steps + 1):
        batch = rng.randint(len(labels), size=_BATCH_WINDOWS)
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        gradients = model.gradients(windows[batch], labels[batch])
        for weight, gradient, m, v in zip(
            model.weights, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
    return model


def predict_language(text: ColumnOrName, model: LanguageClassifier) -> Column:
    """Return a struct of the predicted `lang` and its `score`, the mean probability over the text's bytes.

    The result is `UNDETERMINED` with score 0 if the text is null or has no letters, or if the model has
    no languages. Ties are broken alphabetically.
    """

    @F.arrow_udf("lang string, score double")
    def classify(texts: pa.Array) -> pa.Array:
        votes = np.zeros((len(texts), 1 + len(model.languages)))
        for rows, chunk in iter_chunks(texts):
            windows, text_indices = split_into_windows(chunk)
            if len(windows) and model.languages:
                byte_counts = (windows != _PADDING).sum(axis=1, keepdims=True)
                np.add.at(
                    votes[rows, 1:],
                    text_indices,
                    model.probabilities(windows) * byte_counts,
                )
        predictions = pa.array([UNDETERMINED, *model.languages]).take(
            votes.argmax(axis=1)
        )
        scores = votes.max(axis=1) / np.maximum(votes.sum(axis=1), 0.5)
        return pa.StructArray.from_arrays([predictions, scores], ["lang", "score"])

    return classify(F.when(_has_letter(text), as_column(text)))


def split_into_windows(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return rows of `WINDOW` bytes, with each text's last row padded, and the text index of each row."""
    content, sizes = unpack(texts, np.uint8)
    padded = np.insert(content, np.repeat(np.cumsum(sizes), -sizes % WINDOW), _PADDING)
    return padded.reshape(-1, WINDOW), sizes_to_segment_ids(-(-sizes // WINDOW))


def _has_letter(text: ColumnOrName) -> Column:
    return as_column(text).rlike(r"\p{L}")


def _sample_training_windows(labelled_df: DataFrame, max_texts: int) -> DataFrame:
    """Sample windows at pseudorandom offsets. Slicing on the executors avoids transferring whole texts."""
    lang_counts = labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"There are over {MAX_LANGUAGES} different languages")
    fractions = (
        F.when(F.col("lang") == lang, max_texts / len(lang_counts) / n)
        for lang, n in lang_counts
    )
    is_sampled = corpus.uniform("text", "language") < F.coalesce(*fractions, F.lit(0))
    sampled = labelled_df.filter(is_sampled & _has_letter("text"))
    content = F.col("text").cast("binary")
    num_offsets = F.greatest(F.length(content) - WINDOW // 4, F.lit(1))
    starts = (
        F.pmod(F.xxhash64(content, F.lit(i)), num_offsets)
        for i in range(WINDOWS_PER_TEXT)
    )
    windows = F.array(
        *(F.substring(content, start.cast("int") + 1, WINDOW) for start in starts)
    )
    distinct_windows = sampled.select(
        "lang", F.explode(windows).alias("window")
    ).distinct()
    return distinct_windows.orderBy(F.xxhash64("lang", "window")).limit(
        max_texts * WINDOWS_PER_TEXT
    )
