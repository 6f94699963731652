"""Language identification with a byte-level convolutional network.

The network embeds bytes, convolves filters of several widths over a fixed-length window, and
applies max pooling and a softmax classifier (after Kim, 2014). Each text is split into windows,
and its probabilities are the mean of the window probabilities, weighted by byte count.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricframes.llm.ragged import Ragged, map_texts, concat_ranges, sanitise_text
from metricframes.llm.training import (
    Adam,
    Weights,
    collect_sample,
    random_matrix,
    softmax,
    sum_by_row,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

FILTER_WIDTHS = (2, 3, 5)
MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
EMBEDDING_SIZE = 8

# Windows overlap just enough for the widest filter to cover every position of a text.
WINDOW_STEP = 128
WINDOW_BYTES = WINDOW_STEP + MAX_FILTER_WIDTH - 1
TRAINING_WINDOWS_PER_TEXT = 8
WINDOWS_PER_BATCH = 32
LEARNING_RATE = 0.02

_LETTER_PATTERN = r"\p{L}"
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier, holding its labels in ascending order and its network weights."""

    languages: tuple[str, ...]
    weights: Weights

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of the most likely language ``lang_pred`` and its probability ``score``.

        The result is ``und`` and 0 if the text is null or has no letters, or if the model is
        untrained. Ties resolve to the first language.
        """
        return map_texts(
            self._predict, "lang_pred string, score double", sanitise_text(text)
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        probabilities = np.zeros((len(texts), 1 + len(self.languages)))
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letter.any():
            probabilities[has_letter, 1:] = self._probabilities(
                texts.filter(has_letter)
            )
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            probabilities.argmax(1)
        )
        scores = probabilities.max(1).clip(0, 1)
        return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])

    def _probabilities(self, texts: pa.Array) -> np.ndarray:
        windows, byte_counts = split_into_windows(texts)
        batches = np.split(
            windows, range(WINDOWS_PER_BATCH, len(windows), WINDOWS_PER_BATCH)
        )
        pooled = np.concatenate(
            [_convolve(self.weights, batch)[1].max(0) for batch in batches]
        )
        weighted = _classify(self.weights, pooled) * byte_counts.values[:, None]
        totals = np.add.reduceat(weighted, byte_counts.offsets[:-1])
        return totals / totals.sum(1, keepdims=True)


def train_language_model(
    docs: DataFrame,
    max_docs: int = 8_000,
    filters_per_width: int = 16,
    steps: int = 800,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns of a sample of at most ``max_docs`` documents.

    Both sampling and training are balanced across languages. Only a few evenly spaced windows,
    about a kilobyte, are collected from each sampled text. Rows with a null language or no
    letters are ignored.
    """
    labelled = docs.where(F.isnotnull("lang") & F.col("text").rlike(_LETTER_PATTERN))
    counts = dict(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has over {MAX_LANGUAGES} values")
    if not counts:
        return LanguageModel((), {})

    fractions = [max_docs / len(counts) / count for count in counts.values()]
    fraction = F.map_from_arrays(F.lit(list(counts)), F.lit(fractions))[F.col("lang")]
    windows_col = map_texts(_sample_training_windows, "binary", sanitise_text()).alias(
        "windows"
    )
    sample = collect_sample(labelled, "text", fraction, max_docs, "lang", windows_col)

    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    texts = Ragged.from_texts(sample["windows"].combine_chunks())
    windows = texts.values.reshape(-1, WINDOW_BYTES)
    labels = np.repeat(labels, texts.sizes // WINDOW_BYTES)
    return LanguageModel(
        tuple(languages), _fit(windows, labels, filters_per_width, steps)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, replacing existing columns with those names."""
    prediction = model.predict("text")
    return docs.withColumns(
        {"lang_pred": prediction.lang_pred, "score": prediction.score}
    )


def split_into_windows(texts: pa.Array) -> tuple[np.ndarray, Ragged]:
    """Split the lower-cased texts into space-padded windows.

    Return the windows and the byte count of each, excluding overlap and padding.
    """
    data = Ragged.from_texts(pc.utf8_lower(texts))
    counts = -(-data.sizes // WINDOW_STEP)
    window_offsets = concat_ranges(np.zeros_like(counts), counts) * WINDOW_STEP
    remaining = np.repeat(data.sizes, counts) - window_offsets
    padded = np.concatenate([data.values, np.zeros(WINDOW_BYTES, np.uint8)])
    starts = np.repeat(data.offsets[:-1], counts) + window_offsets
    windows = sliding_window_view(padded, WINDOW_BYTES)[starts]
    windows[np.arange(WINDOW_BYTES) >= remaining[:, None]] = _SPACE
    return windows, Ragged.from_sizes(np.minimum(remaining, WINDOW_STEP), counts)


def initialise_weights(
    rng: np.random.Generator, n_filters: int, n_languages: int
) -> Weights:
    """Initialise a network with ``n_filters`` filters of each width."""
    filter_mask = _build_filter_mask(n_filters * len(FILTER_WIDTHS))
    return {
        "embedding": random_matrix(rng, 256, EMBEDDING_SIZE, 0.3),
        "filters": random_matrix(rng, *filter_mask.shape, 0.2) * filter_mask,
        "output": random_matrix(rng, filter_mask.shape[1], n_languages, 0.1),
        "bias": np.zeros(n_languages, np.float32),
    }


def loss_and_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Compute the mean cross-entropy of labelled windows and its gradient for each weight."""
    patches, activations = _convolve(weights, windows)
    pooled = activations.max(0)
    max_idx = activations.argmax(0)
    rows = np.arange(len(windows))
    errors = _classify(weights, pooled)
    loss = -np.log(errors[rows, labels] + 1e-30).mean()
    errors[rows, labels] -= 1
    errors /= len(windows)

    # Max pooling propagates the gradient only to the bytes at each filter's argmax position.
    grad_pooled = errors @ weights["output"].T
    grad_filters = np.einsum("wft,wf->tf", patches[max_idx, rows[:, None]], grad_pooled)
    argmax_bytes = sliding_window_view(windows, MAX_FILTER_WIDTH, axis=1)[
        rows[:, None], max_idx
    ]
    return loss, {
        "embedding": sum_by_row(
            argmax_bytes, grad_pooled[:, :, None] * weights["filters"].T, 256
        ),
        "filters": grad_filters * _build_filter_mask(pooled.shape[1]),
        "output": pooled.T @ errors,
        "bias": errors.sum(0),
    }


def _fit(
    windows: np.ndarray, labels: np.ndarray, n_filters: int, steps: int
) -> Weights:
    rng = np.random.default_rng(0)
    label_counts = np.bincount(labels)
    weights = initialise_weights(rng, n_filters, len(label_counts))
    optimiser = Adam(weights)
    probs = 1 / (label_counts[labels] * len(label_counts))
    for step, batch in enumerate(
        rng.choice(len(labels), (steps, WINDOWS_PER_BATCH), p=probs)
    ):
        _, gradients = loss_and_gradients(weights, windows[batch], labels[batch])
        optimiser.step(gradients, LEARNING_RATE * (1 - step / steps))
    return weights


def _build_filter_mask(n_filters: int) -> np.ndarray:
    """Return a mask of trainable weights, as narrow filters are zero-padded to the widest."""
    widths = np.repeat(FILTER_WIDTHS, n_filters // len(FILTER_WIDTHS))
    return (
        np.arange(MAX_FILTER_WIDTH * EMBEDDING_SIZE)[:, None] < widths * EMBEDDING_SIZE
    )


def _convolve(weights: Weights, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedded input patches and filter activations, indexed by position and window."""
    byte_patches = sliding_window_view(windows.T, MAX_FILTER_WIDTH, axis=0)
    patches = (
        weights["embedding"]
        .take(byte_patches, axis=0)
        .reshape(-1, MAX_FILTER_WIDTH * EMBEDDING_SIZE)
    )
    shape = (WINDOW_STEP, len(windows), -1)
    return patches.reshape(shape), (patches @ weights["filters"]).reshape(shape)


def _classify(weights: Weights, pooled: np.ndarray) -> np.ndarray:
    return softmax(pooled @ weights["output"] + weights["bias"])


def _sample_training_windows(texts: pa.Array) -> pa.Array:
    """Sample up to ``TRAINING_WINDOWS_PER_TEXT`` evenly spaced windows from each text."""
    windows, byte_counts = split_into_windows(texts)
    counts = np.minimum(byte_counts.sizes, TRAINING_WINDOWS_PER_TEXT)
    rows = np.repeat(np.arange(len(texts)), counts)
    indices = concat_ranges(np.zeros_like(counts), counts)
    sampled = windows[
        byte_counts.offsets[rows] + indices * byte_counts.sizes[rows] // counts[rows]
    ]
    return Ragged.from_sizes(sampled.ravel(), counts * WINDOW_BYTES).to_binary()
