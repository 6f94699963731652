"""Shared training utilities for the small NumPy models: bounded sampling and an optimiser."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Weights = dict[str, np.ndarray]


def collect_sample(
    docs: DataFrame,
    content_col: str,
    fraction: Column,
    max_rows: int,
    *columns: Column | str
) -> pa.Table:
    """Collect ``columns`` for about ``fraction`` of the documents, capped at ``max_rows`` rows.

    Sampling uses a hash of ``doc_id`` and ``content_col``, so neither the rows nor their order
    depend on partitioning or retries.
    """
    draw = uniform_draw("doc_id", content_col)
    sampled_df = docs.where(draw < fraction).select(draw.alias("draw"), *columns)
    return sampled_df.orderBy(*sampled_df.columns).limit(max_rows).toArrow()


def uniform_draw(*columns: str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return F.pmod(F.xxhash64(*columns), 1 << 52) / (1 << 52)


def softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    """Convert unnormalised log-probabilities to probabilities."""
    weights = np.exp(logits - logits.max(axis, keepdims=True))
    return weights / weights.sum(axis, keepdims=True)


def random_matrix(
    rng: np.random.Generator, n_rows: int, n_cols: int, scale: float
) -> np.ndarray:
    """Return a matrix of normally distributed initial weights."""
    return rng.normal(0, scale, (n_rows, n_cols)).astype(np.float32)


def sum_by_row(
    row_indices: np.ndarray, gradients: np.ndarray, n_rows: int
) -> np.ndarray:
    """Compute the gradient of an embedding table by summing ``gradients`` per row index."""
    columns = gradients.reshape(row_indices.size, -1).T
    sums = [np.bincount(row_indices.ravel(), column, n_rows) for column in columns]
    return np.stack(sums, axis=1, dtype=gradients.dtype)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015), which updates ``weights`` in place."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._means = {name: np.zeros_like(array) for name, array in weights.items()}
        self._squares = {name: np.zeros_like(array) for name, array in weights.items()}
        self._steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one descent step, changing each weight by about ``learning_rate``."""
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
