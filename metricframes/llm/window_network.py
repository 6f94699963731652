"""A small feed-forward network that predicts a token's class from its context window.

The embeddings of the left and right context tokens are concatenated and passed through one hidden
layer and a softmax. The centre token is masked, so it is never an input to its own prediction.
"""

import numpy as np

from metricframes.llm.training import Adam, Weights, random_matrix, softmax, sum_by_row

# The number of context tokens on each side of the centre token.
CONTEXT_RADIUS = 2
WINDOW_SIZE = 2 * CONTEXT_RADIUS + 1
EMBEDDING_SIZE = 12
HIDDEN_SIZE = 32

TRAINING_BATCH = 512
SCORING_BATCH = 2_048

_CONTEXT_POSITIONS = np.delete(np.arange(WINDOW_SIZE), CONTEXT_RADIUS)


def init_weights(vocab_size: int, class_priors: np.ndarray) -> Weights:
    """Initialise the weights so that the network predicts the class priors for any context."""
    rng = np.random.default_rng(0)
    return {
        "embedding": random_matrix(rng, vocab_size, EMBEDDING_SIZE, 0.05),
        "hidden": random_matrix(
            rng, HIDDEN_SIZE, len(_CONTEXT_POSITIONS) * EMBEDDING_SIZE, 0.2
        ),
        "output": np.zeros((len(class_priors), HIDDEN_SIZE), np.float32),
        "bias": np.log(class_priors, dtype=np.float32)[:, None],
    }


def compute_log_probabilities(
    weights: Weights, windows: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the log-probability of the target class for each window's centre token."""
    log_probs = np.empty(len(windows), np.float32)
    for start in range(0, len(windows), SCORING_BATCH):
        batch = slice(start, start + SCORING_BATCH)
        logits = _forward(weights, windows[batch])[2]
        logits -= logits.max(0)
        target_logits = logits[targets[batch], np.arange(logits.shape[1])]
        log_probs[batch] = target_logits - np.log(np.exp(logits, out=logits).sum(0))
    return log_probs


def compute_gradients(
    weights: Weights, windows: np.ndarray, targets: np.ndarray
) -> Weights:
    """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
    inputs, hidden, logits = _forward(weights, windows)
    grad_logits = softmax(logits, axis=0)
    grad_logits[targets, np.arange(len(windows))] -= 1
    grad_logits /= len(windows)
    grad_hidden = weights["output"].T @ grad_logits * (1 - hidden * hidden)
    grad_inputs = grad_hidden.T @ weights["hidden"]
    return {
        "embedding": sum_by_row(
            windows[:, _CONTEXT_POSITIONS], grad_inputs, len(weights["embedding"])
        ),
        "hidden": grad_hidden @ inputs,
        "output": grad_logits @ hidden.T,
        "bias": grad_logits.sum(1, keepdims=True),
    }


def train_epoch(
    weights: Weights, windows: np.ndarray, targets: np.ndarray, learning_rate: float
) -> Weights:
    """Train a copy of the weights for one epoch over the shuffled windows, and return it."""
    weights = {name: array.copy() for name, array in weights.items()}
    optimiser = Adam(weights)
    order = np.random.default_rng(0).permutation(len(windows))
    for start in range(0, len(order), TRAINING_BATCH):
        batch = order[start : start + TRAINING_BATCH]
        optimiser.step(
            compute_gradients(weights, windows[batch], targets[batch]), learning_rate
        )
    return weights


def _forward(
    weights: Weights, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the inputs (a row per window), hidden activations and logits (a column per window)."""
    inputs = (
        weights["embedding"]
        .take(windows[:, _CONTEXT_POSITIONS], axis=0)
        .reshape(len(windows), -1)
    )
    hidden = np.tanh(weights["hidden"] @ inputs.T)
    logits = weights["output"] @ hidden
    logits += weights["bias"]
    return inputs, hidden, logits
