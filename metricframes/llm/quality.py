"""A quality classifier trained by positive-unlabelled (PU) learning, with no negative examples.

Trusted documents are the positives. The unlabelled data mixes good text, whose fraction is the
class prior, with bad text. The risk on negatives is therefore the risk on the unlabelled data minus
the prior times the risk on the positives. Training minimises this unbiased risk, clamped at zero
to avoid overfitting (Kiryo et al., 2017). The prior is estimated first, from the fraction of
unlabelled data in the region where positives are densest (Garg et al., 2021).
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricframes.llm.quality_features import FEATURES, compute_features
from metricframes.llm.ragged import Ragged, map_texts
from metricframes.llm.training import Adam, collect_sample
from metricframes.sources.folders import ScratchTables

MAX_ROWS = 50_000
STEPS = 400
LEARNING_RATE = 0.2
WEIGHT_DECAY = 1e-3

# Added to each feature's standard deviation, so scaling doesn't amplify near-constant features.
MIN_SPREAD = 0.2

# Quantiles of the trusted documents' scores, used as candidate thresholds to estimate the prior.
PRIOR_QUANTILES = np.linspace(0, 0.5, 51)
PRIOR_ERROR_RATE = 0.05

_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


@dataclass(frozen=True)
class QualityModel:
    """A linear model over ``FEATURES``, with the bias last, and the estimated class prior."""

    weights: np.ndarray
    prior: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a whole text is high quality. Null or blank texts score 0."""
        probability = 1 / (1 + F.exp(-_margin(_extract_features(text), self.weights)))
        return F.when(
            F.rlike(text, F.lit(_NON_WHITESPACE_PATTERN)), probability
        ).otherwise(0.0)


def train_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    max_rows: int = MAX_ROWS,
    prior: float | None = None,
) -> QualityModel:
    """Train on the ``text`` of ``docs``, using each ``doc_id`` in ``trusted`` as a positive.

    All of ``docs`` serve as unlabelled data. The weights are fitted to at most ``max_rows`` trusted
    and ``max_rows`` unlabelled documents; unless given, the prior is estimated on all documents.
    Blank texts and null or unknown trusted ids are ignored, and trusted ids are deduplicated.
    If there are no trusted documents, the model scores every non-blank text 0.5.
    """
    non_blank_docs = docs.where(F.col("text").rlike(_NON_WHITESPACE_PATTERN))
    labels_df = trusted.select("doc_id", F.lit(True).alias("trusted")).distinct()
    initial_weights = np.zeros(len(FEATURES) + 1)
    with ScratchTables(docs.sparkSession) as scratch:
        features_df = scratch.keep(
            non_blank_docs.select(
                "doc_id", _extract_features("text").alias("features")
            ).join(labels_df, "doc_id", "left")
        )
        n_docs, n_trusted = features_df.agg(F.count("*"), F.count("trusted")).first()
        if n_trusted == 0:
            return QualityModel(initial_weights, prior or 0.5)
        positives = _sample_features(features_df.where("trusted"), n_trusted, max_rows)
        unlabelled = _sample_features(features_df, n_docs, max_rows)

        scaling = _build_scaling_matrix(unlabelled)
        positives, unlabelled = positives @ scaling, unlabelled @ scaling
        weights = _minimise(
            lambda w: _logistic_loss_gradient(w, positives, unlabelled), initial_weights
        )
        if prior is None:
            thresholds = np.quantile(positives @ weights, PRIOR_QUANTILES)
            margin = _margin(F.col("features"), scaling @ weights)
            prior = _estimate_prior(
                features_df.withColumn("margin", margin), thresholds
            )
    weights = _minimise(
        lambda w: non_negative_risk(w, positives, unlabelled, prior)[1], weights
    )
    return QualityModel(scaling @ weights, prior)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or overwrite ``score`` and ``predicted``, which is 1 for scores of at least 0.5."""
    scored_df = docs.withColumn("score", model.score("text"))
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def non_negative_risk(
    weights: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk estimate under the sigmoid loss, and its gradient."""

    def mean_score_and_gradient(features: np.ndarray) -> tuple[float, np.ndarray]:
        scores = _sigmoid(features @ weights)
        return scores.mean(), scores * (1 - scores) @ features / len(features)

    (pos_mean, pos_grad), (unl_mean, unl_grad) = mean_score_and_gradient(
        positives
    ), mean_score_and_gradient(unlabelled)
    risk = prior * (1 - pos_mean)
    gradient = -prior * pos_grad
    if (negative_class_risk := unl_mean - prior * pos_mean) > 0:
        return risk + negative_class_risk, gradient + unl_grad - prior * pos_grad
    return risk, gradient


def _logistic_loss_gradient(
    weights: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    """Return the gradient of the logistic loss for classifying rows as positive or unlabelled.

    L2 regularisation is stronger when there are fewer positives.
    """
    pos_errors = _sigmoid(-positives @ weights)
    unl_errors = _sigmoid(unlabelled @ weights)
    return unl_errors @ unlabelled / len(unlabelled) - (
        pos_errors @ positives - 3 * weights
    ) / len(positives)


def _build_scaling_matrix(features: np.ndarray) -> np.ndarray:
    """Build a matrix that standardises feature rows ending in a constant 1.

    The same matrix converts weights fitted on standardised features to weights for raw features.
    """
    scaling = np.diag(np.append(1 / (features[:, :-1].std(0) + MIN_SPREAD), 1))
    scaling[-1, :-1] = -(features.mean(0) @ scaling)[:-1]
    return scaling


def _minimise(
    gradient_fn: Callable[[np.ndarray], np.ndarray], initial_weights: np.ndarray
) -> np.ndarray:
    weights = initial_weights.copy()
    optimiser = Adam({"weights": weights})
    for step in range(STEPS):
        learning_rate = LEARNING_RATE * (1 - step / STEPS)
        optimiser.step(
            {"weights": gradient_fn(weights) + WEIGHT_DECAY * weights}, learning_rate
        )
    return weights


def _estimate_prior(scored_df: DataFrame, thresholds: np.ndarray) -> float:
    """Estimate the prior as the lowest ratio of unlabelled to trusted pass rates over thresholds.

    Every such ratio is an upper bound on the prior. A confidence term penalises thresholds that
    few trusted rows pass.
    """
    # Inside a lambda over the thresholds, Spark would recompute the margin for each one.
    n_passed = sum(
        (F.col("margin") >= threshold - 1e-9).cast("int")
        for threshold in thresholds.tolist()
    )
    histogram = scored_df.groupBy(n_passed.alias("level")).agg(
        F.count("*"), F.count("trusted")
    )
    counts = np.zeros((len(thresholds) + 1, 2))
    for level, *n_rows in histogram.collect():
        counts[level] = n_rows
    tail_counts = counts[::-1].cumsum(0)[::-1]
    unlabelled_rates, trusted_rates = (tail_counts / tail_counts[0])[
        tail_counts[:, 1] > 0
    ].T
    error_bound = np.sqrt(np.log(4 / PRIOR_ERROR_RATE) / (2 * tail_counts[0])).sum()
    best_index = np.argmin((unlabelled_rates + error_bound) / trusted_rates)
    return float(min(1.0, unlabelled_rates[best_index] / trusted_rates[best_index]))


def _sample_features(features_df: DataFrame, n_rows: int, max_rows: int) -> np.ndarray:
    """Sample the features of at most ``max_rows`` rows and append a constant bias column."""
    sample = collect_sample(
        features_df, "features", F.lit(max_rows / n_rows), max_rows, "features"
    )
    features = sample["features"].combine_chunks().flatten().to_numpy()
    return np.column_stack(
        [features.reshape(-1, len(FEATURES)), np.ones(sample.num_rows)]
    )


def _extract_features(text: Column | str) -> Column:
    def compute_feature_lists(texts: pa.Array) -> pa.Array:
        sizes = np.full(len(texts), len(FEATURES))
        return Ragged.from_sizes(
            compute_features(texts).astype(np.float32).ravel(), sizes
        ).to_lists()

    return map_texts(compute_feature_lists, "array<float>", text)


def _margin(features: Column, weights: np.ndarray) -> Column:
    *coefficients, bias = weights.tolist()
    products = F.zip_with(
        features, F.lit(coefficients), lambda feature, coef: feature * coef
    )
    return F.aggregate(products, F.lit(bias), lambda acc, product: acc + product)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
