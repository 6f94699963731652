import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from metricframes.llm import (
    jobs,
    masked_lm,
    score_pseudo_likelihood,
    train_masked_model,
)
from metricframes.llm import window_network as network
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    edge_case_rows,
    generate_text,
)


def generate_sequential_text(seed: int, n_words: int = 400) -> str:
    """Generate synthetic text in which each word is predictable from either adjacent word."""
    return " ".join(f"w{(seed + n) % 40}" for n in range(n_words))


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, [generate_sequential_text(seed) for seed in range(300)])
    return train_masked_model(docs, mask_rate=1.0, shard_examples=15_000)


def scores(spark, model, texts):
    return (
        score_pseudo_likelihood(documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )


def test_shuffled_and_unseen_words_increase_perplexity(spark, model):
    words = generate_sequential_text(7).split()
    shuffled_text = " ".join(random.Random(0).sample(words, len(words)))
    baseline, shuffled, unseen = scores(
        spark,
        model,
        [generate_sequential_text(7), shuffled_text, generate_text(1, 400)],
    )
    assert baseline.n_tokens == 400
    assert (
        baseline.perplexity
        < 1.5
        < 40
        < shuffled.perplexity
        < unseen.perplexity
        < math.inf
    )


def test_prediction_uses_bidirectional_context_and_ignores_target_token(model):
    tokens = masked_lm.tokenize(
        pa.array([generate_sequential_text(0, 5), generate_sequential_text(20, 5)])
    )
    windows, classes = masked_lm.build_windows_and_classes(
        tokens, model.vocabulary.ranks(tokens.values)
    )
    log_probs = network.compute_log_probabilities(model.weights, windows, classes)
    assert (windows[4, 3:] == masked_lm.BOUNDARY_SYMBOL).all()
    assert (windows[5, :2] == masked_lm.BOUNDARY_SYMBOL).all()
    assert (np.exp(log_probs) > 0.25).all()
    windows[:, network.CONTEXT_RADIUS] = 0
    assert np.array_equal(
        network.compute_log_probabilities(model.weights, windows, classes), log_probs
    )


def test_scores_match_reference_using_full_corpus_counts(spark, monkeypatch):
    monkeypatch.setattr(masked_lm, "MAX_FREQUENT_TOKENS", 200)
    texts = [generate_text(seed, 150) for seed in range(40)]
    model = train_masked_model(documents(spark, texts), n_merges=1)
    assert model.rare_counts.count() > 1_000

    tokens = masked_lm.tokenize(pa.array(texts))
    windows, classes = masked_lm.build_windows_and_classes(
        tokens, model.vocabulary.ranks(tokens.values)
    )
    counts = Counter(zip(tokens.values, classes))
    totals = Counter(
        {class_id: class_id >= masked_lm.OWN_CLASSES for class_id in classes.tolist()}
    )
    for (_, class_id), count in counts.items():
        totals[class_id] += count + 1
    in_class_probs = [
        (counts[pair] + 1) / totals[pair[1]] for pair in zip(tokens.values, classes)
    ]
    log_probs = network.compute_log_probabilities(
        model.weights, windows, classes
    ) + np.log(in_class_probs)
    actual = [row.log_likelihood for row in scores(spark, model, texts)]
    assert actual == pytest.approx(tokens.sums(log_probs), rel=1e-5)


def test_training_is_independent_of_partitioning(spark, model):
    docs = documents(
        spark, [generate_sequential_text(seed) for seed in range(300)]
    ).repartition(7)
    retrained = train_masked_model(docs, mask_rate=1.0, shard_examples=15_000)
    assert all(
        np.array_equal(model.weights[name], retrained.weights[name])
        for name in model.weights
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = network.init_weights(9, np.full(4, 0.25))
    weights = {
        name: rng.normal(0, 0.3, array.shape) for name, array in initial_weights.items()
    }
    windows = rng.integers(9, size=(20, network.WINDOW_SIZE))
    classes = rng.integers(4, size=20)
    for name, gradient in network.compute_gradients(weights, windows, classes).items():
        step = 1e-3 * np.sign(gradient)
        loss_minus, loss_plus = (
            -network.compute_log_probabilities(
                weights | {name: perturbed}, windows, classes
            ).mean()
            for perturbed in (weights[name] - step, weights[name] + step)
        )
        assert loss_plus - loss_minus == pytest.approx(
            2 * (gradient * step).sum(), rel=0.01
        )


def test_job_scores_every_document(spark, medium_dir):
    rows = jobs.lm_scoring(spark, medium_dir).collect()
    assert len(rows) == 1_000
    assert all(row.log_likelihood < 0 for row in rows)


def test_scores_edge_case_rows(spark, model):
    rows = score_pseudo_likelihood(edge_case_documents(spark), model).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in edge_case_rows()
    )
    assert {row[1:] for row in rows if row.doc_id in (0, 1, 2)} == {(0, 0.0, None)}
    assert all(-math.inf < row.log_likelihood < 0 for row in rows if row.n_tokens)
    assert max(row.n_tokens for row in rows) > 200_000


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_tokens_produces_usable_model(spark, texts):
    untrained = train_masked_model(documents(spark, texts), n_merges=1)
    assert len(scores(spark, untrained, texts)) == len(texts)
    assert scores(spark, untrained, ["word"])[0].perplexity == pytest.approx(
        64, rel=1e-4
    )
