import random

import numpy as np
import pytest

from metricframes.llm import jobs, score_quality, train_quality_model
from metricframes.llm.quality import non_negative_risk
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def junk(seed: int) -> str:
    """Generate synthetic spam: a numeric table, a list of hashtags or all-caps text."""
    rng = random.Random(seed)
    words = generate_text(seed, 120).split()
    return [
        "\n".join(f"{rng.random():.4f}\t{word}" for word in words),
        " ".join(f"#{word}/" for word in words),
        " ".join(words).upper(),
    ][seed % 3]


def train_on_mixture(spark, n_positive: int, n_negative: int, **options):
    texts = [
        *(generate_text(seed, 120) for seed in range(n_positive)),
        *map(junk, range(n_negative)),
    ]
    docs = with_clashing_columns(documents(spark, texts))
    trusted_docs = documents(spark, ["unused"] * 203, ids=[*range(200), 0, None, -5])
    return train_quality_model(docs, trusted_docs, **options)


@pytest.fixture(scope="module")
def model(spark):
    return train_on_mixture(spark, 700, 300, max_rows=400)


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_predicts_held_out_labels(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = jobs.quality_classifier(spark, data_dir).where("held_out")
    rows = result.join(jobs.read_corpus(spark, data_dir, "labels"), "doc_id").collect()
    for quality in (0, 1):
        assert (
            np.mean(
                [row.predicted == quality for row in rows if row.quality == quality]
            )
            >= 0.9
        )


def test_estimates_class_prior_without_negative_labels(spark, model):
    assert model.prior == pytest.approx(0.7, abs=0.05)
    assert train_on_mixture(spark, 300, 700).prior == pytest.approx(0.3, abs=0.05)


def test_classifies_unseen_documents_using_full_text(spark, model):
    positives = [generate_text(seed, 120) for seed in range(5_000, 5_030)]
    negatives = map(junk, range(5_000, 5_030))
    docs = documents(
        spark, [*positives, *negatives, generate_text(1, 2_000) + junk(1) * 200]
    )
    rows = score_quality(docs, model).orderBy("doc_id").collect()
    assert [row.predicted for row in rows] == [1] * 30 + [0] * 31


def test_negative_class_risk_is_clamped_at_zero():
    positives = np.array([[1.0]])
    unlabelled = np.array([[-1.0]])
    for weight, expected in [(-40.0, 1.6), (0.0, 0.5), (40.0, 0.0)]:
        risk, _ = non_negative_risk(np.array([weight]), positives, unlabelled, 0.6)
        assert risk == pytest.approx(expected)
    for weight in (-1.0, 2.0):
        (base_risk, gradient), (perturbed_risk, _) = (
            non_negative_risk(np.array([w]), positives, unlabelled, 0.6)
            for w in (weight, weight + 1e-6)
        )
        assert (perturbed_risk - base_risk) / 1e-6 == pytest.approx(
            gradient[0], rel=1e-4
        )


def test_scores_edge_case_rows(spark, model):
    rows = score_quality(edge_case_documents(spark), model).collect()
    assert len(rows) == len(edge_case_rows())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert [row.score for row in rows if row.doc_id in (0, 1, 2)] == [0, 0, 0]


def test_training_on_edge_case_rows_produces_finite_weights(spark):
    docs = edge_case_documents(spark)
    assert np.isfinite(train_quality_model(docs, docs).weights).all()


def test_score_is_neutral_without_trusted_documents(spark, model):
    docs = documents(spark, ["some text"])
    empty_df = documents(spark, [])
    assert score_quality(docs, train_quality_model(docs, empty_df)).first().score == 0.5
    assert (
        score_quality(empty_df, train_quality_model(empty_df, empty_df)).collect() == []
    )
