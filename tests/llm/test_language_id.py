import numpy as np
import pyarrow as pa
import pytest

from metricframes.llm import identify_languages, jobs, language_id, train_language_model
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    edge_case_documents,
    edge_case_rows,
    generate_text,
)


def training_documents(spark):
    langs = ["aa"] * 60 + ["bb"] * 20 + ["cc"] * 5
    texts = [generate_text(seed, 100, lang) for seed, lang in enumerate(langs)]
    return documents(
        spark, [*texts, None, "123", "no label"], [*langs, "dd", "ee", None]
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(training_documents(spark), steps=200)


def predict_languages(spark, model, texts):
    return (
        identify_languages(documents(spark, texts), model).orderBy("doc_id").collect()
    )


def test_job_accuracy_on_held_out_documents(spark, medium_dir):
    result_df = jobs.language_id(spark, medium_dir).join(
        jobs.read_corpus(spark, medium_dir), "doc_id"
    )
    held_out = (
        result_df.where("held_out").select("lang", "lang_pred", "score").collect()
    )
    assert 150 < len(held_out) < 250
    assert np.mean([row.lang == row.lang_pred for row in held_out]) > 0.97
    assert all(0.25 <= row.score <= 1 for row in held_out)


def test_identifies_rare_languages_and_non_latin_scripts(spark, model):
    rows = predict_languages(
        spark, model, [generate_text(999, 30, lang).upper() for lang in SYLLABLES]
    )
    assert model.languages == tuple(SYLLABLES)
    assert [row.lang_pred for row in rows] == list(SYLLABLES)


def test_prediction_uses_full_text(spark, model):
    [row] = predict_languages(
        spark, model, [generate_text(1, 3_000, "aa") + generate_text(2, 6_000, "bb")]
    )
    assert row.lang_pred == "bb"
    assert row.score == pytest.approx(0.73, abs=0.05)


def test_returns_predictions_for_edge_case_rows(spark, model):
    rows = identify_languages(edge_case_documents(spark), model).collect()
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_untrained_model_predicts_undetermined(spark, model):
    untrained_model = train_language_model(documents(spark, []))
    assert [
        row.lang_pred for row in predict_languages(spark, untrained_model, ["text"])
    ] == ["und"]
    assert predict_languages(spark, model, []) == []


def test_training_is_independent_of_partitioning(spark, model):
    retrained_model = train_language_model(
        training_documents(spark).repartition(7), steps=200
    )
    assert all(
        np.array_equal(model.weights[name], retrained_model.weights[name])
        for name in model.weights
    )


def test_windows_cover_every_byte_once():
    texts = ["a" * size for size in (1, 127, 128, 129, 1_000)]
    windows, window_lengths = language_id.split_into_windows(pa.array(texts))
    assert [sum(row) for row in window_lengths] == [len(text) for text in texts]
    assert bytes(windows[0]) == b"a".ljust(language_id.WINDOW_BYTES)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        k: v.astype(float) for k, v in language_id.initialise_weights(rng, 2, 3).items()
    }
    windows = rng.integers(256, size=(4, language_id.WINDOW_BYTES), dtype=np.uint8)
    labels = np.array([0, 1, 2, 1])
    loss, gradients = language_id.loss_and_gradients(weights, windows, labels)
    for name, weight in weights.items():
        delta = (
            1e-7 * rng.normal(size=weight.shape) * ((weight != 0) | (name == "bias"))
        )
        perturbed_loss, _ = language_id.loss_and_gradients(
            weights | {name: weight + delta}, windows, labels
        )
        assert perturbed_loss - loss == pytest.approx(
            (gradients[name] * delta).sum(), rel=1e-3
        )
