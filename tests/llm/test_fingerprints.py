import numpy as np
import pytest

from metricframes.llm import (
    compare_versions,
    fingerprint,
    fingerprints,
    hashing,
    likeness,
)
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    edge_case_documents,
    edge_case_rows,
    generate_text,
)


def compare(spark, pairs) -> list[float]:
    pairs_df = spark.createDataFrame(pairs, "text string, other_text string")
    return [row.near_other for row in compare_versions(pairs_df, "other").collect()]


def test_similarity_reflects_content_overlap(spark):
    text = generate_text(1, 2_000)
    other = generate_text(2, 2_000)
    half = len(text) // 2
    versions = [
        text,
        apply_random_edits(text, 3, 0),
        text[:half] + other[:half],
        other[:half] + text[half:],
    ]
    (
        identical_score,
        edited_score,
        new_suffix_score,
        new_prefix_score,
        unrelated_score,
    ) = compare(spark, [(text, version) for version in (*versions, other)])
    assert identical_score == 1
    assert 0.85 < edited_score < 1
    assert 0.3 < new_suffix_score < 0.7 and 0.3 < new_prefix_score < 0.7
    assert unrelated_score < 0.2


def test_signatures_are_compared_only_at_equal_block_sizes(spark):
    cases = {
        ("8:ABCD:AB", "8:ABXD:YZ"): 0.75,
        ("8:ABCD:AB", "16:AX:Q"): 0.5,
        ("16:AX:Q", "8:ABCD:AB"): 0.5,
        ("8:ABCD:AB", "32:ABCD:AB"): 0.0,
        ("8:ABCD:AB", None): None,
    }
    scores_df = spark.createDataFrame(list(cases), "a string, b string").select(
        likeness("a", "b")
    )
    assert [row[0] for row in scores_df.collect()] == list(cases.values())


def test_rolling_hash_depends_only_on_its_window():
    data = np.frombuffer(generate_text(1, 50).encode(), np.uint8)
    window_size = hashing.ROLLING_WINDOW
    windows = np.lib.stride_tricks.sliding_window_view(data, window_size)
    window_hashes = [hashing.rolling_hashes(window)[-1] for window in windows]
    assert hashing.rolling_hashes(data)[window_size - 1 :].tolist() == window_hashes


@pytest.mark.parametrize("n_partitions", [1, 5])
def test_edge_case_fingerprints_are_short_and_independent_of_partitioning(
    spark, n_partitions
):
    docs_df = edge_case_documents(spark).selectExpr("*", "text as same_text")
    expected = dict(docs_df.select("text", fingerprint("text")).collect())
    rows = compare_versions(docs_df.repartition(n_partitions), "same").collect()
    assert len(rows) == len(edge_case_rows())
    assert {row.text: row.fingerprint for row in rows} == expected
    assert expected[None] == expected[""] == "2::"
    assert len(set(expected.values())) == len(expected) - 1
    assert all(row.near_same == 1 for row in rows)
    assert all(len(row.fingerprint) < 2 * fingerprints.MAX_CHUNKS + 16 for row in rows)


def test_empty_input_returns_no_rows(spark):
    assert compare_versions(documents(spark, [])).collect() == []
