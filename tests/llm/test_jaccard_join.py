import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from metricframes.llm import (
    drop_near_duplicates,
    jaccard_join,
    jobs,
    link_counting,
    link_counts,
    near_duplicate_classes,
    partenum,
    similar_pairs,
)
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    edge_case_documents,
    edge_case_rows,
    generate_text,
)


def reference_shingles(text: str | None, n_words: int) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - n_words + 1, 1) if words else 0)
    return {tuple(words[start : start + n_words]) for start in starts}


def reference_similar_pairs(
    shingle_sets: list[set], percent: int = 75
) -> dict[tuple[int, int], float]:
    """Find all pairs that meet the Jaccard threshold by brute force, with their similarities."""
    return {
        (i, j): overlap / (len(a) + len(b) - overlap)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= percent * (len(a) + len(b) - overlap)
    }


def reference_classes(
    texts, percent: int = 75, n_words: int = 5
) -> list[tuple[int, int, int]]:
    shingle_sets, labels = [reference_shingles(text, n_words) for text in texts], list(
        range(len(texts))
    )
    for i, j in reference_similar_pairs(shingle_sets, percent):
        min_label, max_label = sorted((labels[i], labels[j]))
        labels = [min_label if label == max_label else label for label in labels]
    return [(n, len(shingle_sets[n]), labels[n]) for n in range(len(texts))]


def collect_classes(docs_df, *args) -> list[tuple[int, int, int]]:
    return sorted(row[:3] for row in near_duplicate_classes(docs_df, *args).collect())


def adversarial_texts() -> list[str]:
    """Generate hard cases for the similarity join.

    Includes near-threshold clusters at many text lengths, a chain of overlapping texts, and
    texts dominated by a shared passage.
    """
    rng, texts = random.Random(0), []
    for cluster_id, n_words in enumerate(
        [4, 9, 12, 20, 35, 36, 68, 131, 260, 900, 2_500]
    ):
        original = generate_text(cluster_id, n_words)
        max_edits = max(1, n_words // 20)
        texts += [
            apply_random_edits(original, rng.randint(1, max_edits), rng.random())
            for _ in range(14)
        ]
    large_cluster_text = generate_text(50, 140)
    texts += [
        apply_random_edits(large_cluster_text, rng.randint(2, 9), rng.random())
        for _ in range(330)
    ]
    chain_words = generate_text(51, 700).split(" ")
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 560, 12)]
    texts += [
        f"{generate_text(52, 60)} {generate_text(seed, seed % 25)}"
        for seed in range(100, 200)
    ]
    rng.shuffle(texts)
    return texts


def test_job_matches_brute_force(spark, medium_dir):
    texts = [
        row.text
        for row in jobs.read_corpus(spark, medium_dir).orderBy("doc_id").collect()
    ]
    rows = jobs.jaccard_join(spark, medium_dir).collect()
    component_sizes = Counter(row.component_id for row in rows)
    assert sorted(row[:3] for row in rows) == reference_classes(texts)
    assert all(row.component_size == component_sizes[row.component_id] for row in rows)
    degrees = Counter(
        doc_id
        for pair in reference_similar_pairs([reference_shingles(t, 5) for t in texts])
        for doc_id in pair
    )
    assert degrees and all(row.n_links == degrees[row.doc_id] for row in rows)


@pytest.mark.parametrize(("percent", "n_words"), [(75, 5), (90, 2)])
def test_adversarial_cases_match_brute_force(spark, percent, n_words):
    texts = adversarial_texts()
    expected = reference_classes(texts, percent, n_words)
    assert 50 < len({label for *_, label in expected}) < len(texts) - 200
    assert collect_classes(documents(spark, texts), percent / 100, n_words) == expected


def test_similar_pairs_includes_all_links_between_distinct_texts(spark):
    texts = list(dict.fromkeys(adversarial_texts()))
    expected = reference_similar_pairs([reference_shingles(text, 5) for text in texts])
    expected |= {(3, len(texts)): 1.0, (3, len(texts) + 1): 1.0}
    pairs = similar_pairs(
        documents(spark, [*texts, texts[3], texts[3], None, None])
    ).collect()
    assert sorted(map(tuple, pairs)) == sorted(
        (*pair, similarity) for pair, similarity in expected.items()
    )


def test_link_counts_include_exact_duplicates_of_neighbours(spark):
    texts = adversarial_texts()
    texts += [*texts[:60], *texts[:20], None, None, " ", " "]
    degrees = Counter(
        doc_id
        for pair in reference_similar_pairs([reference_shingles(t, 5) for t in texts])
        for doc_id in pair
    )
    counts = link_counts(documents(spark, texts)).collect()
    assert sorted(map(tuple, counts)) == [(n, degrees[n]) for n in range(len(texts))]


def test_counts_links_across_blocks_of_large_class(spark, monkeypatch):
    monkeypatch.setattr(link_counting, "BLOCK_SHINGLES", 20_000)
    shingle_sets = [set(range(100 * n, 100 * n + 2_100)) for n in range(40)]
    members_df = spark.createDataFrame(
        [
            (n, 0, 1 + n % 3, len(shingles), sorted(shingles))
            for n, shingles in enumerate(shingle_sets)
        ],
        "text_id long, label long, n_copies long, size long, shingles array<long>",
    )
    assert dict(
        link_counting.count_near_copies(members_df, Fraction(3, 4)).collect()
    ) == {
        n: sum(
            1 + m % 3
            for m, b in enumerate(shingle_sets)
            if m != n and 4 * len(a & b) >= 3 * len(a | b)
        )
        for n, a in enumerate(shingle_sets)
    }


def test_link_counts_handles_edge_case_rows(spark):
    expected = [(doc_id, int(doc_id in (5, 6, 77))) for doc_id, _ in edge_case_rows()]
    assert Counter(
        map(tuple, link_counts(edge_case_documents(spark)).collect())
    ) == Counter(expected)
    assert link_counts(documents(spark, [])).collect() == []


def test_similarity_threshold_is_inclusive(spark):
    def build_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    texts = [
        build_text("a", 3),
        build_text("A", 4),
        build_text("b", 128),
        build_text("b", 96),
    ]
    texts += [build_text("c", 128), build_text("c", 95), "Ä b", "ä b"]
    assert [label for *_, label in collect_classes(documents(spark, texts))] == [
        0,
        0,
        2,
        2,
        4,
        5,
        6,
        7,
    ]


def test_large_class_avoids_all_pairs_verification(spark, monkeypatch):
    candidate_counts = []
    original_verify = jaccard_join._verified

    def count_and_verify(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    original = generate_text(1, 200)
    texts = [apply_random_edits(original, seed % 4, seed) for seed in range(3_000)]
    assert {label for *_, label in collect_classes(documents(spark, texts))} == {0}
    assert sum(candidate_counts) < 2 * len(texts)


@settings(deadline=None, max_examples=300)
@given(st.integers(1, 600), st.sampled_from([30, 50, 75, 90, 100]), st.floats(0, 1))
def test_sets_at_threshold_share_signature_in_common_band(
    n_common, percent, left_fraction
):
    threshold = Fraction(percent, 100)
    union = np.random.default_rng(n_common).bit_generator.random_raw(
        int(n_common / threshold)
    )
    n_left_only = int((len(union) - n_common) * left_fraction)
    signature_sets = [
        {
            signature
            for band, _ in partenum.iter_size_bands(
                len(shingles), int(len(shingles) / threshold), threshold
            )
            for signature in partenum.compute_signatures(shingles, band, threshold)
            .ravel()
            .tolist()
        }
        for shingles in (union[: n_left_only + n_common], union[n_left_only:])
    ]
    assert signature_sets[0] & signature_sets[1]


def test_assigns_classes_to_edge_case_rows(spark):
    rows = near_duplicate_classes(edge_case_documents(spark)).collect()
    expected = [
        (n, len(reference_shingles(text, 5)), 5 if n == 6 else n)
        for n, text in edge_case_rows()
    ]
    assert Counter(row[:3] for row in rows) == Counter(expected)


def test_deduplication_keeps_one_row_per_class_and_preserves_columns(spark):
    docs_df = edge_case_documents(spark)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = {(doc_id, text) for doc_id, text in edge_case_rows() if doc_id != 6}
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter(expected)


def test_empty_input_returns_no_classes(spark):
    assert collect_classes(documents(spark, [])) == []
