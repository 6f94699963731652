"""Tests that corpus deduplication and packing keep executor memory overhead (non-heap) low."""

import re
import tracemalloc
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from metricframes.llm import (
    drop_near_duplicates,
    sharing,
    shingles,
)
from metricframes.llm.ragged import small_batches
from tests.llm.corpora import documents


def generate_texts(n_texts: int) -> list[str]:
    """Generate synthetic texts of about 2 KB each, mixing common and rare words."""
    word_ids = (200_000 ** np.random.default_rng(0).random((n_texts, 400))).astype(int)
    return [" ".join(f"w{word_id}" for word_id in row) for row in word_ids.tolist()]


@pytest.mark.parametrize(("operator", "module"), [(drop_near_duplicates, shingles)])
def test_worker_input_batch_size_is_bounded(
    spark, monkeypatch, configure, operator, module
):
    def raise_with_first_batch_size(batches, max_bytes):
        batch = next(small_batches(batches, 1 << 30))
        raise ValueError(f"a batch of {round(batch.nbytes / 1e6)} MB")

    monkeypatch.setattr(module, "small_batches", raise_with_first_batch_size)
    configure("spark.sql.shuffle.partitions", 1)
    configure("spark.sql.files.minPartitionNum", 1)
    with pytest.raises(Exception, match="a batch of 4 MB"):
        operator(documents(spark, generate_texts(5_000)).coalesce(1))


def test_release_memory_reduces_rss_after_arrays_are_freed():
    def read_rss_kb() -> int:
        return int(
            re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
        )

    arrays = [np.ones(10_000) for _ in range(1_000)]
    arrays = arrays[9::10]
    rss_before_kb = read_rss_kb()
    sharing.release_memory()
    assert read_rss_kb() < rss_before_kb - 40_000
