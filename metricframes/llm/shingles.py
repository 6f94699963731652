"""Build word shingle sets and count the shingles that each set shares with other sets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricframes.llm.hashing import (
    NON_WHITESPACE_CLASSES,
    GOLDEN_RATIO,
    hash_tokens,
    mix64,
)
from metricframes.llm.ragged import Ragged, map_texts, concat_ranges, small_batches

# Target number of shingles per hash bucket, and the minimum number of buckets.
BUCKET_SHINGLES = 1 << 20
MIN_BUCKETS = 512

_POSTING_SLICE_BYTES = 4 << 20
_NO_TEXT_ID = -1


def build_shingle_sets(texts: pa.Array, n_words: int) -> Ragged:
    """Return each text's distinct shingles of ``n_words`` words, as ascending 64-bit hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer words produces
    a single shingle containing all of them, and a text with no words produces none.
    """
    words = hash_tokens(Ragged.from_texts(texts), NON_WHITESPACE_CLASSES)
    padding = np.where(words.sizes > 0, np.maximum(n_words - words.sizes, 0), 0)
    words = Ragged.from_sizes(
        np.insert(words.values, np.repeat(words.offsets[1:], padding), 0),
        words.sizes + padding,
    )
    hashes = words.values
    for shift in range(1, n_words):
        hashes = mix64(hashes[:-1] + GOLDEN_RATIO) ^ words.values[shift:]
    counts = np.maximum(words.sizes - n_words + 1, 0)
    return Ragged.from_sizes(
        hashes[concat_ranges(words.offsets[:-1], counts)], counts
    ).distinct()[0]


def shingle_count(n_words: int) -> Column:
    """Return a column with the number of distinct shingles in each row's ``text``."""
    return map_texts(
        lambda texts: pa.array(build_shingle_sets(texts, n_words).sizes), "long", "text"
    )


def count_shared_shingles(texts: DataFrame, n_words: int, n_shingles: int) -> DataFrame:
    """Count the shingles of each ``text_id`` that also occur in another text, as ``n_shared``.

    Texts with no shared shingles are omitted. ``n_shingles``, the total size of all sets,
    determines the number of buckets. Within a bucket, hashes are truncated to 32 bits, which halves
    the shuffle size; collisions can only cause overcounting.
    """
    n_buckets = max(MIN_BUCKETS, n_shingles // BUCKET_SHINGLES)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, _POSTING_SLICE_BYTES):
            shingle_sets = build_shingle_sets(batch["text"], n_words)
            owners = np.repeat(batch["text_id"].to_numpy(), shingle_sets.sizes)
            if len(owners):
                yield _bucket_shingles(shingle_sets.values, owners, n_buckets)

    return (
        texts.select("text_id", "text")
        .mapInArrow(emit_postings, "bucket long, keys binary, owners binary")
        .groupBy("bucket")
        .applyInArrow(_count_shared_in_bucket, "text_id long, n_shared long")
        .groupBy("text_id")
        .agg(F.sum("n_shared").alias("n_shared"))
    )


def _bucket_shingles(
    shingles: np.ndarray, owners: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Pack a batch's shingles and their text ids (``owners``) into one row per bucket.

    Shingles duplicated within the batch are salted to avoid skew from hot keys. The duplicates get
    the same salt, so they still match each other, and one unsalted placeholder goes to the original
    bucket to match occurrences from other batches.
    """
    is_duplicate = _duplicate_mask(shingles)
    placeholders = np.unique(shingles[is_duplicate])
    salt = mix64(owners[:1].view(np.uint64) + GOLDEN_RATIO)
    shingles = np.concatenate(
        [np.where(is_duplicate, shingles + salt, shingles), placeholders]
    )
    owners = np.concatenate([owners, np.full(len(placeholders), _NO_TEXT_ID)])

    buckets = ((shingles >> np.uint64(32)) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    bounds = Ragged(buckets[order], np.array([0, len(order)])).run_bounds()
    return pa.record_batch(
        {
            "bucket": buckets[order[bounds[:-1]]].astype(np.int64),
            "keys": Ragged(shingles.astype(np.uint32)[order], bounds).to_binary(),
            "owners": Ragged(owners[order], bounds).to_binary(),
        }
    )


def _count_shared_in_bucket(bucket: pa.Table) -> pa.Table:
    keys = Ragged.from_texts(bucket["keys"].combine_chunks()).values.view(np.uint32)
    owners = Ragged.from_texts(bucket["owners"].combine_chunks()).values.view(np.int64)
    text_ids, counts = np.unique(
        owners[_duplicate_mask(keys) & (owners != _NO_TEXT_ID)], return_counts=True
    )
    return pa.table({"text_id": text_ids, "n_shared": counts})


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of all values that occur more than once."""
    order = np.argsort(values)
    pair_starts = np.flatnonzero(np.diff(values[order]) == 0)
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[pair_starts]] = is_duplicate[order[pair_starts + 1]] = True
    return is_duplicate
