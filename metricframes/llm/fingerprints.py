"""Document fingerprints using context-triggered piecewise hashing (based on Kornblum, 2006).

A rolling hash splits a text into content-defined chunks of roughly the block size, and each chunk
adds one character to a signature. An edit changes only the characters of the affected chunks, so
the edit distance between two signatures estimates the similarity of their texts.

The fingerprint format is ``<block size>:<signature>:<signature at twice the block size>``. Both
signatures always cover the full text.
"""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricframes.llm.hashing import rolling_hashes
from metricframes.llm.ragged import Ragged, map_texts

ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
MIN_BLOCK_SIZE = 2

# The block size is the smallest power of two expected to produce at most this many chunks. It is
# adjusted only for repetitive text, whose chunk count falls outside the limits below.
EXPECTED_CHUNKS = 64
MIN_CHUNKS, MAX_CHUNKS = 12, 128


def fingerprint(text: Column | str = "text") -> Column:
    """Compute a deterministic fingerprint of the full text. Null is treated as empty."""
    return map_texts(_compute_fingerprints, "string", text)


def likeness(first: Column | str, second: Column | str) -> Column:
    """Return the similarity of two fingerprints, from 0 to 1, or null if either is null.

    The score is one minus the normalised edit distance of the closest signatures of equal block
    size. Fingerprints whose block sizes differ by more than a factor of two have no comparable
    signatures and score 0.
    """
    (size_a, fine_a, coarse_a), (size_b, fine_b, coarse_b) = _parse_fingerprint(
        first
    ), _parse_fingerprint(second)
    max_similarity = F.greatest(
        _edit_similarity(fine_a, fine_b), _edit_similarity(coarse_a, coarse_b)
    )
    return (
        F.when(size_a == size_b, max_similarity)
        .when(size_a * 2 == size_b, _edit_similarity(coarse_a, fine_b))
        .when(size_a == size_b * 2, _edit_similarity(fine_a, coarse_b))
        .when(size_a != size_b, 0.0)
    )


def compare_versions(df: DataFrame, *versions: str) -> DataFrame:
    """Fingerprint each row's ``text`` and compare it with other versions in the same row.

    Adds ``fingerprint`` and, for each ``<version>_text`` column, ``<version>_fingerprint`` and the
    similarity score ``near_<version>``, overwriting existing columns with those names. All other
    columns and all rows, including duplicates, are preserved. Two empty or null texts score 1.
    """
    version_fingerprints = {
        f"{version}_fingerprint": fingerprint(f"{version}_text") for version in versions
    }
    scores = {
        f"near_{name}": likeness("fingerprint", f"{name}_fingerprint")
        for name in versions
    }
    return df.withColumns(
        {"fingerprint": fingerprint("text"), **version_fingerprints}
    ).withColumns(scores)


def _parse_fingerprint(fingerprint: Column | str) -> tuple[Column, Column, Column]:
    parts = F.split(fingerprint, ":")
    return parts[0].cast("long"), parts[1], parts[2]


def _edit_similarity(first: Column, second: Column) -> Column:
    max_length = F.greatest(F.length(first), F.length(second), F.lit(1))
    return 1 - F.levenshtein(first, second) / max_length


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array(map(_compute_fingerprint, Ragged.from_texts(texts)), pa.string())


def _compute_fingerprint(text: np.ndarray) -> str:
    hashes = rolling_hashes(text[:-1])

    def find_boundaries(block_size: int) -> np.ndarray:
        return np.flatnonzero(hashes < (1 << 32) // block_size) + 1

    size = max(MIN_BLOCK_SIZE, 1 << ((len(text) - 1) // EXPECTED_CHUNKS).bit_length())
    while len(find_boundaries(size)) < MIN_CHUNKS and size > MIN_BLOCK_SIZE:
        size //= 2
    while len(fine_boundaries := find_boundaries(size)) >= MAX_CHUNKS:
        size *= 2
    data = text.tobytes()
    return f"{size}:{_compute_signature(data, fine_boundaries)}:{_compute_signature(data, find_boundaries(2 * size))}"


def _compute_signature(data: bytes, boundaries: np.ndarray) -> str:
    chunks = pairwise([0, *boundaries.tolist(), len(data)] if data else [])
    return "".join(
        [
            ALPHABET[xxhash.xxh3_64_intdigest(data[start:end]) % 64]
            for start, end in chunks
        ]
    )
