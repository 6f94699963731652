"""PartEnum signatures for Jaccard similarity (based on Arasu, Ganti and Kaushik, 2006).

Two similar sets of known sizes have a bounded Hamming distance. The domain of elements is
partitioned into groups, and each group into parts. With enough groups, some group contains at most
one difference, so the sets agree on all of its parts but one. A set's signatures are therefore its
projections on every such subset of parts, and similar sets in one size band share a signature.

More groups are used than this guarantee requires. The surplus lets each set prune its most
frequent signatures, which come from empty projections and boilerplate.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricframes.llm.hashing import GOLDEN_RATIO, mix64
from metricframes.llm.ragged import Ragged
from metricframes.operators.skew import join_skewed

PARTS = 3
SUBSETS = np.array(list(combinations(range(PARTS), PARTS - 1)))
EXTRA_GROUPS = 4

_SIGNATURES_PER_BATCH = 1 << 17


def iter_size_bands(
    size: int, max_partner_size: int, threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield each size band in which a set can have a match, with the maximum Hamming distance.

    A pair is assigned to the band of its smaller set; band ``b`` covers sizes of bit length ``b``.
    """
    num = threshold.numerator
    denom = threshold.denominator
    min_partner_size = -(-size * num // denom)
    for band in range(
        min_partner_size.bit_length(), min(size, max_partner_size).bit_length() + 1
    ):
        partner_size = (
            max_partner_size
            if band == size.bit_length()
            else min(max_partner_size, (1 << band) - 1)
        )
        yield band, (size + partner_size) * (denom - num) // (denom + num)


def n_groups(band: int, threshold: Fraction) -> int:
    """Return 1.5 times the groups a similar pair can fail to match on, plus ``EXTRA_GROUPS``."""
    num = threshold.numerator
    denom = threshold.denominator
    max_distance = (1 << band) * (denom - num) // num
    return max_distance * 3 // 4 + EXTRA_GROUPS


def compute_signatures(
    elements: np.ndarray, band: int, threshold: Fraction
) -> np.ndarray:
    """Return the hashed projections of a set of 64-bit hashes, by group and subset of parts."""
    part_sums = np.zeros(n_groups(band, threshold) * PARTS, np.uint64)
    np.add.at(part_sums, (elements % len(part_sums)).view(np.int64), elements)
    projections = part_sums.reshape(-1, PARTS)[:, SUBSETS].sum(axis=2)
    projection_ids = np.arange(projections.size, dtype=np.uint64) + np.uint64(
        band << 40
    )
    return projections + mix64(projection_ids * GOLDEN_RATIO).reshape(projections.shape)


def build_candidate_buckets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Bucket sets so that every pair with similarity of at least ``threshold`` shares a bucket.

    ``sets`` has ``text_id``, ``shingles`` and ``max_partner``, the maximum size of a matching set.
    The result has ``bucket``, ``text_id`` and the set's ``centrality``, which is highest for the
    original in a cluster of near-duplicates. Signatures that occur in the same sets share a bucket.
    """
    signatures = sets.select("text_id", "max_partner", "shingles").mapInArrow(
        lambda batches: _iter_signature_batches(batches, threshold),
        "text_id long, band long, surplus long, group_no long, signature long",
    )
    shared_signatures = (
        signatures.groupBy("signature")
        .agg(
            F.count("*").alias("n_holders"),
            F.bit_xor(F.xxhash64("text_id")).alias("bucket"),
        )
        .where("n_holders > 1")
    )

    # Prefix filtering: all sets order signatures the same way, so neither set in a pair prunes
    # their rarest shared signature, provided that changing all rarer ones would exceed the pair's
    # maximum distance. One difference changes all but one of a group's signatures, and it takes a
    # second to change the last.
    frequency_order = [F.desc("n_holders"), "bucket", "group_no", "signature"]
    set_window = Window.partitionBy("text_id", "band").orderBy(*frequency_order)
    group_window = Window.partitionBy("text_id", "band", "group_no").orderBy(
        *frequency_order
    )
    running_window = set_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = set_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        join_skewed(signatures, shared_signatures, ["signature"])
        .repartition("text_id")
        .withColumn(
            "cost", F.row_number().over(group_window).isin(1, len(SUBSETS)).cast("int")
        )
        .withColumns(
            {
                "spent": F.sum("cost").over(running_window),
                "support": F.sum(F.log("n_holders")).over(full_window),
            }
        )
        .where("spent > surplus")
        .groupBy("text_id")
        .agg(
            F.collect_set("bucket").alias("buckets"),
            F.max("support").alias("centrality"),
        )
        .select(F.explode("buckets").alias("bucket"), "text_id", "centrality")
    )


def _iter_signature_batches(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    metadata, signatures, n_rows = [], [], 0
    for batch in batches:
        ids = batch["text_id"].to_pylist()
        max_partner_sizes = batch["max_partner"].to_pylist()
        sets = Ragged.from_lists(batch["shingles"])
        for text_id, max_partner_size, elements in zip(ids, max_partner_sizes, sets):
            for band, max_distance in iter_size_bands(
                len(elements), max_partner_size, threshold
            ):
                signatures.append(
                    compute_signatures(elements.view(np.uint64), band, threshold)
                )
                metadata.append(
                    (text_id, band, 2 * len(signatures[-1]) - max_distance - 1)
                )
                n_rows += signatures[-1].size
            if n_rows >= _SIGNATURES_PER_BATCH:
                yield _build_signature_batch(metadata, signatures)
                metadata, signatures, n_rows = [], [], 0
    if signatures:
        yield _build_signature_batch(metadata, signatures)


def _build_signature_batch(
    metadata: list[tuple], signatures: list[np.ndarray]
) -> pa.RecordBatch:
    metadata_columns = np.repeat(
        np.array(metadata).T, [array.size for array in signatures], axis=1
    )
    groups = np.concatenate([np.arange(len(array)) for array in signatures]).repeat(
        len(SUBSETS)
    )
    return pa.record_batch(
        [*metadata_columns, groups, np.concatenate(signatures).ravel().view(np.int64)],
        ["text_id", "band", "surplus", "group_no", "signature"],
    )
