"""Count links within near-duplicate clusters without materialising a row per pair.

Each cluster is hash-partitioned into blocks of bounded size. For each pair of blocks, a matrix
product gives the exact intersection size of every pair of their members.
"""

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricframes.llm.ragged import Ragged
from metricframes.operators.skew import join_skewed
from metricframes.session import shuffle_partitions

BLOCK_SHINGLES = 1 << 20
# Fixed per-member overhead, in shingles, which also bounds the number of members per block.
MEMBER_SHINGLES = 512
# Number of distinct shingles processed per matrix product.
PRODUCT_WIDTH = 2_048


def count_near_copies(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``n_near_copies`` for each ``text_id``: the sum of ``n_copies`` over its linked texts.

    ``members`` must also contain each text's ``shingles``, their ``size`` and a cluster ``label``.
    """

    def count_tile_links(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        sets = Ragged.from_lists(tile["shingles"].combine_chunks())
        left, right = (tile["block"].to_numpy() == block.as_py() for block in key[1:])
        overlaps = _compute_intersection_sizes(sets, left, right)
        n_copies = tile["n_copies"].to_numpy()
        union_sizes = sets.sizes[left, None] + sets.sizes[right] - overlaps
        adjacency = (
            overlaps * threshold.denominator >= union_sizes * threshold.numerator
        )
        if key[1] == key[2]:
            np.fill_diagonal(adjacency, False)
        counts = np.empty(len(sets), np.int64)
        counts[left], counts[right] = (
            adjacency @ n_copies[right],
            n_copies[left] @ adjacency,
        )
        return pa.table({"text_id": tile["text_id"], "n": counts})

    n_blocks = F.ceil(F.sum(F.col("size") + MEMBER_SHINGLES) / BLOCK_SHINGLES).alias(
        "n_blocks"
    )
    return (
        join_skewed(members, members.groupBy("label").agg(n_blocks), ["label"])
        .withColumn("block", F.pmod(F.xxhash64("text_id"), "n_blocks"))
        .selectExpr("*", "explode(sequence(0, n_blocks - 1)) as other")
        .selectExpr("*", "least(block, other) as low", "greatest(block, other) as high")
        .repartition(shuffle_partitions(members.sparkSession), "label", "low", "high")
        .groupBy("label", "low", "high")
        .applyInArrow(count_tile_links, "text_id long, n long")
        .groupBy("text_id")
        .agg(F.sum("n").alias("n_near_copies"))
    )


def _compute_intersection_sizes(
    sets: Ragged, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes between the sets in the ``left`` and ``right`` masks."""
    rows, (cols, uniques) = sets.row_numbers(), pd.factorize(sets.values)
    is_shared = np.bincount(cols) > 1
    for side in (left, right):
        is_shared &= np.bincount(cols[side[rows]], minlength=len(uniques)) > 0
    mask = is_shared[cols]
    rows, (chunks, cols) = rows[mask], divmod(
        np.cumsum(is_shared)[cols[mask]] - 1, PRODUCT_WIDTH
    )

    overlaps = np.zeros((left.sum(), right.sum()), np.int64)
    for chunk in range(chunks.max(initial=-1) + 1):
        in_chunk = chunks == chunk
        incidence = np.zeros((len(sets), cols[in_chunk].max() + 1), np.float32)
        incidence[rows[in_chunk], cols[in_chunk]] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int32)
    return overlaps
