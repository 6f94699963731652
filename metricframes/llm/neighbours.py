"""Nearest-neighbour search by inner product, using one vantage-point tree per shard.

Vectors are hash-partitioned by id into shards of bounded size, so duplicate vectors cause no skew,
and each shard is indexed once. Queries are sent to the trees in blocks of bounded size, and Spark
merges the per-shard results. Only the vector counts are broadcast or collected.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricframes.llm.vp_tree import BatchKnnSearch, VantagePointTree
from metricframes.session import shuffle_partitions

RELAXATION = 2.0
LEAF_SIZE = 256

# Shards and blocks are sized by component count, so memory use doesn't grow with vector dimension.
SHARD_COMPONENTS = 1 << 19
BLOCK_COMPONENTS = 1 << 18


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    relaxation: float = RELAXATION,
    leaf_size: int = LEAF_SIZE,
    shard_components: int = SHARD_COMPONENTS,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` neighbours for each query, ranked by descending inner product.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. The result has
    ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the inner product in double
    precision. Ties go to the smaller id, and a query never matches its own id.

    A ``relaxation`` of 1 gives an exact search. A larger value prunes more, but any missed vector
    is closer than the last result by less than that factor. It only applies to shards whose
    vectors all have the same norm; other shards are searched exactly.

    Rows are dropped if their id is null or their vector is null, empty, zero, or has a null or
    non-finite component. Vectors of different lengths are not compared. Rows with the same id and
    length are deduplicated deterministically.
    """
    if relaxation < 1 or k < 1 or leaf_size < 1:
        raise ValueError("relaxation, k and leaf_size must be at least 1")
    vectors = _filter_valid_embeddings(vectors)
    queries = _filter_valid_embeddings(queries)
    n_shards = _partition_count(vectors, shard_components)
    n_blocks = _partition_count(queries, block_components)

    def build_index(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        tree = VantagePointTree.build(*_to_matrix(shard), leaf_size)
        return _pack_into_row(
            key, "shard", ids=tree.ids, vectors=tree.vectors, radii=tree.radii
        )

    def pack_queries(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        query_ids, matrix = _to_matrix(block)
        return _pack_into_row(key, "block", query_ids=query_ids, queries=matrix)

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield _search_tile(
                    batch.slice(row, 1).to_pylist()[0], k, relaxation, leaf_size
                )

    trees = _group_by_partition(vectors, n_shards).applyInArrow(
        build_index, "length int, shard long, ids binary, vectors binary, radii binary"
    )
    blocks = _group_by_partition(queries, n_blocks).applyInArrow(
        pack_queries, "length int, block long, query_ids binary, queries binary"
    )
    join_keys = ["length", "shard", "block"]
    n_partitions = shuffle_partitions(vectors.sparkSession)
    trees = trees.withColumn("block", _explode_range(n_blocks)).repartition(
        n_partitions, *join_keys
    )
    blocks = blocks.withColumn("shard", _explode_range(n_shards)).repartition(
        n_partitions, *join_keys
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        trees.join(blocks.hint("merge"), join_keys)
        .mapInArrow(search_tiles, "query_id long, vec_id long, score double")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )


def _filter_valid_embeddings(df: DataFrame) -> DataFrame:
    all_finite = "forall(embedding, x -> coalesce(abs(x) < double('infinity'), false))"
    return df.selectExpr(
        "bigint(vec_id) as vec_id", "embedding", "array_size(embedding) as length"
    ).where(f"vec_id is not null and {all_finite} and exists(embedding, x -> x != 0)")


def _partition_count(df: DataFrame, partition_components: int) -> Column:
    """Return a column with the number of partitions for vectors of each row's ``length``."""
    counts = df.groupBy("length").count().collect()
    lengths = F.lit([length for length, _ in counts]).cast("array<int>")
    n_partitions = F.lit(
        [math.ceil(length * n / partition_components) for length, n in counts]
    )
    return F.map_from_arrays(lengths, n_partitions.cast("array<long>"))[F.col("length")]


def _group_by_partition(df: DataFrame, n_partitions: Column):
    partition_id = F.pmod(F.xxhash64("vec_id"), n_partitions)
    keyed_df = df.withColumns(
        {"part": partition_id, "tie_break": F.xxhash64("embedding")}
    )
    return keyed_df.groupBy("length", "part")


def _explode_range(stop: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), stop - 1))


def _to_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and a float64 matrix with one vector per id."""
    table = table.sort_by([("vec_id", "ascending"), ("tie_break", "ascending")])
    ids, first_indices = np.unique(table["vec_id"].to_numpy(), return_index=True)
    components = table["embedding"].combine_chunks().flatten().to_numpy()
    return ids, components.reshape(table.num_rows, -1)[first_indices].astype(np.float64)


def _pack_into_row(
    key: tuple[pa.Scalar, ...], partition_col: str, **arrays: np.ndarray
) -> pa.Table:
    length, partition_id = key
    packed = {name: [array.tobytes()] for name, array in arrays.items()}
    return pa.table(
        {
            "length": pa.array([length]),
            partition_col: pa.array([partition_id]),
            **packed,
        }
    )


def _search_tile(
    tile: dict, k: int, relaxation: float, leaf_size: int
) -> pa.RecordBatch:
    ids, query_ids = (
        np.frombuffer(tile[name], np.int64) for name in ("ids", "query_ids")
    )
    vectors, queries = (
        np.frombuffer(tile[name]).reshape(-1, tile["length"])
        for name in ("vectors", "queries")
    )
    tree = VantagePointTree(ids, vectors, np.frombuffer(tile["radii"]), leaf_size)
    top_k = BatchKnnSearch(tree, query_ids, queries, k, relaxation)
    found = top_k.scores > -np.inf
    columns = [query_ids.repeat(found.sum(1)), top_k.ids[found], top_k.scores[found]]
    return pa.record_batch(columns, ["query_id", "vec_id", "score"])
