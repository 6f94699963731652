"""Exhaustive search for each document's top BM25 neighbour in the corpus.

Documents are partitioned into index shards of bounded size. Every shard queries every shard with
all terms of its documents, and Spark merges the results. No term or candidate is pruned, so the
cost is quadratic in corpus size. Memory per task stays constant, and the shuffled results grow
linearly with the number of documents.

Documents with similar vocabulary and length share an index. Two indexes then have either few terms
in common, or terms that are so frequent in both that matrix multiplication scores them cheaply.
"""

import math
from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from metricframes.llm.bm25 import CorpusStatistics, count_terms, weighted_terms
from metricframes.llm.ragged import Ragged, map_texts
from metricframes.llm.sharing import release_memory
from metricframes.llm.training import uniform_draw
from metricframes.session import changed_settings, shuffle_partitions
from metricframes.sources.folders import ScratchTables

# A term shared by more than 1 in this many document pairs is cheaper to score by matrix product.
DENSE_TERM_DIVISOR = 160
# Approximate number of scores held in memory at a time.
BLOCK_SCORES = 1 << 20

# Long posting lists are much cheaper per document pair, so up to this many of the caller's shards
# are merged into one index, as long as that leaves enough indexes to distribute across tasks.
SHARDS_PER_INDEX = 4
MIN_INDEXES = 12

# Number of dominant-term clusters that texts are grouped into, regardless of vocabulary size.
N_TERM_CLUSTERS = 256
# Weight of document count, versus byte size, when balancing indexes, so that both stay bounded.
DOC_AT_A_TIME_RATIO = 1 / 5

_STORED_TYPES = {
    "keys": np.int64,
    "terms": np.uint64,
    "list_sizes": np.int32,
    "docs": np.int32,
    "doc_lists": np.int32,
    "doc_sizes": np.int32,
    "impacts": np.float32,
}
_INDEXING_SLICE_BYTES = 2 << 20
# Number of postings that fit in a core's CPU cache along with their weights.
_CACHED_POSTINGS = 1 << 17

# Each shard is stored as a single row of several megabytes.
_FILE_PER_SHARD_CONF = {
    "spark.sql.files.maxRecordsPerFile": 1,
    "spark.sql.parquet.compression.codec": "zstd",
}
_SINGLE_ROW_BATCH_CONF = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.parquet.columnarReaderBatchSize": 1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 1,
}

Arrays = dict[str, np.ndarray]


def find_top_hits(
    texts: DataFrame,
    rare_terms_df: DataFrame,
    get_statistics: Callable[[], CorpusStatistics],
    n_shards: int,
    scratch: ScratchTables,
) -> DataFrame:
    """For each ``key``, query with its ``text`` and return the top other document's key as ``hit``.

    ``rare_terms_df`` holds the texts' ``rare_terms``. Texts that share no term with any other are
    omitted. Scores are compared in single precision.
    """

    def build_index(shard: pa.Table, terms: pa.Table) -> pa.Table:
        keys, first_indices = np.unique(shard["key"].to_numpy(), return_index=True)
        release_memory()
        arrays = {
            "keys": keys,
            **_build_inverted_index(
                shard["text"], get_statistics(), terms, first_indices
            ),
        }
        release_memory()
        return pa.table(
            {
                name: _serialise_array(arrays[name], dtype)
                for name, dtype in _STORED_TYPES.items()
            }
        )

    spark = texts.sparkSession
    n_indexes = max(math.ceil(n_shards / SHARDS_PER_INDEX), min(n_shards, MIN_INDEXES))
    with ScratchTables(spark) as index_scratch:
        texts, rare_terms_df = _assign_shards(
            texts, rare_terms_df, get_statistics, n_indexes, index_scratch
        )
        with changed_settings(spark, _FILE_PER_SHARD_CONF):
            indexes = index_scratch.keep(
                group_by_shard(texts, "key", "text")
                .cogroup(group_by_shard(rare_terms_df, "term", "n"))
                .applyInArrow(
                    build_index, ", ".join(f"{name} binary" for name in _STORED_TYPES)
                )
            )
        common_columns = ["keys", "terms", "list_sizes"]
        queries = indexes.select(F.struct(*common_columns, "docs").alias("seeds"))
        shards = indexes.select(
            F.struct(*common_columns, "doc_lists", "doc_sizes", "impacts").alias(
                "shard"
            )
        )
        # The cross join runs one task per partition pair, so a few partitions keep all cores busy.
        n_partitions = 1 + math.isqrt(spark.sparkContext.defaultParallelism)
        with changed_settings(
            spark,
            _SINGLE_ROW_BATCH_CONF | {"spark.sql.files.minPartitionNum": n_partitions},
        ):
            # This join reads the stored shards pairwise, without a shuffle or broadcast.
            # Each task keeps a few query shards in memory and streams through many index shards.
            return scratch.keep(
                shards.coalesce(n_partitions)
                .crossJoin(queries.hint("shuffle_replicate_nl"))
                .mapInArrow(_search_tiles, "key long, hit long, score float")
                .groupBy("key")
                .agg(F.max(F.struct("score", "hit")).hit.alias("hit"))
            )


def group_by_shard(df: DataFrame, *columns: str) -> GroupedData:
    """Group ``columns`` by ``shard``, fixing the partition count so AQE does not coalesce it."""
    # The alias avoids an ambiguous column reference between DataFrames with the same lineage.
    selected = df.select(F.col("shard").alias("shard"), *columns)
    return selected.repartition(shuffle_partitions(df.sparkSession), "shard").groupBy(
        "shard"
    )


def _assign_shards(
    texts: DataFrame,
    rare_terms_df: DataFrame,
    get_statistics: Callable[[], CorpusStatistics],
    n_indexes: int,
    scratch: ScratchTables,
) -> tuple[DataFrame, DataFrame]:
    """Return the texts and their rare terms, each with a ``shard`` column.

    Texts are bucketed by term cluster and length, and the sorted buckets are range-partitioned into
    equal shards. A text's position within its bucket is random, so a large bucket spans many shards.
    """
    term_cluster = map_texts(
        lambda batch: _cluster_by_dominant_term(batch, get_statistics()), "long", "text"
    )
    texts = texts.withColumns(
        {"wording": term_cluster, "n_bytes": F.octet_length("text") + 1}
    )
    texts = texts.withColumn("scale", F.floor(F.log2("n_bytes")))
    doc_buckets = scratch.keep(
        texts.select("key", "wording", "scale", "n_bytes").distinct()
    )
    totals = doc_buckets.groupBy("wording", "scale").agg(
        F.count("*").alias("n_docs"), F.sum("n_bytes").alias("n_bytes")
    )
    # Safe to collect: there are at most 32 length buckets per term cluster.
    sorted_totals = (
        totals.toArrow().to_pandas().set_index(["wording", "scale"]).sort_index()
    )
    bucket_weights = (sorted_totals / sorted_totals.sum()) @ [
        DOC_AT_A_TIME_RATIO,
        1 - DOC_AT_A_TIME_RATIO,
    ]
    ranges_pdf = pd.DataFrame(
        {"share": bucket_weights, "end": bucket_weights.cumsum()}
    ).reset_index()
    bucket_ranges = texts.sparkSession.createDataFrame(pa.table(ranges_pdf))

    def with_shard(df: DataFrame) -> DataFrame:
        position = F.col("end") - F.col("share") * uniform_draw("key")
        with_ranges = df.join(F.broadcast(bucket_ranges), ["wording", "scale"], "left")
        return with_ranges.withColumn("shard", F.floor(position * n_indexes))

    term_shards = scratch.keep(
        rare_terms_df.join(with_shard(doc_buckets).hint("merge"), "key")
        .groupBy("term", "n")
        .agg(F.collect_set("shard").alias("shards"))
    )
    return with_shard(texts), term_shards.withColumn("shard", F.explode("shards"))


def _cluster_by_dominant_term(
    texts: pa.Array, statistics: CorpusStatistics
) -> pa.Array:
    """Cluster texts by the term with the highest term frequency times document frequency."""
    terms, counts = count_terms(Ragged.from_texts(texts))
    hashes = terms.values.view(np.int64)
    weights = counts * statistics.frequent.reindex(hashes, fill_value=0).to_numpy()
    packed_max = np.zeros(len(terms), np.int64)
    np.maximum.at(
        packed_max,
        terms.row_numbers(),
        weights * N_TERM_CLUSTERS + hashes % N_TERM_CLUSTERS,
    )
    return pa.array(packed_max % N_TERM_CLUSTERS)


def _build_inverted_index(
    texts: pa.ChunkedArray,
    statistics: CorpusStatistics,
    rare_term_counts: pa.Table | None,
    row_indices: np.ndarray | None = None,
) -> Arrays:
    """Build the sorted terms with their posting lists, and each document's term ids and impacts.

    Indexes the texts at ``row_indices`` in that order, or all texts by default.
    """
    row_indices = np.arange(len(texts)) if row_indices is None else row_indices
    vocabularies, term_ids, sizes, impacts = zip(
        *_iter_postings(texts, row_indices, statistics.including(rare_term_counts))
    )
    terms = np.sort(np.concatenate(vocabularies))
    terms = np.delete(terms, np.flatnonzero(terms[1:] == terms[:-1]))
    for vocabulary, batch_term_ids in zip(vocabularies, term_ids):
        batch_term_ids[:] = np.searchsorted(terms, vocabulary)[batch_term_ids]
    term_ids, sizes, impacts = map(np.concatenate, (term_ids, sizes, impacts))
    release_memory()
    list_sizes = np.bincount(term_ids)
    postings = np.left_shift(term_ids, 32, dtype=np.int64)
    postings |= np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    postings.sort()
    return {
        "terms": terms,
        "list_sizes": list_sizes,
        "docs": postings.astype(np.int32),
        "doc_lists": term_ids,
        "doc_sizes": sizes,
        "impacts": impacts,
    }


def _iter_postings(
    texts: pa.ChunkedArray, row_indices: np.ndarray, statistics: CorpusStatistics
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the vocabulary, batch-local term ids, row sizes and impacts for each batch of rows."""
    # Calling take() on a chunked array would first copy the entire array.
    views = [text for chunk in texts.chunks for text in Ragged.from_texts(chunk)]
    sizes = np.fromiter(map(len, views), np.int64)
    starts = np.cumsum(sizes[row_indices]) - sizes[row_indices]
    for batch_rows in np.split(
        row_indices, 1 + np.flatnonzero(np.diff(starts // _INDEXING_SLICE_BYTES))
    ):
        batch_texts = Ragged.from_sizes(
            np.concatenate([views[row] for row in batch_rows]), sizes[batch_rows]
        )
        terms, impacts = weighted_terms(batch_texts, statistics)
        vocabulary, term_ids = np.unique(terms.values, return_inverse=True)
        yield vocabulary, term_ids.astype(np.int32), terms.sizes, impacts.astype(
            np.float32
        )


def _search_tiles(tiles: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each query's top hit in a task's tiles, breaking cross-tile ties by the larger key."""
    best_by_query_shard = {}
    release_memory()
    for batch in tiles:
        for queries, shard in zip(
            map(_deserialise_arrays, batch["seeds"]),
            map(_deserialise_arrays, batch["shard"]),
        ):
            hits, scores = _search_tile(queries, shard)
            tile_result = {"key": queries["keys"].copy(), "hit": hits, "score": scores}
            best = best_by_query_shard.setdefault(queries["keys"][0], tile_result)
            is_better = (scores > best["score"]) | (
                (scores == best["score"]) & (hits > best["hit"])
            )
            best["hit"][is_better], best["score"][is_better] = (
                hits[is_better],
                scores[is_better],
            )
    for best in best_by_query_shard.values():
        yield pa.record_batch(best).filter(best["score"] > 0)
    release_memory()


def _serialise_array(values: np.ndarray, dtype: type) -> pa.Array:
    return Ragged.from_sizes(
        values.astype(dtype, copy=False), [len(values)]
    ).to_binary()


def _deserialise_arrays(stored: pa.StructScalar) -> Arrays:
    return {
        name: np.frombuffer(stored[name].as_buffer(), _STORED_TYPES[name])
        for name in stored
    }


def _search_tile(queries: Arrays, shard: Arrays) -> tuple[np.ndarray, np.ndarray]:
    """Return the key and score of each query's top hit in ``shard``, excluding self-matches."""
    hits = np.zeros(len(queries["keys"]), np.int64)
    best_scores = np.zeros(len(queries["keys"]), np.float32)
    for block_start, scores in _score_blocks(queries, shard):
        if queries["keys"][0] == shard["keys"][0]:
            np.fill_diagonal(scores[:, block_start:], 0)
        block_max = scores.max(0)
        improved = np.flatnonzero(block_max > best_scores)
        hits[improved], best_scores[improved] = (
            block_start + scores[:, improved].argmax(0),
            block_max[improved],
        )
    return shard["keys"][hits], best_scores


def _score_blocks(queries: Arrays, shard: Arrays) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the start index and document-by-query score matrix for each block of a shard.

    The score buffer is reused, so each block overwrites the previous one.
    """
    n_queries = len(queries["keys"])
    n_docs = len(shard["keys"])
    _, query_term_ids, shard_term_ids = np.intersect1d(
        queries["terms"], shard["terms"], True, return_indices=True
    )
    query_term_lookup, query_counts = np.zeros((2, len(shard["terms"])), np.int64)
    query_term_lookup[shard_term_ids], query_counts[shard_term_ids] = (
        query_term_ids,
        queries["list_sizes"][query_term_ids],
    )
    index_dtype = np.min_scalar_type(n_queries)
    query_postings = Ragged.from_sizes(
        queries["docs"].astype(index_dtype), queries["list_sizes"]
    ).to_binary()

    def gather_query_postings(term_ids: np.ndarray) -> np.ndarray:
        """Concatenate the terms' query posting lists. Arrow copies each list in bulk."""
        return np.frombuffer(
            query_postings.take(query_term_lookup[term_ids]).buffers()[2], index_dtype
        )

    is_dense = (
        query_counts * shard["list_sizes"] * DENSE_TERM_DIVISOR > n_queries * n_docs
    )
    is_sparse = (query_counts > 0) & ~is_dense
    dense_terms = np.flatnonzero(is_dense)
    dense_row = np.cumsum(is_dense) - 1
    query_matrix = np.zeros((len(dense_terms), n_queries), np.float32)
    query_matrix[
        np.repeat(dense_row[dense_terms], query_counts[dense_terms]),
        gather_query_postings(dense_terms),
    ] = 1

    docs = Ragged.from_sizes(shard["doc_lists"], shard["doc_sizes"])
    docs_per_block = BLOCK_SCORES // n_queries
    score_buffer = np.empty((min(1 + docs_per_block, n_docs), n_queries), np.float32)
    for block_start in range(0, n_docs, len(score_buffer)):
        doc_offsets = docs.offsets[block_start : block_start + len(score_buffer) + 1]
        block = slice(doc_offsets[0], doc_offsets[-1])
        scores = score_buffer[: len(doc_offsets) - 1]
        term_ids, impacts = docs.values[block].astype(np.intp), shard["impacts"][block]
        row_indices = np.repeat(np.arange(len(scores)), np.diff(doc_offsets))

        dense_indices = np.flatnonzero(is_dense[term_ids])
        dense_impacts = np.zeros((len(scores), len(dense_terms)), np.float32)
        dense_impacts[
            row_indices[dense_indices], dense_row[term_ids[dense_indices]]
        ] = impacts[dense_indices]
        np.matmul(dense_impacts, query_matrix, out=scores)

        sparse_indices = np.flatnonzero(is_sparse[term_ids])
        term_ids, impacts = term_ids[sparse_indices], impacts[sparse_indices]
        sizes = query_counts[term_ids]
        term_offsets = np.searchsorted(sparse_indices, doc_offsets - doc_offsets[0])
        posting_offsets = np.append(0, np.cumsum(sizes))[term_offsets].tolist()
        term_offsets = term_offsets.tolist()
        batch_end = 0
        for row, row_scores in enumerate(scores):
            if row == batch_end:
                base_offset = posting_offsets[row]
                batch_end = min(
                    bisect_right(posting_offsets, base_offset + _CACHED_POSTINGS),
                    len(scores),
                )
                batch = slice(term_offsets[row], term_offsets[batch_end])
                columns = gather_query_postings(term_ids[batch])
                weights = np.repeat(impacts[batch], sizes[batch])
            row_slice = slice(
                posting_offsets[row] - base_offset,
                posting_offsets[row + 1] - base_offset,
            )
            np.add.at(
                row_scores, columns[row_slice].astype(np.intp), weights[row_slice]
            )
        yield block_start, scores
