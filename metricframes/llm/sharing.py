"""Helpers to broadcast models and join sparse per-document data without shuffling the corpus."""

import ctypes
import sys
from collections.abc import Callable
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricframes.session import changed_settings

# Maximum number of 64-bit words in the bitmap filter, regardless of the number of keys.
BITMAP_FILTER_WORDS = 1 << 20
# An Arrow batch is flushed to the Python worker once it reaches or exceeds this size.
ARROW_BATCH_BYTES = 4_000_000


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a caching getter for use in tasks, which calls ``factory`` once per Python worker.

    Everything ``factory`` references is broadcast, so it must be of bounded size.
    """
    cache = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        if "built" not in cache.value:
            cache.value["built"] = cloudpickle.loads(cache.value["recipe"])()
        return cache.value["built"]

    return get_or_create


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python workers to a few megabytes within a ``with`` block.

    An executor holds several copies of a batch off-heap, and rarely releases that memory.
    """
    return changed_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": ARROW_BATCH_BYTES}
    )


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS, so workers don't stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def join_sparse(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Run an ``inner`` or ``left`` join of wide rows to a materialised table with few matches.

    Only the candidate rows from ``split_by_bitmap_filter`` are shuffled.
    """
    candidates, unmatched = split_by_bitmap_filter(df, lookup_df, join_key)
    joined = candidates.join(lookup_df, join_key, how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def split_by_bitmap_filter(
    df: DataFrame, lookup_df: DataFrame, join_key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``lookup_df`` on ``join_key`` and rows that cannot.

    Uses a broadcast bitmap of bounded size, whose false positive rate rises as it fills up.
    """
    key_hash = F.xxhash64(join_key)
    word = F.pmod(F.shiftright(key_hash, 6), BITMAP_FILTER_WORDS)
    bit = F.pmod(key_hash, 64).cast("int")
    bitmap = lookup_df.groupBy(word.alias("filter_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias(
            "filter_bits"
        )
    )
    probed = df.join(F.broadcast(bitmap), word == F.col("filter_word"), "left")
    may_match = F.bit_get(F.coalesce("filter_bits", F.lit(0)), bit) == 1
    return tuple(
        probed.where(predicate).select(*df.columns)
        for predicate in (may_match, ~may_match)
    )
