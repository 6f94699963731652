"""Document scoring by masked pseudo-likelihood (after Salazar et al., 2020).

Each token is predicted from its left and right context, and the log-probabilities are summed.
To support any vocabulary size, predictions are factored by class (Goodman, 2001): the network
predicts the token's class, and corpus counts give the token's probability within that class. The
most frequent tokens each have their own class, and the rest are bucketed by suffix.

Tokens are words and runs of punctuation, with ASCII case folding. Counting and training both use
the whole corpus. Only the counts of frequent tokens are broadcast; rare ones are joined.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricframes.llm import window_network as network
from metricframes.llm.hashing import (
    WORD_AND_PUNCTUATION_CLASSES,
    hash_spans,
    mix64,
    find_token_spans,
)
from metricframes.llm.ragged import Ragged, map_texts, concat_ranges, small_batches
from metricframes.llm.sharing import cache_per_worker
from metricframes.llm.training import Weights
from metricframes.operators.skew import join_skewed
from metricframes.sources.folders import ScratchTables, write_scratch_table

# Caps the vocabulary size: a token is frequent if its relative frequency exceeds 1 / this value.
MAX_FREQUENT_TOKENS = 1 << 20

# The most frequent tokens have their own input symbols; the rest are encoded by suffix hash.
OWN_SYMBOLS, ENDINGS = 2_048, 1_024
BOUNDARY_SYMBOL = OWN_SYMBOLS + ENDINGS
OWN_CLASSES, ENDING_CLASSES = 64, 64

LEARNING_RATE = 0.02

# Spark sums use fixed-point integers so that results don't depend on aggregation order.
_FIXED_POINT_SCALE = 1 << 24
_COUNTING_SLICE_BYTES = 6 << 20


class Vocabulary:
    """The frequent tokens, in descending frequency order, and smoothed token counts per class."""

    def __init__(
        self, tokens: np.ndarray, counts: np.ndarray, suffix_totals: np.ndarray
    ):
        self._ranks = pd.Index(tokens)
        self._log_counts = np.append(np.log1p(counts), 0.0)
        top_counts = counts[:OWN_CLASSES] + 1
        top_by_suffix = np.bincount(
            tokens[:OWN_CLASSES] % ENDING_CLASSES, top_counts, ENDING_CLASSES
        )
        # Apply add-one smoothing, reserving one extra count per suffix class for unseen tokens.
        self.class_totals = np.concatenate(
            [
                top_counts,
                np.full(OWN_CLASSES - len(top_counts), 1e-9),
                suffix_totals - top_by_suffix + 1,
            ]
        )

    def ranks(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's frequency rank, or -1 for rare tokens."""
        return self._ranks.get_indexer(tokens)

    def log_shares(self, ranks: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Return each token's log-probability within its class, treating rare tokens as unseen."""
        return self._log_counts[ranks] - np.log(self.class_totals)[classes]


@dataclass(frozen=True)
class MaskedModel:
    """A trained network, its vocabulary, and a stored (``token``, ``n``) table of rare tokens."""

    vocabulary: Vocabulary
    weights: Weights
    rare_counts: DataFrame


def train_masked_model(
    docs: DataFrame,
    mask_rate: float = 0.15,
    n_merges: int = 4,
    shard_examples: int = 500_000,
) -> MaskedModel:
    """Count the tokens in ``text`` and train a model, masking ``mask_rate`` of each text's tokens.

    Documents are hashed by ``doc_id`` and ``text`` into ``n_merges`` rounds, each split into shards
    of about ``shard_examples`` masked tokens. Each shard trains a replica of the network, and the
    weights are averaged after each round (McDonald, Hall and Mann, 2010). The model doesn't depend
    on input partitioning. If the corpus has no tokens, all suffix classes are equally likely.
    """
    spark = docs.sparkSession
    counts = write_scratch_table(_count_tokens(docs))
    n_tokens, suffix_totals = _compute_token_totals(counts)
    is_frequent = F.col("n") > n_tokens // MAX_FREQUENT_TOKENS
    frequent = counts.where(is_frequent).toArrow()
    frequent = frequent.sort_by([("n", "descending"), ("token", "ascending")])
    vocabulary = Vocabulary(
        frequent["token"].to_numpy(), frequent["n"].to_numpy(), suffix_totals
    )

    class_priors = vocabulary.class_totals / vocabulary.class_totals.sum()
    weights = network.init_weights(BOUNDARY_SYMBOL + 1, class_priors)
    n_shards = max(1, math.ceil(n_tokens * mask_rate / n_merges / shard_examples))
    masker = _make_masker(cache_per_worker(spark, lambda: vocabulary), mask_rate)
    with ScratchTables(spark) as scratch:
        examples = scratch.keep(
            docs.select(
                F.pmod(F.xxhash64("doc_id", "text"), n_merges * n_shards).alias(
                    "shard"
                ),
                map_texts(masker, "binary", "text").alias("examples"),
            )
        )
        for round_id in range(n_merges):
            shards = examples.where(F.col("shard") % n_merges == round_id)
            weights = _train_and_average(
                shards, weights, LEARNING_RATE * (1 - round_id / n_merges)
            )
    return MaskedModel(vocabulary, weights, counts.where(~is_frequent))


def score_pseudo_likelihood(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log_likelihood`` and ``perplexity`` for every row.

    The log-likelihood is summed over a text's tokens, in nats. Perplexity is
    ``exp(-log_likelihood / n_tokens)``, and is lower for more typical or repetitive text. A text
    that is null or has no tokens gets a log-likelihood of 0 and a null perplexity.

    Unseen tokens have a small, non-zero probability. Duplicate rows and rows with a null id are
    each scored separately. Other columns are ignored.
    """
    vocabulary = model.vocabulary
    weights = model.weights
    get_model = cache_per_worker(docs.sparkSession, lambda: (vocabulary, weights))
    score = map_texts(
        lambda texts: _score_texts(*get_model(), texts),
        "n_tokens long, partial double, rare_tokens array<long>",
        "text",
    )
    scored = write_scratch_table(
        docs.select("doc_id", score.alias("score")).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "score.*"
        )
    )
    rare_tokens = scored.select("row", F.explode("rare_tokens").alias("token"))
    rare_log_counts = (
        join_skewed(rare_tokens, model.rare_counts, ["token"])
        .groupBy("row")
        .agg(
            (
                F.sum(F.floor(F.log1p("n") * _FIXED_POINT_SCALE)) / _FIXED_POINT_SCALE
            ).alias("log_counts")
        )
    )
    return (
        scored.join(rare_log_counts, "row", "left")
        .selectExpr(
            "doc_id", "n_tokens", "partial + coalesce(log_counts, 0) as log_likelihood"
        )
        .withColumn("perplexity", F.exp(-F.try_divide("log_likelihood", "n_tokens")))
    )


def tokenize(texts: pa.Array) -> Ragged:
    """Tokenize texts into 64-bit hashes whose low bits depend only on a token's last two bytes."""
    data = Ragged.from_texts(texts)
    starts, lengths = find_token_spans(data, WORD_AND_PUNCTUATION_CLASSES)
    suffix_len = np.minimum(lengths, 2)
    token_hash = hash_spans(data, starts.values, lengths).view(np.int64)
    suffix_hash = hash_spans(
        data, starts.values + lengths - suffix_len, suffix_len
    ).view(np.int64)
    return Ragged(token_hash & -ENDINGS | suffix_hash & (ENDINGS - 1), starts.offsets)


def build_windows_and_classes(
    tokens: Ragged, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's context window, padded at text boundaries, and its class."""

    def encode_tokens(top_k: int, n_suffixes: int) -> np.ndarray:
        suffix_ids = top_k + (tokens.values & (n_suffixes - 1))
        return np.where((ranks >= 0) & (ranks < top_k), ranks, suffix_ids)

    starts = np.arange(len(ranks)) + network.CONTEXT_RADIUS * tokens.row_numbers()
    padded = np.full(
        len(ranks) + network.CONTEXT_RADIUS * len(tokens) + network.WINDOW_SIZE,
        BOUNDARY_SYMBOL,
        np.uint16,
    )
    padded[starts + network.CONTEXT_RADIUS] = encode_tokens(OWN_SYMBOLS, ENDINGS)
    windows = sliding_window_view(padded, network.WINDOW_SIZE)[starts]
    return windows, encode_tokens(OWN_CLASSES, ENDING_CLASSES)


def _count_tokens(docs: DataFrame) -> DataFrame:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, _COUNTING_SLICE_BYTES):
            token_counts = np.unique(tokenize(batch["text"]).values, return_counts=True)
            yield pa.record_batch(list(token_counts), ["token", "n"])

    partial_counts = docs.select("text").mapInArrow(
        count_per_batch, "token long, n long"
    )
    return partial_counts.groupBy("token").agg(F.sum("n").alias("n"))


def _compute_token_totals(counts: DataFrame) -> tuple[int, np.ndarray]:
    """Return the total token count and the add-one smoothed count of each suffix class."""
    by_suffix = counts.groupBy(F.pmod("token", ENDING_CLASSES)).agg(
        F.sum("n"), F.count("*")
    )
    n_tokens = 0
    suffix_totals = np.zeros(ENDING_CLASSES)
    for suffix_class, n_occurrences, n_distinct in by_suffix.collect():
        n_tokens += n_occurrences
        suffix_totals[suffix_class] = n_occurrences + n_distinct
    return n_tokens, suffix_totals


def _make_masker(
    get_vocab: Callable[[], Vocabulary], rate: float
) -> Callable[[pa.Array], pa.Array]:
    """Build a function that maps texts to packed windows, replacing masked tokens with classes."""

    def mask_tokens(texts: pa.Array) -> pa.Array:
        tokens = tokenize(texts)
        windows, classes = build_windows_and_classes(
            tokens, get_vocab().ranks(tokens.values)
        )
        windows[:, network.CONTEXT_RADIUS] = classes
        draws = mix64(
            (tokens.values ^ concat_ranges(tokens.sizes << 32, tokens.sizes)).view(
                np.uint64
            )
        )
        masked = Ragged(windows, tokens.offsets).where(draws < rate * 2.0**64)
        return Ragged(
            masked.values.ravel(), masked.offsets * network.WINDOW_SIZE
        ).to_binary()

    return mask_tokens


def _train_and_average(examples: DataFrame, weights: Weights, rate: float) -> Weights:
    def train_shard(shard: pa.Table) -> pa.Table:
        packed = Ragged.from_texts(shard["examples"].combine_chunks().sort())
        windows = packed.values.view(np.uint16).reshape(-1, network.WINDOW_SIZE)
        trained = network.train_epoch(
            weights, windows, windows[:, network.CONTEXT_RADIUS], rate
        )
        values = (
            np.concatenate([array.ravel() for array in trained.values()])
            * _FIXED_POINT_SCALE
        )
        return pa.table(
            {"place": np.arange(len(values)), "value": values.astype(np.int64)}
        )

    means = (
        examples.groupBy("shard")
        .applyInArrow(train_shard, "place long, value long")
        .groupBy("place")
        .agg(
            (F.sum("value") / F.count("*") / _FIXED_POINT_SCALE)
            .cast("float")
            .alias("mean")
        )
        .toArrow()
        .sort_by("place")
    )
    if means.num_rows == 0:
        return weights
    parts = np.split(
        means["mean"].to_numpy(), np.cumsum([a.size for a in weights.values()])
    )
    return {
        name: part.reshape(weights[name].shape) for name, part in zip(weights, parts)
    }


def _score_texts(vocabulary: Vocabulary, weights: Weights, texts: pa.Array) -> pa.Array:
    tokens = tokenize(texts)
    ranks = vocabulary.ranks(tokens.values)
    windows, classes = build_windows_and_classes(tokens, ranks)
    class_log_probs = network.compute_log_probabilities(weights, windows, classes)
    partial_scores = tokens.sums(
        class_log_probs + vocabulary.log_shares(ranks, classes)
    )
    columns = [tokens.sizes, partial_scores, tokens.where(ranks < 0).to_lists()]
    return pa.StructArray.from_arrays(columns, ["n_tokens", "partial", "rare_tokens"])
