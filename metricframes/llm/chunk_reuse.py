"""BPE encoding with chunk-level deduplication: chunks shared by documents are encoded once.

Texts are split by content-defined chunking with a rolling hash, so duplicate passages produce
identical chunks regardless of position. Spark groups the chunks by digest, encodes each shared
chunk from one source document and joins its token ids to the others. Each document then encodes its
unshared chunks and re-encodes the chunk boundaries, which may fall inside a token.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricframes.llm.bpe import ByteBpe, broadcast_codec, find_word_boundaries
from metricframes.llm.hashing import ROLLING_WINDOW, rolling_hashes
from metricframes.llm.ragged import Ragged, concat_ranges, small_batches, sanitise_text
from metricframes.llm.sharing import join_sparse
from metricframes.operators.skew import join_skewed
from metricframes.sources.folders import ScratchTables, write_scratch_table

CHUNK_BYTES = 256
ENCODING_SLICE_BYTES = 3 << 20

Batches = Iterator[pa.RecordBatch]


def encode_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    with_decoded: bool = False,
) -> DataFrame:
    """Encode each row of ``docs`` and return ``doc_id``, ``ids`` and ``n_shared_bytes``.

    The ids exactly match the ``tokenizers`` library's output for the full text, without added
    special tokens, truncation or padding. ``chunk_bytes``, the target chunk size, affects only how
    many bytes reuse ids from a shared chunk. ``with_decoded`` also decodes the ids, in the same
    task, into the ``decoded`` column.

    Null text is treated as empty and produces no ids. Duplicate rows and rows with a null
    ``doc_id`` each produce an output row. Other columns are ignored.
    """
    get_codec = broadcast_codec(docs.sparkSession, tokenizer_file)
    join_key = F.xxhash64("doc_id", "text").alias("key")
    texts = docs.select("doc_id", join_key, sanitise_text().alias("text"))

    def encode(batches: Batches) -> Batches:
        for batch in small_batches(batches, ENCODING_SLICE_BYTES):
            ids, n_shared_bytes = _encode_with_shared_chunks(
                get_codec(), batch, chunk_bytes
            )
            columns = {"doc_id": batch["doc_id"], "ids": ids.to_lists()}
            columns["n_shared_bytes"] = n_shared_bytes
            if with_decoded:
                columns["decoded"] = get_codec().decode(ids)
            yield pa.record_batch(columns)

    schema = (
        f"doc_id {dict(texts.dtypes)['doc_id']}, ids array<int>, n_shared_bytes long"
    )
    with_shared = join_sparse(
        texts, _find_shared_chunks(texts, get_codec, chunk_bytes), "key", "left"
    )
    return with_shared.mapInArrow(
        encode, f"{schema}, decoded string" if with_decoded else schema
    )


def decode_documents(
    encoded: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, into a ``decoded`` column.

    Null ids decode to empty text, unknown ids are skipped and invalid UTF-8 becomes U+FFFD.
    """
    get_codec = broadcast_codec(encoded.sparkSession, tokenizer_file)

    def decode(ids: pa.Array) -> pa.Array:
        return get_codec().decode(Ragged.from_lists(ids))

    return encoded.withColumn(
        "decoded", F.arrow_udf(decode, "string")(F.array_compact("ids"))
    )


def split_into_chunks(texts: Ragged, chunk_bytes: int) -> Ragged:
    """Split texts into one row per chunk. Chunks never split a character or span two texts."""
    candidates = (
        np.flatnonzero(rolling_hashes(texts.values[:-1]) < (1 << 32) // chunk_bytes) + 1
    )
    candidates = candidates[texts.values[candidates] & 0xC0 != 0x80]
    # A boundary must be at least one window past the previous candidate and the start of its text.
    # This avoids tiny chunks in runs of one character and keeps each text's chunking independent.
    text_starts = texts.offsets[np.searchsorted(texts.offsets, candidates, "right") - 1]
    previous = np.maximum(text_starts, np.concatenate([[0], candidates])[:-1])
    boundaries = candidates[candidates - previous >= ROLLING_WINDOW]
    return Ragged(texts.values, np.union1d(boundaries, texts.offsets))


def reencode_chunk_boundaries(
    codec: ByteBpe, texts: Ragged, chunk_offsets: np.ndarray, ids: np.ndarray
) -> Ragged:
    """Convert the token ids of independently encoded chunks into those of the full texts.

    The text around each chunk boundary is re-encoded up to the nearest word boundary on each side.
    Outside that span, chunk and full-text ids match exactly (see ``find_word_boundaries``), so the
    span extends as far as needed, even across entire chunks.
    """
    word_offsets = find_word_boundaries(texts)
    next_boundary = np.searchsorted(word_offsets, chunk_offsets)
    end_indices = np.unique(next_boundary[word_offsets[next_boundary] != chunk_offsets])
    starts = word_offsets[end_indices - 1]
    sizes = word_offsets[end_indices] - word_offsets[end_indices - 1]
    reencoded = codec.encode(
        Ragged.from_sizes(texts.values[concat_ranges(starts, sizes)], sizes)
    )

    token_starts, token_ends = np.searchsorted(
        codec.byte_bounds(ids), [starts, starts + sizes]
    )
    valid_ids = np.delete(ids, concat_ranges(token_starts, token_ends - token_starts))
    insert_positions = token_ends - np.cumsum(token_ends - token_starts)
    merged_ids = np.insert(
        valid_ids, np.repeat(insert_positions, reencoded.sizes), reencoded.values
    )
    return Ragged(
        merged_ids, np.searchsorted(codec.byte_bounds(merged_ids), texts.offsets)
    )


def _find_shared_chunks(
    texts: DataFrame, get_codec: Callable[[], ByteBpe], chunk_bytes: int
) -> DataFrame:
    """Return the digests and token ids of shared chunks for each ``key`` whose text has any."""

    def emit_chunk_digests(batches: Batches) -> Batches:
        for batch in small_batches(batches):
            _, digests, row_indices = _chunk_and_hash(
                Ragged.from_texts(batch["text"]), chunk_bytes
            )
            yield pa.record_batch(
                {"key": batch["key"].take(row_indices), "digest": digests}
            )

    def encode_assigned_chunks(batches: Batches) -> Batches:
        for batch in small_batches(batches, ENCODING_SLICE_BYTES):
            chunks, digests, _ = _chunk_and_hash(
                Ragged.from_texts(batch["text"]), chunk_bytes
            )
            chunk_indices = (
                pc.index_in(batch["wanted"].flatten(), digests).drop_null().unique()
            )
            ids = get_codec().encode(
                Ragged.from_texts(chunks.to_binary().take(chunk_indices))
            )
            yield pa.record_batch(
                {"digest": digests.take(chunk_indices), "ids": ids.to_lists()}
            )

    with ScratchTables(texts.sparkSession) as scratch:
        occurrences = scratch.keep(
            texts.mapInArrow(emit_chunk_digests, "key long, digest binary")
        )
        assignments = scratch.keep(
            occurrences.groupBy("digest")
            .agg(F.min("key").alias("key"), F.max("key").alias("last_key"))
            .where("key != last_key")
            .groupBy("key")
            .agg(F.collect_list("digest").alias("wanted"))
        )
        source_docs = join_sparse(texts, assignments, "key", "inner").dropDuplicates(
            ["key"]
        )
        encoded = scratch.keep(
            source_docs.mapInArrow(
                encode_assigned_chunks, "digest binary, ids array<int>"
            )
        )
        return write_scratch_table(
            join_skewed(occurrences, encoded, ["digest"])
            .groupBy("key")
            .agg(F.collect_set(F.struct("digest", "ids")).alias("shared"))
        )


def _chunk_and_hash(
    texts: Ragged, chunk_bytes: int
) -> tuple[Ragged, pa.Array, np.ndarray]:
    """Return the chunks, their 128-bit digests and their source row indices in ``texts``."""
    chunks = split_into_chunks(texts, chunk_bytes)
    digests = pa.array(map(xxhash.xxh3_128_digest, chunks), pa.binary())
    return (
        chunks,
        digests,
        np.searchsorted(texts.offsets, chunks.offsets[:-1], "right") - 1,
    )


def _encode_with_shared_chunks(
    codec: ByteBpe, batch: pa.RecordBatch, chunk_bytes: int
) -> tuple[Ragged, np.ndarray]:
    texts = Ragged.from_texts(batch["text"])
    chunks, digests, row_indices = _chunk_and_hash(texts, chunk_bytes)
    shared_digests, shared_ids = batch["shared"].flatten().flatten()
    source_indices = np.array(pc.index_in(digests, shared_digests).fill_null(-1))

    is_unshared = source_indices < 0
    unshared_ids = codec.encode(
        Ragged.from_texts(chunks.to_binary().filter(is_unshared))
    ).to_lists()
    source_indices[is_unshared] = len(shared_ids) + np.arange(len(unshared_ids))
    ids = (
        pa.concat_arrays([shared_ids.cast(unshared_ids.type), unshared_ids])
        .take(source_indices)
        .flatten()
    )

    n_shared_bytes = np.bincount(
        row_indices[~is_unshared], chunks.sizes[~is_unshared], len(texts)
    ).astype(np.int64)
    return (
        reencode_chunk_boundaries(codec, texts, chunks.offsets, ids.to_numpy()),
        n_shared_bytes,
    )
