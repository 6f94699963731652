"""Batched byte-level BPE that produces the same token ids as the ``tokenizers`` library."""

import json
import os
import string
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from metricframes.llm.hashing import hash_spans
from metricframes.llm.ragged import Ragged
from metricframes.llm.sharing import cache_per_worker
from metricframes.llm.vocabulary import BpeVocabulary

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Each cache slot holds the token ids of one word of at most CACHE_SLOT_TOKENS tokens.
CACHE_SLOTS = 1 << 21
CACHE_SLOT_TOKENS = 8

_WORDS_PER_CALL = 64
_WHITESPACE_ENDINGS = {
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
}

# A word ends between two bytes that share a bit flag: 1 before whitespace, 2 before punctuation.
_MAY_END_WORD = bytes(
    (byte not in _WHITESPACE_ENDINGS) + 2 * bytes([byte]).isalnum()
    for byte in range(256)
)
_MAY_START_WORD = bytes(
    (chr(byte) in string.whitespace) + 2 * (chr(byte) in ".,;:!?")
    for byte in range(256)
)


def broadcast_codec(
    spark: SparkSession, tokenizer_file: str | None = None
) -> Callable[[], "ByteBpe"]:
    """Read a tokenizer file once and return a getter for its ``ByteBpe``, cached per worker.

    The file defaults to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory.
    """
    path = tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    _require_byte_level(json.loads(tokenizer_json))
    return cache_per_worker(spark, lambda: ByteBpe(tokenizer_json))


def find_word_boundaries(texts: Ragged) -> np.ndarray:
    """Return the offsets at which ``texts.values`` can be split and encoded independently.

    These are the text boundaries, offsets where ASCII whitespace follows a non-whitespace
    character, and offsets where sentence punctuation follows an ASCII letter or digit. The
    byte-level pre-tokenizer regex never matches or looks across such a boundary.
    """
    is_boundary = _find_word_starts(texts.values)
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


class ByteBpe:
    """A byte-level BPE encoder and decoder with a fixed-size cache of token ids per word."""

    def __init__(self, tokenizer_json: str, cache_slots: int = CACHE_SLOTS):
        self._vocabulary = BpeVocabulary(tokenizer_json)
        self._token_bytes = pa.array(
            [*self._vocabulary.token_bytes, b""], pa.large_binary()
        )
        self._token_sizes = Ragged.from_texts(self._token_bytes).sizes
        self._no_token = len(self._token_bytes) - 1
        self._cache = np.full(
            (cache_slots, CACHE_SLOT_TOKENS),
            self._no_token,
            np.min_scalar_type(self._no_token),
        )

    def encode(self, texts: Ragged) -> Ragged:
        """Return each text's token ids. Special tokens are recognised but never added."""
        boundaries = find_word_boundaries(texts)
        words = Ragged(texts.values, boundaries).to_binary().dictionary_encode()
        word_tokens = Ragged.from_lists(
            self._look_up(words.dictionary).take(words.indices)
        )
        return Ragged(
            word_tokens.values,
            word_tokens.offsets[np.searchsorted(boundaries, texts.offsets)],
        )

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row to text. Unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
        is_known = (ids.values >= 0) & (ids.values < self._no_token)
        texts = self._spell(
            Ragged(np.where(is_known, ids.values, self._no_token), ids.offsets)
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )

    def byte_bounds(self, ids: np.ndarray) -> np.ndarray:
        """Return each token's start offset in the decoded bytes, plus the final end offset."""
        return Ragged.from_sizes(ids, self._token_sizes[ids]).offsets

    def _spell(self, ids: Ragged) -> pa.Array:
        tokens = Ragged.from_texts(self._token_bytes.take(ids.values))
        return Ragged(tokens.values, tokens.offsets[ids.offsets]).to_binary()

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words. A cache hit must decode to exactly the same word."""
        word_bytes = Ragged.from_texts(words)
        slots = hash_spans(
            word_bytes, word_bytes.offsets[:-1], word_bytes.sizes, keep_case=True
        ) % len(self._cache)
        entries = self._cache.take(slots.view(np.int64), axis=0)
        is_token = entries != self._no_token
        cached_ids = Ragged.from_sizes(
            entries[is_token].astype(np.int32), is_token.sum(1)
        )

        misses = np.flatnonzero(pc.not_equal(self._spell(cached_ids), words))
        new_ids = self._merge(Ragged.from_texts(words.take(misses)))
        is_cacheable = new_ids.sizes <= CACHE_SLOT_TOKENS
        new_entries = np.full(
            (is_cacheable.sum(), CACHE_SLOT_TOKENS), self._no_token, self._cache.dtype
        )
        is_token = np.arange(CACHE_SLOT_TOKENS) < new_ids.sizes[is_cacheable, None]
        new_entries[is_token] = new_ids.values[np.repeat(is_cacheable, new_ids.sizes)]
        self._cache[slots[misses[is_cacheable]]] = new_entries

        source_indices = np.arange(len(words))
        source_indices[misses] = len(words) + np.arange(len(misses))
        return pa.concat_arrays([cached_ids.to_lists(), new_ids.to_lists()]).take(
            source_indices
        )

    def _merge(self, words: Ragged) -> Ragged:
        """Encode uncached words, concatenating them where that cannot change their token ids."""
        is_split = ~_find_word_starts(words.values)[words.offsets]
        is_split[::_WORDS_PER_CALL] = True
        segments = (
            Ragged(words.values, words.offsets[is_split])
            .to_binary()
            .cast(pa.string())
            .to_pylist()
        )
        ids = np.fromiter(
            chain.from_iterable(map(self._vocabulary.encode, segments)), np.int32
        )
        return Ragged(ids, np.searchsorted(self.byte_bounds(ids), words.offsets))


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    may_end, may_start = (
        np.frombuffer(data.tobytes().translate(flags), np.uint8)
        for flags in (_MAY_END_WORD, _MAY_START_WORD)
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = may_end[:-1] & may_start[1:]
    return is_start


def _is_one_word(text: str) -> bool:
    return (
        text.split() == [text]
        and not _find_word_starts(np.frombuffer(text.encode(), np.uint8)).any()
    )


def _require_byte_level(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    affixes = ("continuing_subword_prefix", "end_of_word_suffix")
    is_supported = (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config["normalizer"]
        and not any(model.get(option) for option in ("dropout", *affixes))
        and not any(
            token["lstrip"] or token["rstrip"] or not _is_one_word(token["content"])
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "the tokenizer must be plain byte-level BPE, which keeps every byte"
        )
