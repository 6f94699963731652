"""Language-agnostic document features that distinguish prose from spam, menus and markup."""

import string

import numpy as np
import pyarrow as pa

from metricframes.llm.hashing import (
    NON_WHITESPACE_CLASSES,
    hash_spans,
    mix64,
    find_token_spans,
)
from metricframes.llm.ragged import Ragged

# ASCII character classes. The fraction of a text's bytes in each class is a feature.
_SENTENCE_MARKS, _EMPHASIS = ".,;:", "!?"
CHARACTER_KINDS = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_breaks": "\n",
    "sentence_marks": _SENTENCE_MARKS,
    "emphasis": _EMPHASIS,
    "symbols": "".join(
        sorted(set(string.punctuation) - set(_SENTENCE_MARKS + _EMPHASIS))
    ),
}
WORD_KINDS = ("short_words", "long_words", "echoed_words", "repeated_word_pairs")
FEATURES = (*CHARACTER_KINDS, *WORD_KINDS, "byte_entropy", "brevity")

SHORT_WORD_BYTES, LONG_WORD_BYTES = 3, 20

_CHARACTER_KIND_MASK = np.array(
    [[chr(byte) in chars for chars in CHARACTER_KINDS.values()] for byte in range(256)],
    np.float64,
)


def compute_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Fractions are square-root transformed."""
    text_bytes = Ragged.from_texts(texts)
    byte_freqs = np.stack([np.bincount(text, minlength=256) for text in text_bytes])
    byte_freqs = byte_freqs / np.maximum(text_bytes.sizes, 1)[:, None]
    entropy = -(byte_freqs * np.log2(np.maximum(byte_freqs, 1e-12))).sum(1)

    starts, lengths = find_token_spans(text_bytes, NON_WHITESPACE_CLASSES)
    words = Ragged(hash_spans(text_bytes, starts.values, lengths), starts.offsets)
    previous_words = np.roll(words.values, 1)
    previous_words[words.offsets[:-1][words.sizes > 0]] = 0
    distinct_bigrams, _ = Ragged(
        mix64(previous_words) ^ words.values, words.offsets
    ).distinct()
    word_counts = [
        words.sums(lengths <= SHORT_WORD_BYTES),
        words.sums(lengths >= LONG_WORD_BYTES),
        words.sums(words.values == previous_words),
        words.sizes - distinct_bigrams.sizes,
    ]
    word_fractions = np.stack(word_counts, axis=1) / np.maximum(words.sizes, 1)[:, None]
    fractions = np.hstack([byte_freqs @ _CHARACTER_KIND_MASK, word_fractions])
    return np.column_stack([np.sqrt(fractions), entropy / 8, (1 + words.sizes) ** -0.5])
