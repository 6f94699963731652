"""Vectorised hashing of tokens and sliding byte windows."""

import string

import numpy as np
import xxhash

from metricframes.llm.ragged import Ragged

ROLLING_WINDOW = 8

# Lookup tables from byte to character class. A token is a maximal run of one non-zero class.
NON_WHITESPACE_CLASSES = bytes(
    chr(byte) not in string.whitespace for byte in range(256)
)
WORD_CLASSES = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
WORD_AND_PUNCTUATION_CLASSES = bytes(
    non_space + word for non_space, word in zip(NON_WHITESPACE_CLASSES, WORD_CLASSES)
)

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_MAX_VECTORISED_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_CODES = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
_ROLLING_BASE = 0x01000193


def rolling_hashes(data: np.ndarray) -> np.ndarray:
    """Return a 32-bit Rabin-Karp hash of the ``ROLLING_WINDOW`` bytes ending at each position.

    The window is built by repeated doubling instead of sliding, which gives the same polynomial.
    """
    hashes, width = _BYTE_CODES[data], 1
    while width < ROLLING_WINDOW:
        hashes[width:] += hashes[:-width] * np.uint32(
            pow(_ROLLING_BASE, width, 1 << 32)
        )
        width *= 2
    return hashes


def find_token_spans(texts: Ragged, class_table: bytes) -> tuple[Ragged, np.ndarray]:
    """Return the start offsets in ``texts.values`` and the byte lengths of each text's tokens."""
    byte_classes = np.frombuffer(
        texts.values.tobytes().translate(class_table), np.uint8
    )
    boundaries = Ragged(byte_classes, texts.offsets).run_bounds()
    token_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
    starts = boundaries[token_runs]
    return (
        Ragged(starts, np.searchsorted(starts, texts.offsets)),
        boundaries[token_runs + 1] - starts,
    )


def hash_spans(
    texts: Ragged, starts: np.ndarray, lengths: np.ndarray, keep_case: bool = False
) -> np.ndarray:
    """Return a 64-bit hash of each byte span, ignoring ASCII case unless ``keep_case`` is set."""
    data = texts.values.tobytes() + bytes(8)
    data = data if keep_case else data.lower()
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def update_hashes(
        hashes: np.ndarray, offsets: np.ndarray, remaining: np.ndarray
    ) -> np.ndarray:
        return mix64(
            hashes ^ (uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
        )

    hashes = update_hashes(lengths.astype(np.uint64) * GOLDEN_RATIO, starts, lengths)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_VECTORISED_BYTES, 8):
        hashes[pending] = update_hashes(
            hashes[pending], starts[pending] + offset, lengths[pending] - offset
        )
        pending = pending[lengths[pending] > offset + 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def hash_tokens(texts: Ragged, class_table: bytes) -> Ragged:
    """Return 64-bit hashes of each text's tokens in order, ignoring ASCII case."""
    starts, lengths = find_token_spans(texts, class_table)
    return Ragged(hash_spans(texts, starts.values, lengths), starts.offsets)
