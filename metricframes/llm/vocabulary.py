"""A byte-level BPE vocabulary loaded from a ``tokenizers`` JSON definition."""

import json
import re

import tiktoken
from tokenizers import Tokenizer

# The pattern byte-level tokenizers use to split text before applying BPE merges.
PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Short Latin, Greek or Cyrillic text, which splits identically in all current Unicode versions.
_PLAIN_TEXT_PATTERN = re.compile(r"[\x00-ԯ]{0,4096}")


class BpeVocabulary:
    """Encodes text as token ids and exposes each id's bytes in ``token_bytes``."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self._added = [token.content for token in added_tokens.values()]

        model = json.loads(tokenizer_json)["model"]
        base_vocab = {
            token: token_id
            for token, token_id in model["vocab"].items()
            if token_id not in added_tokens
        }
        ranks = dict(zip(_as_bytes(base_vocab), base_vocab.values()))
        id_to_bytes = {token_id: token for token, token_id in ranks.items()}
        id_to_bytes |= {
            token_id: token.content.encode() for token_id, token in added_tokens.items()
        }
        self.token_bytes = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]

        self._by_rank = None
        if self._ids_are_ranks(base_vocab, model["merges"]):
            self._by_rank = tiktoken.Encoding(
                "ranks",
                pat_str=PRETOKENIZE_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )

    def encode(self, text: str) -> list[int]:
        """Return the same ids as ``tokenizers``, using ``tiktoken`` (4x as fast) if equivalent."""
        is_plain = _PLAIN_TEXT_PATTERN.fullmatch(text) and not any(
            token in text for token in self._added
        )
        if is_plain and self._by_rank is not None:
            return self._by_rank.encode_ordinary(text)
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_are_ranks(self, base_vocab: dict[str, int], merges: list) -> bool:
        """Check whether merging adjacent tokens by lowest resulting id matches the merge rules.

        This holds if ids follow the merge order and each token's text encodes to that single token.
        """
        merged_ids = [base_vocab["".join(merge).replace(" ", "")] for merge in merges]
        model = self._tokenizer.model
        return merged_ids == sorted(set(merged_ids)) and all(
            len(model.tokenize(token)) == 1 for token in base_vocab
        )


def _as_bytes(tokens: dict[str, int]) -> list[bytes]:
    """Decode tokens to bytes. Vocabularies store unprintable bytes as characters from U+0100 up."""
    escaped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(escaped_bytes, start=256))
    return [token.translate(byte_decoder).encode("latin-1") for token in tokens]
