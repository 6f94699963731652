"""Small synthetic corpora for tests."""

import os
import random
from functools import cache

from tokenizers import Tokenizer

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ta", "ki", "mo", "la", "po", "ni"],
    "bb": ["sch", "ung", "ein", "ver", "keit", "ü", "berg", "ich", "tz", "ach"],
    "cc": ["да", "ро", "ни", "ско", "ль", "ва", "же", "пу", "ты", "го"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "a",
    "12 34 !?",
    "two words",
    "Two\tWORDS\n",
    "日本語には空白がない。" * 40,
    "emoji 👩‍👩‍👧 é     \u0085 x \x00 \x1c y　 z",
    "it's  they're   'll \n\n  <|endoftext|> a  <|endoftext|>b  ",
    "x" * 5_000,
    "again " * 3_000,
]

# Names that collide with the operators' intermediate and output columns.
CLASHING_NAMES = [
    *"row page site lines line dropped key digest size label text_id shard topic route".split(),
    *"score predicted lang_pred features trusted draw ids start length rank count".split(),
    *"fingerprint payload original filter_word filter_bits n_lines_dropped".split(),
    "with space.and dot",
]


def generate_text(seed: int, n_words: int, language: str = "aa") -> str:
    """Generate multiline text in a synthetic language, favouring short words over long ones."""
    rng = random.Random(seed)
    words = []
    for _ in range(n_words):
        word = "".join(
            rng.choices(SYLLABLES[language], k=rng.choice([1, 1, 2, 3, 3, 4]))
        )
        words.append(word + rng.choice([" "] * 20 + [", ", ". ", ".\n"]))
    return "".join(words).strip()


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    """Randomly replace, delete or insert words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"new{rng.randrange(50)}"
        ] * rng.choice([0, 1, 1])
    return " ".join(words)


def documents(spark, texts, langs=None, sources=None, ids=None):
    """Build a documents DataFrame, with sequential IDs from 0 unless ``ids`` is given."""
    columns = (
        ids or range(len(texts)),
        texts,
        langs or [None] * len(texts),
        sources or ["site"] * len(texts),
        [None if text is None else len(text) for text in texts],
    )
    return spark.createDataFrame(list(zip(*columns)), DOCUMENT_SCHEMA)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return ``(doc_id, text)`` rows with nulls, extreme IDs, a very long text and a duplicate."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (-(1 << 63), generate_text(1, 200_000)),
        ((1 << 63) - 1, generate_text(2, 80)),
        (None, generate_text(3, 80)),
        *[(77, generate_text(4, 80))] * 2,
    ]


def edge_case_documents(spark):
    """Build a documents DataFrame from the edge-case rows, plus columns with clashing names."""
    ids, texts = zip(*edge_case_rows())
    return with_clashing_columns(documents(spark, texts, ids=ids))


def with_clashing_columns(df):
    """Add a column holding the string literal ``extra`` for each name in ``CLASHING_NAMES``."""
    return df.selectExpr("*", *(f"'extra' as `{name}`" for name in CLASHING_NAMES))


@cache
def library_tokenizer() -> Tokenizer:
    """Load the reference tokenizer whose output the encoder must match."""
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


def reference_token_ids(text: str | None) -> list[int]:
    """Return the reference token IDs for the full text, encoded in a single call."""
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids
