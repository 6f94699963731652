import hashlib
import json
import os
from collections import Counter
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from metricframes.llm import decode_documents, encode_documents, jobs
from metricframes.llm.bpe import ByteBpe
from metricframes.llm.chunk_reuse import split_into_chunks, reencode_chunk_boundaries
from metricframes.llm.ragged import Ragged
from tests.llm.corpora import (
    documents,
    reference_token_ids,
    library_tokenizer,
    edge_case_documents,
    edge_case_rows,
    generate_text,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　'sàé1.!日👩",
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=40).map(
    "".join
)


@cache
def codec() -> ByteBpe:
    return ByteBpe(library_tokenizer().to_str(), cache_slots=50)


@settings(deadline=None, max_examples=400)
@given(st.lists(TEXTS, max_size=4), st.integers(1, 9))
def test_reencoding_chunk_boundaries_matches_full_text_encoding(texts, chunk_size):
    chunk_texts = [
        text[i : i + chunk_size]
        for text in texts
        for i in range(0, len(text), chunk_size)
    ]
    full_texts, chunks = (
        Ragged.from_texts(pa.array(batch, pa.string()))
        for batch in (texts, chunk_texts)
    )
    ids = reencode_chunk_boundaries(
        codec(), full_texts, chunks.offsets, codec().encode(chunks).values
    )
    assert [row.tolist() for row in ids] == [
        reference_token_ids(text) for text in texts
    ]
    assert codec().decode(ids).to_pylist() == texts


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260)), max_size=3)
)
def test_decoding_arbitrary_ids_matches_reference(rows):
    decoded = codec().decode(Ragged.from_lists(pa.array(rows, pa.list_(pa.int32()))))
    assert decoded.to_pylist() == library_tokenizer().decode_batch(
        rows, skip_special_tokens=False
    )


def test_encoding_low_code_points_matches_reference():
    texts = [f"a{c}a {c}1{c}{c} {c}. {c} " for c in map(chr, range(0x600))]
    for text in texts:
        assert codec().encode(Ragged.from_texts(pa.array([text])))[
            0
        ].tolist() == reference_token_ids(text)


def test_supports_token_ids_not_in_merge_order():
    tokenizer_config = json.loads(library_tokenizer().to_str())
    vocab = tokenizer_config["model"]["vocab"]
    vocab |= {
        token: 50_255 - token_id
        for token, token_id in vocab.items()
        if token_id < 50_256
    }
    ids = ByteBpe(json.dumps(tokenizer_config), 50).encode(
        Ragged.from_texts(pa.array([generate_text(1, 300)]))
    )
    assert (50_255 - ids[0]).tolist() == reference_token_ids(generate_text(1, 300))


def test_chunk_boundaries_are_content_defined():
    passage = generate_text(1, 2_000, "cc")
    original_chunks, shifted_chunks = (
        {
            bytes(chunk)
            for chunk in split_into_chunks(Ragged.from_texts(pa.array([text])), 64)
        }
        for text in (passage, f"a new start {passage}")
    )
    assert len(original_chunks) > 50 and len(original_chunks - shifted_chunks) <= 2


def test_job_matches_reference_tokenizer(spark, small_dir):
    def hash_text(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc in jobs.read_corpus(spark, small_dir).collect():
        ids = reference_token_ids(doc.text)
        expected.append(
            (
                doc.doc_id,
                len(ids),
                hash_text(",".join(map(str, ids))),
                hash_text(doc.text),
            )
        )
    rows = jobs.bpe_round_trip(spark, small_dir).collect()
    assert sorted(row[:4] for row in rows) == sorted(expected)


def test_chunks_are_shared_across_partitions(spark):
    duplicate_text = generate_text(1, 500)
    passage = generate_text(2, 1_000)
    texts = [
        duplicate_text,
        f"{generate_text(3, 99)} {passage}",
        "all on its own",
        f"{passage} an end",
        duplicate_text,
    ]
    rows = (
        encode_documents(documents(spark, texts).repartition(5))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.ids for row in rows] == [reference_token_ids(text) for text in texts]
    assert [rows[n].n_shared_bytes for n in (0, 2, 4)] == [
        len(duplicate_text),
        0,
        len(duplicate_text),
    ]
    assert rows[1].n_shared_bytes > 0.7 * len(passage)


def test_edge_case_rows_round_trip(spark):
    rows = decode_documents(
        encode_documents(edge_case_documents(spark), chunk_bytes=16)
    ).collect()
    expected = [
        (doc_id, text or "", *reference_token_ids(text))
        for doc_id, text in edge_case_rows()
    ]
    assert Counter((row.doc_id, row.decoded, *row.ids) for row in rows) == Counter(
        expected
    )


def test_decode_skips_null_and_invalid_ids(spark):
    encoded_df = spark.createDataFrame(
        [(None,), ([64, None, -1, 65],)], "ids array<int>"
    )
    assert [row.decoded for row in decode_documents(encoded_df).collect()] == ["", "ab"]


def test_empty_input_returns_no_rows(spark):
    assert encode_documents(documents(spark, [])).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(
            documents(spark, []), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
        )
