"""Text corpus preprocessing for language model training.

The operators take and return DataFrames. Documents have a ``doc_id`` and a ``text``, and are always
processed in full. Empty input produces empty output; each operator's docstring describes how it
handles nulls, duplicate rows and extra columns. Nothing else in the library depends on this package.
"""

from metricframes.llm.archive import restore_records, store_pages, store_records
from metricframes.llm.chunk_reuse import decode_documents, encode_documents
from metricframes.llm.fingerprints import compare_versions, fingerprint, likeness
from metricframes.llm.jaccard_join import (
    drop_near_duplicates,
    link_counts,
    near_duplicate_classes,
    similar_pairs,
)
from metricframes.llm.language_id import identify_languages, train_language_model
from metricframes.llm.line_dedup import drop_boilerplate_lines, host_of
from metricframes.llm.masked_lm import score_pseudo_likelihood, train_masked_model
from metricframes.llm.neighbours import nearest_neighbours
from metricframes.llm.quality import score_quality, train_quality_model
from metricframes.llm.warc import describe_pages, header_field, read_warc, write_warc

__all__ = [
    "compare_versions",
    "decode_documents",
    "describe_pages",
    "drop_boilerplate_lines",
    "drop_near_duplicates",
    "encode_documents",
    "fingerprint",
    "header_field",
    "host_of",
    "identify_languages",
    "likeness",
    "link_counts",
    "near_duplicate_classes",
    "nearest_neighbours",
    "read_warc",
    "restore_records",
    "score_pseudo_likelihood",
    "score_quality",
    "similar_pairs",
    "store_pages",
    "store_records",
    "train_language_model",
    "train_masked_model",
    "train_quality_model",
    "write_warc",
]
