"""Ready-made jobs that apply each operator, with its default parameters, to a whole table.

Each job takes a Spark session and the directory containing ``<table>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricframes.llm.archive import restore_records, store_pages
from metricframes.llm.chunk_reuse import encode_documents
from metricframes.llm.jaccard_join import near_duplicate_classes
from metricframes.llm.language_id import identify_languages, train_language_model
from metricframes.llm.line_dedup import drop_boilerplate_lines
from metricframes.llm.masked_lm import score_pseudo_likelihood, train_masked_model
from metricframes.llm.neighbours import nearest_neighbours
from metricframes.llm.packing import pack_by_retrieval
from metricframes.llm.quality import score_quality, train_quality_model
from metricframes.llm.warc import describe_pages, read_warc, write_warc
from metricframes.plans.outputs import resolve_output_folder
from metricframes.sources.tables import ensure_parallelism


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return ensure_parallelism(spark.read.parquet(f"{data_dir}/{table}.parquet"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines from its documents."""
    return drop_boilerplate_lines(
        read_corpus(spark, data_dir).select("doc_id", "source", "text")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` fold (1 of 5) from training."""
    docs = read_corpus(spark, data_dir).withColumn("held_out", _assign_fold(5) == 0)
    model = train_language_model(docs.where("not held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood with a masked model trained on the same corpus."""
    docs = read_corpus(spark, data_dir)
    return score_pseudo_likelihood(docs, train_masked_model(docs))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count (5-word shingles, Jaccard threshold 0.75)."""
    return near_duplicate_classes(read_corpus(spark, data_dir), with_links=True)


def retrieval_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and checksum."""
    return pack_by_retrieval(read_corpus(spark, data_dir)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "relevance",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return encode_documents(read_corpus(spark, data_dir), with_decoded=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) as n_tokens",
        "sha2(array_join(cast(ids as array<string>), ','), 256) as ids_sha256",
        "sha2(decoded, 256) as decoded_sha256",
        "n_shared_bytes",
    )


def neighbour_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each with an id divisible by 20."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def warc_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store pages in a content-addressed archive, export it to WARC and list the exported pages."""
    folder = resolve_output_folder(spark, output_dir, "warc_archive")
    store_pages(read_corpus(spark, data_dir, "pages"), f"{folder}/archive")
    write_warc(restore_records(spark, f"{folder}/archive"), f"{folder}/warc")
    return describe_pages(read_warc(spark, f"{folder}/warc"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality, training without the labels of the ``held_out`` fold (1 of 3)."""
    held_out = _assign_fold(3) == 1
    docs = read_corpus(spark, data_dir).withColumn("held_out", held_out)
    positives = read_corpus(spark, data_dir, "labels").where(
        ~held_out & (F.col("quality") == 1)
    )
    model = train_quality_model(docs, positives)
    return score_quality(docs, model).select("doc_id", "held_out", "score", "predicted")


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
