"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical texts.
2. Prune texts that share too few shingles with the rest of the corpus to have a match.
3. Bucket the remaining texts by PartEnum signature, so that every similar pair shares a bucket.
4. In each bucket, compare a few leaders with the members of other clusters, merge linked clusters,
   and remove the leaders. Repeat with more leaders each pass until no bucket spans two clusters.

No step introduces false negatives, but pairs already in the same cluster are skipped, so a cluster
of near duplicates costs a few comparisons per member rather than one per pair. Texts just below the
threshold must still be compared with a cluster's members, but small sketches reject most of those
pairs. If link counts are requested, all pairs within each cluster are compared afterwards.
"""

from fractions import Fraction
from functools import reduce
from itertools import count
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricframes.llm.link_counting import count_near_copies
from metricframes.llm.partenum import build_candidate_buckets
from metricframes.llm.ragged import Ragged, map_texts, sanitise_text
from metricframes.llm.sharing import join_sparse, limit_arrow_batch_size
from metricframes.llm.shingles import (
    count_shared_shingles,
    shingle_count,
    build_shingle_sets,
)
from metricframes.operators.components import connected_components
from metricframes.operators.skew import join_skewed
from metricframes.sources.folders import ScratchTables, write_scratch_table

THRESHOLD = 0.75
SHINGLE_WORDS = 5

# Factor by which the number of leaders grows on each pass over the buckets.
LEADER_GROWTH = 32
# Target members per tile. Buckets are split into tiles for the leader join, one tile per task.
TILE_MEMBERS = 256
# Length of a set's parity sketch, in 64-bit words.
SKETCH_WORDS = 16


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    with_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for every row.

    Two documents are linked if the Jaccard similarity of their shingle sets (see
    ``build_shingle_sets``) is at least ``threshold``, compared using integer arithmetic. A cluster
    is a connected component of the link graph, identified by its smallest ``doc_id``.
    ``with_links`` adds ``n_links``, the number of other rows directly linked to each row.

    A document with null text or no words has no links, even to its duplicates. Repeated rows count
    as duplicates. ``component_id`` is null only if every id in the cluster is null. Other columns
    are ignored.
    """
    clusters = _cluster_texts(docs, threshold, shingle_words, with_links)
    doc_digests = docs.select("doc_id", _digest(sanitise_text()))
    return join_skewed(doc_digests, clusters, ["digest"], "left").selectExpr(
        "doc_id",
        "coalesce(size, 0) as n_shingles",
        "if(size is null, doc_id, component_id) as component_id",
        "coalesce(component_size, 1) as component_size",
        *(["coalesce(n_links, 0) as n_links"] if with_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep one row, with all its columns, per cluster of ``near_duplicate_classes``.

    The row with the smallest ``doc_id`` is kept. Ties are broken arbitrarily.
    """
    with limit_arrow_batch_size(docs.sparkSession):
        clusters = _cluster_texts(docs, threshold, shingle_words).where(
            "component_size > 1"
        )
    rows = docs.select(F.struct("*").alias("row"), _digest(sanitise_text()))
    joined = join_sparse(
        rows, clusters.select("digest", "label", "component_id"), "digest", "left"
    )
    canonical = joined.where("label is not null and row.doc_id <=> component_id")
    return (
        joined.where("label is null")
        .union(canonical.dropDuplicates(["label"]))
        .select("row.*")
    )


def similar_pairs(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return similar pairs as ``doc_id``, a larger ``other_id`` and ``jaccard``.

    These are the links that define ``near_duplicate_classes``. Identical texts are represented by
    their smallest id, and the other duplicates are paired only with that id. Every link between
    distinct texts is returned, so large clusters produce very many rows. Rows with a null id are
    excluded, and repeated rows add no pairs.
    """
    with ScratchTables(docs.sparkSession) as scratch:
        texts, links = _find_all_links(
            docs, _as_fraction(threshold), shingle_words, scratch
        )
        for side in "ab":
            ids = texts.selectExpr(f"text_id as {side}", f"first_id as id_{side}")
            links = join_skewed(links, ids, [side])

        dupes = texts.where("size > 0 and n_copies > 1").selectExpr(
            "digest", "first_id as id_a"
        )
        digests = docs.select(
            F.col("doc_id").alias("id_b"), _digest(sanitise_text())
        ).distinct()
        return write_scratch_table(
            join_skewed(digests, dupes, ["digest"])
            .selectExpr("id_a", "id_b", "1D as jaccard")
            .union(links.select("id_a", "id_b", "jaccard"))
            .where("id_a != id_b")
            .selectExpr(
                "least(id_a, id_b) doc_id", "greatest(id_a, id_b) other_id", "jaccard"
            )
        )


def link_counts(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_links``, the number of other rows directly linked to it.

    Exact duplicates are counted without generating pairs, but each link between distinct texts is
    verified. Repeated rows and rows with a null id are counted normally. A text that is null or
    has no words has no links. Other columns are ignored.
    """
    clusters = near_duplicate_classes(docs, threshold, shingle_words, with_links=True)
    return clusters.select("doc_id", "n_links")


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256)).alias("digest")


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10_000)


def _generate_candidates(
    docs: DataFrame, threshold: Fraction, n_words: int, scratch: ScratchTables
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the distinct texts, the candidates' shingle sets, and their bucket assignments."""
    texts = scratch.keep(
        docs.groupBy(sanitise_text().alias("text"))
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies"))
        .select("*", _digest(F.col("text")), shingle_count(n_words).alias("size"))
        .withColumn("text_id", F.monotonically_increasing_id())
    )
    sets = scratch.keep(_build_candidate_sets(texts, threshold, n_words, scratch))
    buckets = scratch.keep(build_candidate_buckets(sets, threshold))

    with_sizes = buckets.join(sets.select("text_id", "size", "max_partner"), "text_id")
    bucket_stats = with_sizes.groupBy("bucket").agg(
        F.min("size").alias("smallest"),
        F.max(F.struct("centrality", "text_id")).alias("centre"),
    )
    # A cluster of near duplicates shares hundreds of buckets. Merge buckets with the same central
    # member to avoid generating each pair hundreds of times.
    members = scratch.keep(
        join_skewed(with_sizes, bucket_stats, ["bucket"])
        .where("max_partner >= smallest")
        .selectExpr("centre.text_id as bucket", "text_id", "centre")
        .distinct()
    )
    return texts, sets, members


def _find_all_links(
    docs: DataFrame, threshold: Fraction, n_words: int, scratch: ScratchTables
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct texts and all links between them."""
    texts, sets, members = _generate_candidates(docs, threshold, n_words, scratch)
    bucket_sizes = members.groupBy("bucket").agg(F.count("*").alias("n_members"))
    all_leaders = join_skewed(members, bucket_sizes, ["bucket"]).selectExpr(
        "bucket", "text_id", "text_id as label", "true as leads", "n_members"
    )
    return texts, _verified(
        _generate_leader_pairs(all_leaders, sets, threshold), sets, threshold
    )


def _cluster_texts(
    docs: DataFrame, threshold: float, n_words: int, with_links: bool = False
) -> DataFrame:
    """Materialise the cluster assignment of each distinct text that contains words."""
    fraction = _as_fraction(threshold)
    with ScratchTables(docs.sparkSession) as scratch:
        texts, sets, members = _generate_candidates(docs, fraction, n_words, scratch)
        labels = _label_components(sets, members, fraction, scratch)
        labelled = _with_labels(texts.where("size > 0").drop("text"), labels)
        clusters = labelled.groupBy("label").agg(
            F.min("first_id").alias("component_id"),
            F.sum("n_copies").alias("component_size"),
        )
        assignments = labelled.select("label", "digest", "size")
        if with_links:
            linked = labels.join(texts.select("text_id", "n_copies"), "text_id")
            linked = linked.join(sets.select("text_id", "size", "shingles"), "text_id")
            with_counts = labelled.join(
                count_near_copies(linked, fraction), "text_id", "left"
            )
            assignments = with_counts.selectExpr(
                "label",
                "digest",
                "size",
                "n_copies - 1 + coalesce(n_near_copies, 0) as n_links",
            )
        return write_scratch_table(join_skewed(assignments, clusters, ["label"]))


def _build_candidate_sets(
    texts: DataFrame, threshold: Fraction, n_words: int, scratch: ScratchTables
) -> DataFrame:
    """Build shingle sets and sketches for the texts that could have a match.

    A text's shared shingle count bounds any intersection, and therefore the size of its matches.
    """

    def build_sets_and_sketches(texts: pa.Array) -> pa.Array:
        sets = build_shingle_sets(texts, n_words)
        sets = Ragged(sets.values.view(np.int64), sets.offsets)
        columns = [sets.to_lists(), _build_parity_sketches(sets).to_lists()]
        return pa.StructArray.from_arrays(columns, ["shingles", "sketch"])

    numer = threshold.numerator
    denom = threshold.denominator
    n_shingles = texts.agg(F.sum("size")).first()[0] or 0
    candidates = scratch.keep(
        count_shared_shingles(texts, n_words, n_shingles)
        .join(texts.select("text_id", "size"), "text_id")
        .withColumn(
            "max_partner", F.expr(f"n_shared * {numer + denom} div {numer} - size")
        )
        .where(f"max_partner * {denom} >= size * {numer}")
        .select("text_id", "max_partner")
    )
    sketched = map_texts(
        build_sets_and_sketches, "shingles array<long>, sketch array<long>", "text"
    )
    return (
        join_sparse(
            texts.select("text_id", "size", "text"), candidates, "text_id", "inner"
        )
        .withColumn("sketched", sketched)
        .select("text_id", "size", "max_partner", "sketched.*")
    )


def _build_parity_sketches(sets: Ragged) -> Ragged:
    """Build a parity sketch of each set by flipping one bit per element.

    The Hamming distance of two sketches is a lower bound on their sets' symmetric difference size.
    """
    words = np.zeros(len(sets) * SKETCH_WORDS, np.int64)
    word_idx = sets.row_numbers() * SKETCH_WORDS + (sets.values >> 46) % SKETCH_WORDS
    np.bitwise_xor.at(words, word_idx, 1 << (sets.values >> 40) % 64)
    return Ragged.from_sizes(words, np.full(len(sets), SKETCH_WORDS))


def _label_components(
    sets: DataFrame, members: DataFrame, threshold: Fraction, scratch: ScratchTables
) -> DataFrame:
    """Return the cluster ``label`` of each ``text_id`` that has a link."""
    # Comparing each text with the most central text in its buckets resolves most buckets.
    pairs = members.groupBy(F.col("text_id").alias("a")).agg(
        F.max("centre").text_id.alias("b")
    )
    labels = None
    for n_passes in count(1):
        links = _verified(pairs.where("a != b"), sets, threshold).drop("jaccard")
        components = connected_components(
            links if labels is None else links.union(labels)
        )
        labels = scratch.keep(components.toDF("text_id", "label"))
        labelled = _with_labels(members.select("bucket", "text_id"), labels)
        unresolved = scratch.keep(
            _select_bucket_leaders(labelled, LEADER_GROWTH**n_passes)
        )
        if unresolved.isEmpty():
            return labels
        pairs = _generate_leader_pairs(unresolved, sets, threshold)
        members = unresolved.where("not leads")


def _with_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    return df.join(labels, "text_id", "left").withColumn(
        "label", F.coalesce("label", "text_id")
    )


def _select_bucket_leaders(members: DataFrame, n_leaders: int) -> DataFrame:
    """Return the members of buckets that span multiple clusters, flagging leaders in ``leads``.

    About ``n_leaders`` leaders are sampled from outside the largest cluster. If there are more
    outside members than that, as many are also sampled from inside it. These cheaply merge in the
    outside members that have many links to the cluster.
    """
    unresolved = (
        members.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("n_members"),
            F.max(F.struct("count", "label")).alias("largest"),
        )
        .where("n_members > largest.count")
    )
    is_minority = "label != largest.label"
    n_minority = "n_members - largest.count"
    draw = f"pmod(xxhash64(text_id, {n_leaders}), if({is_minority}, {n_minority}, largest.count))"
    return join_skewed(members, unresolved, ["bucket"]).selectExpr(
        "bucket",
        "text_id",
        "label",
        f"{draw} < {n_leaders} and ({is_minority} or {n_minority} > {n_leaders}) as leads",
        "n_members",
    )


def _generate_leader_pairs(
    buckets: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair leaders with members of other clusters, pruning by set size and sketch distance."""
    n_tiles = F.ceil(F.col("n_members") / TILE_MEMBERS)
    members = buckets.join(sets.drop("shingles"), "text_id").withColumn(
        "n_tiles", n_tiles
    )
    leaders = members.where("leads").selectExpr(
        "*", "explode(sequence(0, n_tiles - 1)) as tile"
    )
    tiled_members = members.selectExpr("*", "pmod(xxhash64(text_id), n_tiles) as tile")

    numer = threshold.numerator
    denom = threshold.denominator
    distances = [
        F.expr(f"bit_count(x.sketch[{i}] ^ y.sketch[{i}])") for i in range(SKETCH_WORDS)
    ]
    max_distance = F.expr(f"(x.size + y.size) * {denom - numer} div {denom + numer}")
    return (
        leaders.alias("x")
        .join(tiled_members.alias("y"), ["bucket", "tile"])
        .where(
            "x.label != y.label and x.size <= y.max_partner and y.size <= x.max_partner"
        )
        .where(reduce(add, distances) <= max_distance)
        .selectExpr(
            "least(x.text_id, y.text_id) as a", "greatest(x.text_id, y.text_id) as b"
        )
        .distinct()
    )


def _verified(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    numer = threshold.numerator
    denom = threshold.denominator
    overlap = "bigint(size(array_intersect(x, y)))"
    size_sum = "(bigint(size(x)) + size(y))"
    with_left_set = join_skewed(
        pairs, sets.selectExpr("text_id as a", "shingles as x"), ["a"]
    )
    return (
        join_skewed(
            with_left_set, sets.selectExpr("text_id as b", "shingles as y"), ["b"]
        )
        .where(f"{overlap} * {numer + denom} >= {size_sum} * {numer}")
        .selectExpr("a", "b", f"{overlap} / ({size_sum} - {overlap}) as jaccard")
    )
