"""Infer metric name templates by detecting which segments contain IDs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricframes.functions.names import segments
from metricframes.model import DEFAULT_TAG
from metricframes.operators.skew import join_skewed
from metricframes.sources.folders import write_scratch_table

WILDCARD = "*"

# Matches generated IDs: a UUID, a long hexadecimal number, or a sequence of digits.
_ID_PATTERN = r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}|(?=[a-f]*[0-9])[0-9a-f]{8,}|[0-9]+"


def compute_name_volumes(
    observations: DataFrame, points: DataFrame, tag: str = DEFAULT_TAG
) -> DataFrame:
    """Compute ``n_observations`` and ``n_points`` for each distinct ``metric_name``."""
    occurrences = observations.select(
        "metric_name", F.lit(False).alias("is_point")
    ).union(points.select(F.col("tags")[tag], F.lit(True)))
    return (
        occurrences.where("metric_name is not null")
        .groupBy("metric_name")
        .agg(
            F.expr("count_if(not is_point) as n_observations"),
            F.expr("count_if(is_point) as n_points"),
        )
    )


def assign_templates(
    names: DataFrame, min_ids: int = 3, min_words: int = 50
) -> DataFrame:
    """Add a ``template`` column: the metric name with each ID segment replaced by ``*``.

    A name's shape is the name with every ID pattern match normalised to ``0``. Two rules detect IDs:

    1. Pattern rule: a segment containing a match is an ID if at least ``min_ids`` distinct values
       of the same shape follow prefixes of the same shape. A leaf segment requires ``min_words``
       values, so that ``p50``, ``p95`` and ``p99`` are not merged.
    2. Cardinality rule: any other segment is an ID if at least ``min_words`` names differ only in
       that segment, ignoring their generated IDs.

    The pattern rule is then reapplied, because IDs masked by the cardinality rule previously gave
    the segments after them different prefixes.
    """
    pattern_rule = dict(
        context=F.expr(
            "struct(slice(looks, 1, position + 1), position = size(parts) - 1)"
        ),
        needed=F.expr(f"if(position = size(parts) - 1, {min_words}, {min_ids})"),
    )
    cardinality_rule = dict(
        context=F.expr(
            "struct(position, transform(looks, (p, i) -> if(i = position, '.', p)))"
        ),
        # If all other segments are IDs, keep the remaining one: it identifies the metric.
        needed=F.expr(
            f"if(size(array_remove(parts, '{WILDCARD}')) > 1, {min_words}, null)"
        ),
    )
    shape = F.regexp_replace("template", _ID_PATTERN, "0")
    masked = names.withColumn("template", F.col("metric_name"))
    for rule in (pattern_rule, cardinality_rule, pattern_rule):
        masked = _mask_varying_segments(
            write_scratch_table(masked.withColumn("shape", shape)), **rule
        )
    return masked.select(*names.columns, "template")


def summarise_templates(names: DataFrame) -> DataFrame:
    """Aggregate the output of ``assign_templates(compute_name_volumes(...))`` by template."""
    return (
        names.groupBy("template")
        .agg(
            F.count("*").alias("n_names"),
            F.sum("n_observations").alias("n_observations"),
            F.sum("n_points").alias("n_points"),
            F.min("metric_name").alias("example_name"),
        )
        .withColumn(
            "n_id_segments",
            F.size(F.filter(segments(F.col("template")), lambda p: p == WILDCARD)),
        )
    )


def detect_high_cardinality_templates(registrations: DataFrame) -> DataFrame:
    """Infer templates for registered names and report their series cardinality per process.

    Each process is expected to add one series per metric. A high ``most_in_one_registry`` means
    the template contains an ID and its cardinality grows as the process runs.
    """
    series = registrations.select("registry_id", "metric_name").dropna().distinct()
    return (
        assign_templates(series)
        .groupBy("template", "registry_id")
        .agg(F.count("*").alias("n_series"), F.min("metric_name").alias("example_name"))
        .groupBy("template")
        .agg(
            F.sum("n_series").alias("n_series"),
            F.count("*").alias("n_registries"),
            F.max("n_series").alias("most_in_one_registry"),
            F.expr(
                "min(struct(-n_series, registry_id)).registry_id as worst_registry_id"
            ),
            F.min("example_name").alias("example_name"),
        )
    )


def _mask_varying_segments(
    names: DataFrame, context: Column, needed: Column
) -> DataFrame:
    """Mask each ``template`` segment that has at least ``needed`` distinct values in its ``context``.

    Names with the same ``shape`` share their contexts, so ID positions are computed once per shape.
    Only segments that match the ID pattern, which the shape normalises, are read from the names.
    """

    def explode_segments(df: DataFrame, col_name: str) -> DataFrame:
        segmented = df.withColumns(
            {"parts": segments(df[col_name]), "looks": segments(df["shape"])}
        )
        return segmented.select(
            "*", F.posexplode("parts").alias("position", "part")
        ).select(
            "shape",
            "position",
            "part",
            F.expr("contains(looks[position], '0') as is_hidden"),
            F.xxhash64(context).alias("slot"),
            needed.alias("needed"),
        )

    shape_segments = explode_segments(names.select("shape").distinct(), "shape")
    id_contexts = write_scratch_table(
        explode_segments(names, "template")
        .where("is_hidden")
        .union(shape_segments.where("not is_hidden"))
        .groupBy("slot")
        .agg(F.expr("count(distinct part) >= max(needed) as varies"))
        .where("varies")
    )
    id_positions = write_scratch_table(
        join_skewed(shape_segments, id_contexts, ["slot"], "left_semi")
        .groupBy("shape")
        .agg(F.collect_list("position").alias("ids"))
    )
    masked_segments = F.transform(
        segments(F.col("template")),
        lambda part, position: F.when(
            F.array_contains("ids", position), WILDCARD
        ).otherwise(part),
    )
    with_id_positions = join_skewed(names, id_positions, ["shape"], "left")
    return with_id_positions.withColumn(
        "template", F.array_join(masked_segments, ".")
    ).drop("ids")
