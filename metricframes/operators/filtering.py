"""Filter the series to report. All rows of a series are kept or dropped together."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from metricframes.model import SERIES_KEYS
from metricframes.operators.skew import join_skewed

DENY = "deny"

_MATCHERS = {
    "prefix": F.startswith,
    "suffix": F.endswith,
    "contains": F.contains,
    "equals": lambda name, text: name == text,
}

# Up to this many rules are inlined as one expression evaluated in the scan; larger sets use a join.
MAX_INLINED_RULES = 200


def filter_metrics(
    observations: DataFrame, metric_filter: Column | DataFrame | None = None
) -> DataFrame:
    """Filter series by a predicate or a rules table. All series are kept by default."""
    if metric_filter is None:
        return observations
    if isinstance(metric_filter, DataFrame):
        return apply_rules(observations, metric_filter).drop("rule_id")
    return observations.where(metric_filter)


def apply_rules(
    observations: DataFrame, rules: DataFrame, max_inlined: int = MAX_INLINED_RULES
) -> DataFrame:
    """Drop the series denied by ``rules``, and add the matching ``rule_id`` to the remaining rows.

    A rule matches when its ``kind`` is null or equals the row's, and its literal ``match_text`` is
    a prefix, suffix, substring or exact match of the metric name, depending on ``match_on``. The
    matching rule with the lowest id takes precedence, and unmatched series are kept. Rows with a
    null kind or name belong to no series and are dropped.
    """
    with_rules = _match_rules(observations, rules, max_inlined)
    allowed = with_rules.where(f"rule.verdict is distinct from '{DENY}'")
    return allowed.select(*observations.columns, "rule.rule_id")


def rule_usage(observations: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each rule with the ``n_series`` and ``n_rows`` it matches first, or 0 if unused."""
    series = observations.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("n_rows"), F.min("seq").alias("seq")
    )
    usage = (
        _match_rules(series, rules, MAX_INLINED_RULES)
        .groupBy("rule.rule_id")
        .agg(F.count("*").alias("n_series"), F.sum("n_rows").alias("n_rows"))
    )
    return rules.join(usage, "rule_id", "left").fillna(0, ["n_series", "n_rows"])


def _match_rules(
    observations: DataFrame, rules: DataFrame, max_inlined: int
) -> DataFrame:
    """Drop rows with a null kind or name, and add ``rule``: the first match's id and verdict."""
    valid_df = observations.where("kind is not null and metric_name is not null")
    rules = rules.where(F.isnotnull("match_text") & F.col("match_on").isin(*_MATCHERS))
    collected_rules = rules.orderBy("rule_id").limit(max_inlined + 1).collect()
    if len(collected_rules) <= max_inlined:
        return valid_df.withColumn("rule", _first_matching_rule(collected_rules))
    return join_skewed(
        valid_df, _match_rules_by_join(valid_df, rules), ["kind", "metric_name"], "left"
    )


def _first_matching_rule(rules: list[Row]) -> Column:
    def compile_rule(rule: Row) -> Column:
        is_match = _MATCHERS[rule.match_on](
            F.col("metric_name"), F.lit(rule.match_text)
        )
        if rule.kind is not None:
            is_match = (F.col("kind") == rule.kind) & is_match
        rule_id = F.lit(rule.rule_id).cast("bigint")
        verdict = F.lit(rule.verdict)
        return F.when(
            is_match, F.struct(rule_id.alias("rule_id"), verdict.alias("verdict"))
        )

    no_match = F.lit(None).cast("struct<rule_id: bigint, verdict: string>")
    return F.coalesce(*map(compile_rule, rules), no_match)


def _match_rules_by_join(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each distinct metric name into candidate substrings and equi-join them to the rules."""
    substrings = F.expr("""case shape.match_on
             when 'prefix' then array(left(metric_name, shape.size))
             when 'suffix' then array(right(metric_name, shape.size))
             when 'equals' then array(metric_name)
             else array_distinct(transform(
               sequence(1, length(metric_name) - shape.size + 1),
               start -> substring(metric_name, start, shape.size)))
           end""")
    match_length = F.expr("if(match_on = 'equals', 0, length(match_text)) as size")
    match_specs = rules.agg(F.collect_set(F.struct("match_on", match_length))).scalar()
    first_rules = rules.groupBy(
        "match_on", "match_text", F.col("kind").alias("rule_kind")
    ).agg(F.min(F.struct("rule_id", "verdict")).alias("rule"))
    return (
        df.select("kind", "metric_name")
        .distinct()
        .withColumn("shapes", match_specs)
        .select("kind", "metric_name", F.explode("shapes").alias("shape"))
        .where("shape.size <= length(metric_name)")
        .select(
            "kind",
            "metric_name",
            "shape.match_on",
            F.explode(substrings).alias("match_text"),
        )
        .join(first_rules, ["match_on", "match_text"])
        .where("rule_kind is null or rule_kind = kind")
        .groupBy("kind", "metric_name")
        .agg(F.min("rule").alias("rule"))
    )
