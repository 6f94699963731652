"""The data model shared by all jobs: metric kinds, their fields and default names."""

GAUGE = "gauge"
COUNTER = "counter"
HISTOGRAM = "histogram"
METER = "meter"
TIMER = "timer"

# Metric kinds, in reporting order.
KINDS = (GAUGE, COUNTER, HISTOGRAM, METER, TIMER)
SAMPLED_KINDS = (HISTOGRAM, TIMER)
RATE_KINDS = (METER, TIMER)

# A registry is one process's set of metrics; a series is one metric in a registry.
SERIES_KEYS = ("registry_id", "kind", "metric_name")

# Point field types, in order of precedence, mapped to their Spark types.
FIELD_TYPES = {
    "long": "bigint",
    "double": "double",
    "string": "string",
    "bool": "boolean",
}
VALUE_COLUMNS = tuple(f"value_{field_type}" for field_type in FIELD_TYPES)
FIELD_MAPS = tuple(f"{field_type}_fields" for field_type in FIELD_TYPES)

# Reported quantiles, in thousandths so that ranks are computed with integer arithmetic.
QUANTILES = {"p50": 500, "p75": 750, "p95": 950, "p98": 980, "p99": 990, "p999": 999}
DISTRIBUTION_FIELDS = ("min", "max", "mean", "stddev", *QUANTILES)

# Moving-average rates and their time constants in seconds.
MOVING_RATES = {"m1_rate": 60, "m5_rate": 300, "m15_rate": 900}
RATE_FIELDS = ("mean_rate", *MOVING_RATES)

# The numerator of each kind's rate unit, as in "events/second" and "calls/second".
RATE_UNIT_LABELS = {METER: "events", TIMER: "calls"}

# The fixed fields of each kind, by type. A gauge has a single field of any type.
GAUGE_FIELD = "value"
FIELDS = {
    COUNTER: {"long": ("count",)},
    HISTOGRAM: {
        "long": ("count", "min", "max"),
        "double": ("mean", "stddev", *QUANTILES),
    },
    METER: {"long": ("count",), "double": RATE_FIELDS, "string": ("rate_unit",)},
    TIMER: {
        "long": ("count",),
        "double": (*DISTRIBUTION_FIELDS, *RATE_FIELDS),
        "string": ("rate_unit", "duration_unit"),
    },
}
FIELD_COUNTS = {GAUGE: 1} | {
    kind: sum(map(len, by_type.values())) for kind, by_type in FIELDS.items()
}

# The measurement prefix and the tag key that existing dashboards query.
DEFAULT_PREFIX = "SparkMetrics"
DEFAULT_TAG = "metricsTag"


def measurement_name(kind: str, prefix: str = DEFAULT_PREFIX) -> str:
    """Return the measurement name for a metric kind, such as ``SparkMetrics-Timer``."""
    return f"{prefix}-{kind.capitalize()}"


def validate_kinds(*kinds: str) -> None:
    """Raise ``ValueError`` if any argument is not a known metric kind."""
    for kind in kinds:
        if kind not in KINDS:
            raise ValueError(
                f"unknown metric kind {kind!r}; expected one of {', '.join(KINDS)}"
            )
