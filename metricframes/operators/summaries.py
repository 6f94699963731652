"""Compute the report fields of every series at each scheduled report time.

All five metric kinds share one pipeline. Observations are pre-aggregated into *cells*, at most one
per series, step and rate slot. A window over each series' cells computes its *state* after every
step with new data, and each state is forward-filled until the next one. The window size is bounded
by the series' number of reports and slots, regardless of how many updates it had.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricframes.functions.times import MILLISECOND, SECOND, floor_div
from metricframes.functions.units import (
    NANOS_PER_SECOND,
    look_up,
    rate_label,
    time_unit,
    unit_nanos,
)
from metricframes.functions.values import finite
from metricframes.model import (
    COUNTER,
    DISTRIBUTION_FIELDS,
    GAUGE,
    HISTOGRAM,
    KINDS,
    METER,
    MOVING_RATES,
    RATE_FIELDS,
    RATE_UNIT_LABELS,
    RATE_KINDS,
    SAMPLED_KINDS,
    SERIES_KEYS,
    TIMER,
    VALUE_COLUMNS,
    validate_kinds,
)
from metricframes.operators import distributions, rates
from metricframes.operators.observations import filter_valid
from metricframes.operators.schedules import Schedule
from metricframes.operators.sequences import explode_range, repartition_for_compute
from metricframes.operators.skew import Groups

DECAYED = "decayed"
WINDOW = "window"
LIFETIME = "lifetime"

# With ``whole_reports``, a registry's consecutive reports are partitioned in batches of this size.
REPORTS_PER_RUN = 32


@dataclass(frozen=True)
class ReportOptions:
    """Options that control report contents, validated before any data is read.

    ``scope`` selects the samples used for distributions: ``decayed`` weights the last 15 minutes
    of samples by recency, ``window`` uses the ``span_seconds`` before the report, ``lifetime``
    uses all samples and None omits distributions. ``count`` always covers the series' whole
    lifetime.
    """

    kinds: Sequence[str] = KINDS
    scope: str | None = DECAYED
    span_seconds: float | None = None
    rate_unit: str = "seconds"
    duration_unit: str = "milliseconds"

    def __post_init__(self) -> None:
        validate_kinds(*self.kinds)
        time_unit(self.rate_unit)
        time_unit(self.duration_unit)
        if not self.kinds:
            raise ValueError("a report needs at least one kind")
        if self.scope not in (DECAYED, WINDOW, LIFETIME, None):
            raise ValueError(f"unknown scope {self.scope!r}")
        if self.scope == WINDOW and not (self.span_seconds and self.span_seconds > 0):
            raise ValueError("a window scope needs a positive span_seconds")

    def covers(self, *kinds: str) -> bool:
        """Return whether any of ``kinds`` is reported."""
        return any(kind in self.kinds for kind in kinds)

    @property
    def has_distributions(self) -> bool:
        """Whether the ten distribution fields are reported."""
        return self.scope is not None and self.covers(*SAMPLED_KINDS)


def report(
    observations_df: DataFrame,
    schedule: Schedule,
    options: ReportOptions = ReportOptions(),
) -> DataFrame:
    """Return one row per series and report, starting at the first report that includes the series.

    The columns are ``registry_id``, ``kind``, ``metric_name``, ``report_time``, the schedule's
    labels and the fields of the reported kinds, null where they don't apply. A gauge's reading is
    in the four value columns. A histogram's exact minimum and maximum are also returned, as
    ``min_long`` and ``max_long``. Rows delivered more than once are deduplicated.
    """
    value_cols = VALUE_COLUMNS if options.covers(GAUGE) else ["value_long"]
    groups = schedule.split(
        filter_valid(observations_df, *options.kinds).selectExpr(
            *SERIES_KEYS, "seq", "unix_micros(ts) as micros", *value_cols
        )
    )
    # Process sampled kinds in a separate branch, where counts and distributions share one shuffle.
    sampled_kinds = [
        kind for kind in options.kinds if options.scope and kind in SAMPLED_KINDS
    ]
    other_kinds = [kind for kind in options.kinds if kind not in sampled_kinds]
    branches = [
        replace(options, kinds=kinds) for kinds in (sampled_kinds, other_kinds) if kinds
    ]
    series = [_assign_steps(groups, schedule, branch) for branch in branches]
    states_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (
            compute_series_states(*pair, schedule.single_report)
            for pair in zip(series, branches)
        ),
    )
    reports_df = schedule.bound(states_df)
    if not schedule.single_report:
        reports_df = forward_fill_states(
            reports_df, F.col("step"), groups.estimated_rows, schedule.whole_reports
        )
    if options.scope == WINDOW and sampled_kinds:
        reports_df = _with_window_distributions(
            reports_df, series[0], schedule, options
        )
    return report_fields(schedule.stamp(reports_df), options, schedule.labels)


def compute_series_states(
    series: Groups,
    options: ReportOptions,
    single_step: bool = False,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute each series' state after every step with new data, valid until ``next_step``.

    The input may include pre-aggregated rows. In that case all rows have ``increment`` and
    ``folded_marks`` columns, and rows for expired samples have a null value. ``extra_aggs`` are
    additional aggregates, computed over the rows of each state's last cell.
    """
    states = series.transform(
        lambda df: _accumulate_states(
            _aggregate_cells(df, options, extra_aggs), options
        )
    )
    if options.scope == WINDOW or not options.has_distributions:
        return states.rows()
    stats_df, join_keys = _compute_distributions(series, options, single_step)
    distributions_df = stats_df.select(
        *join_keys, F.struct(*DISTRIBUTION_FIELDS).alias("distribution")
    )
    return states.rows().join(distributions_df.hint("merge"), join_keys, "left")


def forward_fill_states(
    states_df: DataFrame,
    first_step: Column,
    n_rows: float = 0,
    whole_reports: bool = False,
) -> DataFrame:
    """Repeat each state for every report from ``first_step`` until the next state or the end.

    States are repartitioned in chunks before being exploded, so long gaps are spread across tasks.
    The partition count scales with ``n_rows``, the number of underlying observations. With
    ``whole_reports``, all series of a registry are chunked at the same steps and co-located.
    """
    last_step = F.expr("least(next_step - 1, last_step)")
    if not whole_reports:
        partition_keys = ["registry_id", "metric_name"]
        return explode_range(
            states_df, "step", first_step, last_step, partition_keys, n_rows
        )
    run_bounds = (floor_div(step, REPORTS_PER_RUN) for step in (first_step, last_step))
    runs_df = explode_range(states_df, "report_run", *run_bounds)
    runs_df = repartition_for_compute(
        runs_df, "registry_id", "report_run", n_rows=n_rows
    )
    run_start = F.col("report_run") * REPORTS_PER_RUN
    step_bounds = F.greatest(first_step, run_start), F.least(
        last_step, run_start + REPORTS_PER_RUN - 1
    )
    return explode_range(runs_df, "step", *step_bounds).drop("report_run")


def report_fields(
    reports_df: DataFrame, options: ReportOptions, labels: Sequence[str] = ()
) -> DataFrame:
    """Convert states with a report time column ``at`` into report fields in the requested units."""
    report_time = F.timestamp_millis(floor_div(F.col("at"), MILLISECOND))
    columns = [*SERIES_KEYS, report_time.alias("report_time"), *labels]
    if options.covers(GAUGE):
        columns += gauge_values("reading")
    if options.covers(COUNTER, HISTOGRAM, METER, TIMER):
        columns.append("count")
    if options.has_distributions:
        columns += _distribution_fields(options)
    if options.covers(*RATE_KINDS):
        reports_df = rates.rates_at_report(reports_df)
        columns += _rate_fields(options)
    if options.covers(TIMER):
        label = time_unit(options.duration_unit)
        columns.append(
            F.expr(f"if(kind = '{TIMER}', '{label}', null) as duration_unit")
        )
    return reports_df.select(*columns)


def gauge_values(struct_col: str) -> list[Column]:
    """Extract the value columns from a gauge reading struct, nulling non-finite doubles.

    Values are cleaned only after the reading is selected, so a NaN never exposes an older value.
    """
    values = {name: F.col(f"{struct_col}.{name}") for name in VALUE_COLUMNS}
    values["value_double"] = finite(values["value_double"])
    return [value.alias(name) for name, value in values.items()]


def count_increment() -> Column:
    """Return a row's count increment: 1 for a sample, null for a gauge, otherwise its value."""
    return F.expr(
        f"case when kind in {SAMPLED_KINDS} then 1L when kind != '{GAUGE}' then value_long end"
    )


def _assign_steps(groups: Groups, schedule: Schedule, options: ReportOptions) -> Groups:
    """Filter to the requested kinds, deduplicate and assign each row its first report step."""
    unused_cols = (
        [] if options.covers(GAUGE) else [c for c in VALUE_COLUMNS if c != "value_long"]
    )
    series = schedule.gather(
        groups.transform(
            lambda df: df.where(F.col("kind").isin(*options.kinds)).drop(*unused_cols)
        )
    )
    return series.settled() if options.has_distributions else series


def _aggregate_cells(
    df: DataFrame, options: ReportOptions, extra_aggs: Sequence[Column]
) -> DataFrame:
    is_rate_kind = F.expr(f"kind in {RATE_KINDS}")
    is_preaggregated = "increment" in df.columns
    slot = F.when(is_rate_kind, floor_div(F.col("micros"), rates.SLOT)).otherwise(0)
    aggregates = [
        floor_div(F.max("micros"), SECOND).alias("newest"),
        F.try_sum("increment" if is_preaggregated else count_increment()).alias(
            "increment"
        ),
        *extra_aggs,
    ]
    if is_preaggregated:
        aggregates += [
            F.sum(F.when(is_rate_kind, F.coalesce(marks_col, "increment"))).alias(
                marks_col
            )
            for marks_col in map(rates.folded_marks, MOVING_RATES)
        ]
    if options.covers(GAUGE):
        sort_key = F.expr(f"if(kind = '{GAUGE}', struct(micros, seq), null)")
        aggregates.append(F.max_by(F.struct(*VALUE_COLUMNS), sort_key).alias("reading"))
    cells_df = df.groupBy(*SERIES_KEYS, "step", slot.alias("slot")).agg(*aggregates)
    return cells_df.withColumn(
        "marks", F.when(is_rate_kind, F.expr("double(increment)"))
    )


def _accumulate_states(cells_df: DataFrame, options: ReportOptions) -> DataFrame:
    """Compute the running state over each series' cells and keep the last state of each step."""
    window = Window.partitionBy(*SERIES_KEYS).orderBy("block", "slot", "step")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states_df = cells_df.withColumn(
        "block", floor_div(F.col("slot"), rates.BLOCK_SLOTS)
    ).withColumns(
        {
            "count": F.try_sum("increment").over(cumulative_window),
            "first_slot": F.first("slot").over(cumulative_window),
            "next_step": F.lead("step").over(window),
        }
    )
    if options.covers(*RATE_KINDS):
        states_df = rates.with_rate_history(states_df, SERIES_KEYS)
    return states_df.where("next_step is null or next_step > step").drop(
        "block", "increment", "marks"
    )


def _select_samples(series: Groups, *columns: Column | str) -> Groups:
    # Filter only when necessary, so the samples can reuse the cell aggregation's shuffle.
    if "increment" in series.ordinary.columns:
        is_sample = f"kind in {SAMPLED_KINDS} and value_long is not null"
        series = series.transform(lambda df: df.where(is_sample))
    value = F.col("value_long").alias("value")
    return series.transform(lambda df: df.select(*SERIES_KEYS, "step", value, *columns))


def _compute_distributions(
    series: Groups, options: ReportOptions, single_step: bool
) -> tuple[DataFrame, list[str]]:
    """Return the distribution after each step with samples, and the keys to join it to states."""
    join_keys = [*SERIES_KEYS, "step"]
    is_due = F.expr("true as due")
    if options.scope == DECAYED:
        samples = _select_samples(
            series, floor_div(F.col("micros"), SECOND).alias("second"), is_due
        )
        return distributions.describe_steps(samples, distributions.EXPONENTIAL_DECAY), [
            *join_keys,
            "newest",
        ]
    if single_step:
        return distributions.describe_groups(
            _select_samples(series), SERIES_KEYS
        ), list(SERIES_KEYS)
    samples = _select_samples(series, F.expr("0L as second"), is_due)
    return distributions.describe_steps(samples, distributions.NO_DECAY), join_keys


def _with_window_distributions(
    reports_df: DataFrame, series: Groups, schedule: Schedule, options: ReportOptions
) -> DataFrame:
    """Add distribution statistics over each report's lookback window, all 0 if it has no samples."""
    join_keys = [*SERIES_KEYS, "step"]
    expiry_step = schedule.step_after(
        F.col("micros") + round(options.span_seconds * SECOND)
    )
    window_samples = _select_samples(series, "micros").transform(
        lambda df: explode_range(df, "step", F.col("step"), expiry_step - 1)
    )
    stats_df = distributions.describe_groups(window_samples, join_keys)
    fields = ", ".join(f"zeroifnull({name}) as {name}" for name in DISTRIBUTION_FIELDS)
    return reports_df.join(stats_df.hint("merge"), join_keys, "left").selectExpr(
        *reports_df.columns,
        f"if(kind in {SAMPLED_KINDS}, zeroifnull(n_samples), null) as n_recent",
        f"if(kind in {SAMPLED_KINDS}, struct({fields}), null) as distribution",
    )


def _distribution_fields(options: ReportOptions) -> list[Column]:
    divisor = f"if(kind = '{TIMER}', {unit_nanos(options.duration_unit)}, 1)"
    fields = [
        f"distribution.{name} / {divisor} as {name}" for name in DISTRIBUTION_FIELDS
    ]
    if options.scope == WINDOW:
        fields.insert(0, "n_recent")
    if options.covers(HISTOGRAM):
        fields += [
            f"if(kind = '{HISTOGRAM}', distribution.{name}, null) as {name}_long"
            for name in ("min", "max")
        ]
    return [F.expr(field) for field in fields]


def _rate_fields(options: ReportOptions) -> list[Column]:
    seconds_per_unit = unit_nanos(options.rate_unit) / NANOS_PER_SECOND
    labels = {
        kind: rate_label(label, options.rate_unit)
        for kind, label in RATE_UNIT_LABELS.items()
    }
    return [
        *(F.expr(f"{name} * {seconds_per_unit!r}D as {name}") for name in RATE_FIELDS),
        look_up(F.col("kind"), labels).alias("rate_unit"),
    ]
