"""Window functions over ordered groups of any size.

A Spark window sorts each group in one task. Here a skewed group is first range-partitioned into
consecutive slices. The window runs within each slice, then again over one summary row per slice,
and the two results are combined.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from metricframes.operators.skew import (
    Groups,
    Transform,
    limit_task_size,
    max_group_rows,
    required_task_count,
)
from metricframes.session import shuffle_partitions
from metricframes.sources.folders import checkpoint

# Use several slices per task so that hash partitioning balances them across tasks.
SLICES_PER_TASK = 4

# Maximum number of values in each chunk that ``explode_range`` generates.
RANGE_CHUNK = 4_096


@dataclass(frozen=True)
class WindowFunction:
    """A window function that can be evaluated per slice and combined across slices."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def previous_value(value: Column) -> WindowFunction:
    """Return the last non-null ``value`` among the preceding rows."""
    return WindowFunction(
        value,
        over=lambda v, window: F.last(v, ignorenulls=True).over(
            _preceding_rows_frame(window)
        ),
        summarise=lambda v, order: F.max_by(v, F.when(v.isNotNull(), order)),
        combine=F.coalesce,
    )


def next_value(value: Column) -> WindowFunction:
    """Return the next row's ``value``. The input column must not contain nulls."""
    return WindowFunction(
        value,
        over=lambda v, window: F.lead(v).over(window),
        summarise=F.min_by,
        combine=F.coalesce,
    )


def sum_before(value: Column) -> WindowFunction:
    """Sum ``value`` over the preceding rows, returning 0 for the first row."""
    return WindowFunction(
        value,
        over=lambda v, window: F.coalesce(
            F.sum(v).over(_preceding_rows_frame(window)), F.lit(0)
        ),
        summarise=lambda v, order: F.sum(v),
        combine=lambda within_slice, across_slices: within_slice + across_slices,
    )


def group_total(value: Column) -> WindowFunction:
    """Sum ``value`` over the whole group."""
    return WindowFunction(
        value,
        over=lambda v, window: F.sum(v).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        summarise=lambda v, order: F.sum(v),
        combine=lambda within_slice, across_slices: across_slices,
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class Sequences:
    """Groups with a defined row order. Build them with ``order_groups``."""

    groups: Groups
    order: tuple[str, ...]

    def scan(self, **window_funcs: WindowFunction) -> "Sequences":
        """Add one column per window function, named after its keyword."""
        groups = self.groups.transform(
            lambda df: self._scan_within(df, self.groups.keys, window_funcs),
            lambda df: self._scan_slices(df, window_funcs),
        )
        return Sequences(groups, self.order)

    def transform(self, func: Transform) -> "Sequences":
        """Apply ``func`` to filter rows or add columns between calls to ``scan``."""
        return Sequences(self.groups.transform(func), self.order)

    def rows(self) -> DataFrame:
        """Return all rows with the columns added so far."""
        return self.groups.transform(lambda df: df.drop("slice")).rows()

    def _scan_within(
        self,
        df: DataFrame,
        keys: Sequence[str],
        window_funcs: dict[str, WindowFunction],
    ):
        window = Window.partitionBy(*keys).orderBy(*self.order)
        return df.withColumns(
            {name: fn.over(fn.value, window) for name, fn in window_funcs.items()}
        )

    def _scan_slices(
        self, df: DataFrame, window_funcs: dict[str, WindowFunction]
    ) -> DataFrame:
        slice_keys = [*self.groups.keys, "slice"]
        sort_key = F.struct(*self.order)
        window = Window.partitionBy(*self.groups.keys).orderBy("slice")
        summary_df = df.groupBy(*slice_keys).agg(
            *(
                fn.summarise(fn.value, sort_key).alias(name)
                for name, fn in window_funcs.items()
            )
        )
        across_slices = F.struct(
            *(
                fn.over(F.col(name), window).alias(name)
                for name, fn in window_funcs.items()
            )
        )
        return (
            self._scan_within(df, slice_keys, window_funcs)
            .join(
                summary_df.select(*slice_keys, across_slices.alias("across")),
                slice_keys,
            )
            .withColumns(
                {
                    name: fn.combine(F.col(name), F.col("across")[name])
                    for name, fn in window_funcs.items()
                }
            )
            .drop("across")
        )


def order_groups(groups: Groups, *order_by: str) -> Sequences:
    """Order each group by the named columns, ascending."""

    def assign_slices(df: DataFrame) -> DataFrame:
        n_tasks = math.ceil(
            groups.estimated_crowded_rows / max_group_rows(df.sparkSession)
        )
        n_slices = min(n_tasks, shuffle_partitions(df.sparkSession)) * SLICES_PER_TASK
        partitioned_df = df.repartitionByRange(n_slices, *groups.keys, *order_by)
        # Range bounds are sampled, so checkpoint to give both downstream branches the same slices.
        with limit_task_size(df.sparkSession, groups.estimated_crowded_rows):
            return checkpoint(
                partitioned_df.withColumn("slice", F.spark_partition_id())
            )

    return Sequences(groups.transform(lambda df: df, assign_slices), order_by)


def explode_range(
    df: DataFrame,
    output_col: str,
    first: Column,
    last: Column,
    spread_by: Sequence[str] = (),
    n_rows: float = 0,
) -> DataFrame:
    """Repeat each row for every integer from ``first`` to ``last`` inclusive, as ``output_col``.

    An empty range drops the row. Long ranges are generated in chunks to keep arrays small. If a
    single range may be too large for one task, set ``spread_by`` to the columns to repartition the
    chunks by, and optionally ``n_rows`` to the estimated output row count.
    """
    chunks_df = (
        df.withColumns({"range_first": first, "range_last": last})
        .where("range_first <= range_last")
        .selectExpr(
            "*", f"explode(sequence(range_first, range_last, {RANGE_CHUNK})) as chunk"
        )
    )
    if spread_by:
        chunks_df = repartition_for_compute(
            chunks_df, *spread_by, "chunk", n_rows=n_rows
        )
    range_values = F.expr(
        f"explode(sequence(chunk, least(chunk + {RANGE_CHUNK - 1}, range_last)))"
    )
    return chunks_df.withColumn(output_col, range_values).drop(
        "range_first", "range_last", "chunk"
    )


def repartition_for_compute(
    df: DataFrame, *keys: Column | str, n_rows: float = 0
) -> DataFrame:
    """Repartition before expensive work; an explicit partition count prevents AQE coalescing."""
    spark = df.sparkSession
    return df.repartition(
        max(shuffle_partitions(spark), required_task_count(spark, n_rows)), *keys
    )
