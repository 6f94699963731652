"""Weighted order statistics per sample group across many reports, computed in NumPy.

A sample contributes to every report for 15 minutes, with a different weight each time.
Shuffling one copy per report would multiply the data by 90, so Spark shuffles each sample
once and a single task computes its group's weights for all reports.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from metricframes.functions.runs import find_run_starts
from metricframes.model import QUANTILES

# Statistics whose values are selected from the samples, in ascending order.
ORDER_STATISTIC_FIELDS = ("min", *QUANTILES, "max")
_QUANTILES_PER_MILLE = np.array([0, *QUANTILES.values(), 1_000])

# Size limits for the report-by-sample matrix held in memory.
_MAX_MATRIX_REPORTS = 32
_MAX_MATRIX_CELLS = 1 << 20

# Most groups are tiny, so they are padded to the smallest of these widths that fits and share a matrix.
_SHARED_WIDTHS = (4, 16, 48)

SUMMARY_SCHEMA = (
    "step bigint, newest bigint, weight bigint, mean double, stddev double,"
    " picks array<bigint>, ranks array<bigint>"
)


def summarise_groups(
    batches: Iterator[pa.RecordBatch], keys: list[str], weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Compute weighted statistics per group and step, for use with ``mapInArrow``.

    Input must be sorted by ``keys`` and have ``step``, ``second``, ``value`` and ``due`` columns;
    only steps with at least one ``due`` row are summarised. Pre-aggregated rows also have the
    ``count``, ``mean`` and ``variance`` of their samples. ``weights`` is indexed by age in seconds.

    ``picks`` holds the values of ``ORDER_STATISTIC_FIELDS``, and ``ranks`` holds each statistic's
    weighted rank among the rows tied at that value.
    """
    weight_by_age = np.append(weights, 0)
    for table in _rebatch_by_group(batches, keys):
        group_starts = find_run_starts(table, keys)
        samples = _sort_groups_by_value(table.drop_columns(keys), group_starts)
        summaries = []
        for report_idx, sample_idx, is_valid in _iter_report_matrices(
            samples, len(weight_by_age)
        ):
            selected = {name: column[sample_idx] for name, column in samples.items()}
            steps = samples["step"][report_idx]
            latest_seconds = samples["second"][report_idx]
            weight_matrix = weight_by_age.take(
                latest_seconds[:, None] - selected["second"], mode="clip"
            )
            weight_matrix *= is_valid & (selected["step"] <= steps[:, None])
            summary = dict(
                owner=samples["start"][report_idx], step=steps, newest=latest_seconds
            )
            summaries.append(summary | _compute_weighted_stats(selected, weight_matrix))
        if summaries:
            result = table.select(keys).take(
                np.concatenate([s.pop("owner") for s in summaries])
            )
            for name in summaries[0]:
                result = result.append_column(
                    name, _to_arrow([s[name] for s in summaries])
                )
            yield from result.to_batches()


def _sort_groups_by_value(
    table: pa.Table, group_starts: np.ndarray
) -> dict[str, np.ndarray]:
    """Sort rows by value within each group and add the group's ``start`` offset and ``size``."""
    sizes = np.diff(group_starts, append=table.num_rows)
    groups = {"start": np.repeat(group_starts, sizes), "size": np.repeat(sizes, sizes)}
    order = np.lexsort((table["value"].to_numpy(), groups["start"]))
    return groups | {name: table[name].to_numpy()[order] for name in table.column_names}


def _iter_report_matrices(
    samples: dict[str, np.ndarray], lookback_seconds: int
) -> Iterator[tuple]:
    """Yield the report indices, candidate sample indices and validity mask for each batch of reports.

    A report is identified by the index of its latest row. Sample indices are either a padded matrix
    with one row per report, or a 1-D array shared by reports of the same group. The mask is false
    for padding.
    """
    due_idx = np.flatnonzero(samples["due"])
    due_idx = due_idx[
        np.lexsort([samples[name][due_idx] for name in ("second", "step", "start")])
    ]
    is_latest = np.ones(len(due_idx), bool)
    is_latest[:-1] = (np.diff(samples["step"][due_idx]) != 0) | (
        np.diff(samples["start"][due_idx]) != 0
    )
    report_idx = due_idx[is_latest]

    size_classes = np.searchsorted(_SHARED_WIDTHS, samples["size"][report_idx])
    for size_class, width in enumerate(_SHARED_WIDTHS):
        if len(batch_idx := report_idx[size_classes == size_class]):
            is_valid = np.arange(width) < samples["size"][batch_idx, None]
            yield batch_idx, samples["start"][batch_idx, None] + np.arange(
                width
            ) * is_valid, is_valid

    report_idx = report_idx[size_classes == len(_SHARED_WIDTHS)]
    group_starts, report_offsets = np.unique(
        samples["start"][report_idx], return_index=True
    )
    for start, group_report_idx in zip(
        group_starts, np.split(report_idx, report_offsets[1:])
    ):
        group = slice(start, start + samples["size"][start])
        batch_size = min(
            _MAX_MATRIX_REPORTS, max(1, _MAX_MATRIX_CELLS // samples["size"][start])
        )
        for batch_idx in np.split(
            group_report_idx, range(batch_size, len(group_report_idx), batch_size)
        ):
            is_visible = samples["step"][group] <= samples["step"][batch_idx[-1]]
            is_recent = (
                samples["second"][group]
                > samples["second"][batch_idx[0]] - lookback_seconds
            )
            yield batch_idx, start + np.flatnonzero(is_visible & is_recent), True


def _compute_weighted_stats(
    samples: dict[str, np.ndarray], weights: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute statistics for each row of the weight matrix. ``samples`` must be sorted by value."""
    sample_means = (
        samples["mean"] if "mean" in samples else samples["value"].astype(np.float64)
    )
    if "count" in samples:
        weights *= samples["count"]
    total = weights.sum(axis=1)

    normalised_weights = weights / total[:, None]
    mean = np.vecdot(normalised_weights, sample_means)
    variance = np.vecdot(normalised_weights, np.square(sample_means - mean[:, None]))
    if "variance" in samples:
        variance += np.vecdot(normalised_weights, samples["variance"])

    # A cumulative sum over the flattened matrix lets one searchsorted call cover all of its rows.
    cum_weights = np.zeros(weights.size + 1, dtype=np.int64)
    np.cumsum(weights, out=cum_weights[1:])
    row_offsets = np.arange(0, weights.size, weights.shape[1])[:, None]
    quotient, remainder = np.divmod(total[:, None], 1_000)
    rank = np.minimum(
        quotient * _QUANTILES_PER_MILLE + remainder * _QUANTILES_PER_MILLE // 1_000,
        total[:, None] - 1,
    )
    target = cum_weights[row_offsets] + rank
    quantile_idx = np.searchsorted(cum_weights, target, side="right") - 1
    values = samples["value"]
    value_changed = values != np.roll(values, 1, axis=-1)
    run_starts = np.maximum.accumulate(
        np.arange(weights.shape[1]) * value_changed, axis=-1
    )
    quantiles, tie_starts = (
        np.broadcast_to(a, weights.shape).flat[quantile_idx]
        for a in (values, run_starts)
    )
    tie_ranks = target - cum_weights[row_offsets + tie_starts]
    return dict(
        weight=total,
        mean=mean,
        stddev=np.sqrt(variance),
        picks=quantiles,
        ranks=tie_ranks,
    )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.Table]:
    """Rebatch sorted input so that no group is split across tables."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_buffered_row = [buffer[-1][-1:]] if buffer else []
        split_idx = find_run_starts(
            pa.Table.from_batches([*last_buffered_row, batch]), keys
        )[-1]
        if split_idx > 0:
            split_idx -= len(last_buffered_row)
            yield pa.Table.from_batches([*buffer, batch[:split_idx]])
            buffer, batch = [], batch[split_idx:]
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _to_arrow(chunks: list[np.ndarray]) -> pa.Array:
    values = np.concatenate(chunks)
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, values.ravel())
