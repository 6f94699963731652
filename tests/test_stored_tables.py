"""Test stored tables: partition layout, idempotency, incremental loads and failure recovery."""

import gzip
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import metricframes as mf
from metricframes.operators.stores import PointStore, RetainedPoints, SeriesStateTable
from metricframes.plans import intake, upkeep
from metricframes.sources import merged_table
from metricframes.sources.tables import SchemaMismatchError
from tests.builders import observations, point, collect_rows, table
from tests.comparison import assert_same_rows
from tests.task_figures import task_figures

DAY = 86_400


def list_folders(root: Path, pattern: str) -> list[str]:
    return sorted(str(path.relative_to(root)) for path in root.glob(pattern))


def points(spark, *rows: dict):
    return table(spark, "metric_points", list(rows))


@pytest.fixture
def interrupted_publish(monkeypatch):
    """Return a callable that makes the next write fail mid-partition, which is the worst case."""
    original_write = merged_table.write_partitions

    def write_partial_and_fail(df, path, *partition_columns):
        monkeypatch.undo()
        original_write(df.limit(1), path, *partition_columns)
        raise InterruptedError

    return lambda: monkeypatch.setattr(
        merged_table, "write_partitions", write_partial_and_fail
    )


@pytest.mark.parametrize(
    "job",
    [
        intake.observation_intake,
        intake.incremental_series_state,
        upkeep.downsample_points,
        upkeep.point_store_upsert,
        upkeep.retention_compaction,
    ],
)
def test_job_is_idempotent(spark, awkward_dir, tmp_path, job):
    first_result = job(spark, awkward_dir, str(tmp_path)).toArrow()
    assert_same_rows(job(spark, awkward_dir, str(tmp_path)).toArrow(), first_result)


def test_intake_accepts_or_quarantines_every_row_unchanged(
    spark, awkward_dir, tmp_path
):
    intake.observation_intake(spark, awkward_dir, str(tmp_path))
    assert "kind=timer/day=2023-12-31" in list_folders(tmp_path / "accepted", "*/day=*")
    source = mf.read_table(spark, awkward_dir, "observations")
    accepted, quarantined = (
        spark.read.parquet(str(tmp_path / name)).select(*source.columns)
        for name in ("accepted", "quarantine")
    )
    assert_same_rows(accepted.union(quarantined).toArrow(), source.toArrow())


@pytest.mark.parametrize(
    ("spoil", "fault"),
    [
        (lambda rows: rows.drop_columns("ts"), "ts should be timestamp but is missing"),
        (
            lambda rows: rows.set_column(0, "seq", rows["seq"].cast(pa.string())),
            "seq should be bigint but is string",
        ),
    ],
)
def test_intake_fails_on_schema_mismatch(spark, awkward_dir, tmp_path, spoil, fault):
    rows = pq.read_table(f"{awkward_dir}/observations.parquet")
    pq.write_table(spoil(rows), tmp_path / "observations.parquet")
    with pytest.raises(SchemaMismatchError, match=fault):
        intake.observation_intake(spark, str(tmp_path))


def test_interrupted_load_is_recovered_exactly_once(
    spark, tmp_path, interrupted_publish
):
    counter_updates = [(5, "counter", "a", 1), (5, "counter", "b", 2)]
    first_df = observations(spark, [*counter_updates, (5, "gauge", "g", 7)])
    second_df = observations(
        spark, [(9, "counter", "a", 10), (1, "gauge", "g", "older")]
    )
    SeriesStateTable(spark, str(tmp_path)).add("first", first_df)
    interrupted_publish()
    with pytest.raises(InterruptedError):
        SeriesStateTable(spark, str(tmp_path)).add("second", second_df)

    resumed = SeriesStateTable(spark, str(tmp_path))
    for name, batch_df in (
        ("first", first_df),
        ("second", second_df),
        ("second", second_df),
    ):
        resumed.add(name, batch_df)
    states = (
        resumed.read().select("metric_name", "count", "value_long", "n_loads").collect()
    )
    assert sorted(map(tuple, states)) == [
        ("a", 11, None, 2),
        ("b", 2, None, 1),
        ("g", None, 7, 2),
    ]


def test_point_store_upserts_by_field_without_rewriting_other_partitions(
    spark, tmp_path
):
    store = PointStore(spark, str(tmp_path))
    store.add(
        "1",
        points(spark, point(5, 0, "g", {"a": 1, "b": 1}), point(6, DAY, "g", {"a": 1})),
    )
    other_partition_files = list_folders(tmp_path, "rows/point_day=2024-01-02/*")
    store.add(
        "2",
        points(spark, point(7, 0.0009, "g", {"a": "new"}), point(4, 0, "g", {"b": 0})),
    )

    assert (
        list_folders(tmp_path, "rows/point_day=2024-01-02/*") == other_partition_files
    )
    assert list_folders(tmp_path, "staging/load-*") == []
    fields = (
        store.read()
        .select("point_id", "field_key", "value_long", "value_string")
        .collect()
    )
    assert sorted(fields) == [
        (5, "b", 1, None),
        (6, "a", 1, None),
        (7, "a", None, "new"),
    ]


def test_point_store_incremental_loads_match_full_load(spark, awkward_dir):
    full, incremental = (
        upkeep.point_store_upsert(spark, awkward_dir, n_loads=n) for n in (1, 4)
    )
    assert_same_rows(incremental.toArrow(), full.toArrow())


def test_interrupted_compaction_preserves_retained_points(
    spark, tmp_path, interrupted_publish
):
    times = [0, 299, 299, 300, DAY, DAY + 1]
    store = RetainedPoints(spark, str(tmp_path))
    store.add(
        "all",
        points(spark, *(point(n, t, "g", {"value": n}) for n, t in enumerate(times))),
    )
    latest_partition_files = list_folders(tmp_path, "rows/point_day=2024-01-02/*")
    interrupted_publish()
    with pytest.raises(InterruptedError):
        store.compact()

    resumed = RetainedPoints(spark, str(tmp_path))
    resumed.compact()
    assert sorted(
        row["long_fields"]["value"] for row in collect_rows(resumed.read())
    ) == [1, 2, 3, 4, 5]
    assert (
        list_folders(tmp_path, "rows/point_day=2024-01-02/*") == latest_partition_files
    )


def test_points_are_shuffled_before_exploding_fields(spark, tmp_path):
    fields = {f"f{n}": n for n in range(17)}
    store = PointStore(spark, str(tmp_path))
    with task_figures(spark) as task_metrics:
        store.add("1", points(spark, *(point(n, n, "g", fields) for n in range(200))))
    assert store.read().count() == 200 * 17
    assert task_metrics.shuffled_rows < 2 * 200
