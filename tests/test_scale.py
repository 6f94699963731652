"""Test cluster scalability: skew handling, query plans and shared storage."""

import os
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

import metricframes as mf
from metricframes.operators import skew
from metricframes.operators.components import connected_components
from metricframes.operators.filtering import apply_rules
from metricframes.operators.observations import validate_observations
from metricframes.operators.sequences import (
    explode_range,
    next_value,
    order_groups,
    previous_value,
    sum_before,
    group_total,
)
from metricframes.plans import summaries
from metricframes.sources.folders import ScratchTables, shared_root
from tests.builders import observations
from tests.comparison import assert_same_rows


def explain_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def count_observation_shuffles(plan: str) -> int:
    """Count the active shuffles in a formatted plan whose input is unaggregated observations."""
    exchange_ids = re.findall(
        r"- Exchange \((\d+)\)", plan.split("== Initial Plan ==")[0]
    )
    inputs = dict(re.findall(r"\n\((\d+)\) Exchange\n(.*)", plan))
    return sum("seq#" in inputs[exchange_id] for exchange_id in exchange_ids)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where key 0 has a third of the rows and other keys about three each."""
    return spark.range(900).selectExpr("id", "if(id % 3 = 0, 0, 1 + id div 4) as key")


def test_only_groups_above_row_limit_are_treated_as_skewed(spark):
    df = spark.range(900_000).selectExpr("id", "if(id % 3 = 0, 0, 1 + id % 20) as key")
    groups = skew.split_by_size(df, ["key"])
    assert groups.crowded.groupBy("key").count().collect() == [(0, 300_000)]
    assert groups.ordinary.count() == 600_000
    assert skew.split_by_size(groups.ordinary, ["key"]).crowded is None


def test_falls_back_to_shuffle_join_when_hot_keys_exceed_broadcast_limit(
    skewed, configure, monkeypatch, capsys
):
    configure(skew.MAX_GROUP_ROWS, 2)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 5)
    groups = skew.split_by_size(skewed, ["key"])
    assert "Broadcast" not in explain_plan(groups.rows(), capsys)
    assert sorted(row.id for row in groups.rows().collect()) == list(range(900))


def test_skewed_sequence_is_sliced_evenly_and_matches_unsliced_scan(skewed, configure):
    def run_scans():
        sequences = order_groups(skew.split_by_size(skewed, ["key"]), "id")
        sparse_id = F.when(F.col("id") % 301 == 0, F.col("id"))
        scans = dict(
            a=previous_value(sparse_id),
            b=next_value(F.col("id")),
            c=sum_before(sparse_id),
            d=group_total(sparse_id),
        )
        return sequences.groups.crowded, sequences.scan(**scans).rows().select(
            "id", *scans
        )

    _, unsliced_result = run_scans()
    configure(skew.MAX_GROUP_ROWS, 50)
    slices, sliced_result = run_scans()
    assert slices.groupBy("slice").count().agg(F.max("count")).first()[0] <= 50
    assert_same_rows(sliced_result.toArrow(), unsliced_result.toArrow())


def test_explode_range_handles_empty_and_multi_chunk_ranges(spark):
    ranges = spark.createDataFrame(
        [(5, 4), (7, 7), (-3, 9_000)], "low bigint, high bigint"
    )
    numbers = explode_range(ranges, "n", F.col("low"), F.col("high"))
    assert sorted(row.n for row in numbers.collect()) == sorted([7, *range(-3, 9_001)])


def test_joined_rules_match_inlined_rules(spark, awkward_dir, capsys):
    source, rules = (
        mf.read_table(spark, awkward_dir, t) for t in ("observations", "filter_rules")
    )
    inlined = apply_rules(source, rules)
    joined = apply_rules(source, rules, max_inlined=1)
    assert_same_rows(joined.toArrow(), inlined.toArrow())
    assert "Exchange" not in explain_plan(inlined, capsys)
    assert "NestedLoop" not in explain_plan(joined, capsys)


def test_kind_and_metric_filters_are_pushed_down(spark, small_dir, capsys):
    source = mf.read_table(spark, small_dir, "observations")
    filtered = mf.filter_metrics(source, F.col("metric_name").startswith("app-"))
    plan = explain_plan(mf.counter_summary(filtered, mf.ticks(source)), capsys)
    assert (
        "EqualTo(kind,counter)" in plan and "StringStartsWith(metric_name,app-)" in plan
    )
    assert "value_string" not in plan and "received_at" not in plan


@pytest.mark.parametrize("job", [summaries.gauge_report, summaries.meter_report])
def test_non_skewed_series_shuffle_once_without_python_udfs(
    spark, small_dir, capsys, job
):
    plan = explain_plan(job(spark, small_dir), capsys)
    assert count_observation_shuffles(plan) == 1
    assert "Arrow" not in plan and "Python" not in plan


@pytest.mark.parametrize("listed", [False, True])
def test_per_registry_schedules_shuffle_each_observation_once(
    spark, small_dir, configure, capsys, listed
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    source = mf.read_table(spark, small_dir, "observations")
    registries = mf.read_table(spark, small_dir, "registries")
    timetable = registries.selectExpr(
        "registry_id", "started_at", "stopped_at", "1e10::long"
    )
    schedule = (
        mf.Instants(registries.selectExpr("registry_id", "stopped_at as report_time"))
        if listed
        else mf.Timetable(
            timetable.toDF("registry_id", "started_at", "stopped_at", "period_nanos")
        )
    )
    result = mf.report(source, schedule)
    assert result.toArrow().num_rows > 0
    # Expect one shuffle for histograms and timers, and one for the other metric kinds.
    assert count_observation_shuffles(explain_plan(result, capsys)) == 2


def test_skew_join_splits_hot_key_without_replicating_rows(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 40)
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        configure(f"spark.sql.adaptive.{setting}", "20k")
    df = spark.range(0, 90_000, 1, 12).selectExpr(
        "id", "int(if(id % 3 = 0, 0, id)) as key"
    )
    key_counts = df.groupBy(F.expr("bigint(key) as key")).count()
    joined = skew.join_skewed(df, key_counts, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    hot_key_rows = [row for row in joined.collect() if row.key == 0]
    assert len(hot_key_rows) == 30_000 and len({row.task for row in hot_key_rows}) >= 6
    assert not re.search("Expand|Generate", explain_plan(joined, capsys))


def test_reports_for_long_gap_are_balanced_across_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", 4)
    source = observations(
        spark, [(0, "counter", "c", 1), (365 * 86_400, "counter", "c", 1)]
    )
    reports = mf.counter_summary(source, mf.ticks(source))
    partition_sizes = [
        row[1] for row in reports.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3_153_601 and max(partition_sizes) < 0.35 * sum(
        partition_sizes
    )


def test_lifetime_summary_is_unchanged_when_skewed_series_is_split_by_time(
    spark, configure
):
    times = [*range(-900, 900, 7), *range(5_000, 5_400, 3)]
    source = observations(
        spark, [(t, "histogram", "h", t**3 % 100_003 - 500) for t in times]
    )
    unsplit_result = mf.histogram_summary(
        source, mf.ticks(source), scope="lifetime"
    ).toArrow()
    configure(skew.MAX_GROUP_ROWS, 3)
    split_result = mf.histogram_summary(
        source, mf.ticks(source), scope="lifetime"
    ).toArrow()
    assert_same_rows(split_result, unsplit_result)


def test_connected_components_match_for_single_task_and_distributed_plans(
    spark, either_plan
):
    edge_ids = spark.range(600).where("id % 200 != 199")
    edges = edge_ids.selectExpr("id * 7 % 601 as a", "(a + 7) % 601 as b")
    labels = dict(connected_components(edges).collect())
    assert [
        len({labels[n * 7 % 601] for n in range(lo, lo + 200)}) for lo in (0, 200)
    ] == [1, 1]
    assert (len(labels), len(set(labels.values()))) == (600, 3)


def test_scratch_tables_are_deleted_on_exit(spark):
    initial_entries = set(os.listdir(shared_root(spark)))
    with ScratchTables(spark) as scratch:
        assert scratch.keep(spark.range(5)).count() == 5
        assert len(os.listdir(shared_root(spark))) == len(initial_entries) + 1
    assert set(os.listdir(shared_root(spark))) == initial_entries


def test_shared_root_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_duplicate_detection_keeps_partition_sizes_bounded(spark, configure):
    configure("spark.metricframes.rowsPerTask", 500)
    result = validate_observations(
        observations(spark, [(1, "counter", "c", 1)] * 8_000)
    )
    partition_sizes = [
        row[1] for row in result.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8_000 and max(partition_sizes) < 2 * 500
