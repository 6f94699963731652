"""Test streaming jobs across stops, restarts and failures."""

import json
import os

import pyarrow.parquet as pq
import pytest

import metricframes as mf
from metricframes.streaming.copies import deduplicate_locally
from tests.builders import at, table

CPU_METRIC = "app-1.1.jvm.cpu.load"


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def fail_after(job, method_name: str):
    """Patch a job to fail after the given method writes output, before Spark commits the batch."""
    original_write = getattr(job, method_name)

    def write_and_fail(*args):
        original_write(*args)
        raise InterruptedError

    setattr(job, method_name, write_and_fail)
    return job


def state_sizes(spark, job_dir: str) -> dict[tuple[int, int], int]:
    """Return the uncompressed history size in bytes for each key in Spark's state store."""
    state_df = spark.read.format("statestore").load(f"{job_dir}/checkpoint")
    state_rows = state_df.select("key", "value.groupState.history").dropna().collect()
    return {key: int.from_bytes(payload[:8]) for key, payload in state_rows}


def test_deduplicates_within_partitions_before_shuffle(spark):
    df = spark.range(0, 9_000, 1, 2).selectExpr("if(id % 3 = 0, -1, id) as seq")
    assert deduplicate_locally(df, "seq").count() == 6_000 + 2
