"""Test that Python worker memory stays bounded regardless of a task's row count."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from metricframes.streaming import closing


def test_unpacks_payloads_in_bounded_batches():
    table = pa.table({"seq": np.arange(100_000)})
    payloads = pa.record_batch({"parcel": [closing._serialise(table), None] * 50})
    batches = list(closing._unpack_payloads(iter([payloads]), table.schema))
    assert pa.Table.from_batches(batches).equals(pa.concat_tables([table] * 50))
    assert max(batch.nbytes for batch in batches) <= closing.BATCH_BYTES + table.nbytes


def test_large_state_pads_output_to_fill_arrow_batch_even_with_null_payload(spark):
    rows_per_batch = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
    padded_pdf = closing._pad_payload(None, [bytes(closing.BATCH_BYTES), None])
    assert len(padded_pdf) > rows_per_batch and padded_pdf["parcel"].isna().all()
