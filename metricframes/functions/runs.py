"""Find runs of equal keys in sorted Arrow data."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def find_run_starts(
    table: pa.Table | pa.RecordBatch, keys: Sequence[str]
) -> np.ndarray:
    """Return the start index of each run of rows with equal ``keys``, using null-safe equality."""
    is_run_start = np.zeros(table.num_rows, dtype=bool)
    is_run_start[:1] = True
    for key in keys:
        current = table[key][1:]
        previous = table[key][:-1]
        key_changed = pc.coalesce(
            pc.not_equal(current, previous),
            pc.xor(current.is_null(), previous.is_null()),
        )
        is_run_start[1:] |= np.asarray(key_changed, dtype=bool)
    return np.flatnonzero(is_run_start)
