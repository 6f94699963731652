"""Helpers for comparing Spark results with DuckDB reference queries on the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 2e-12


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with the tables in ``data_dir`` registered as views."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        connection.execute("set timezone = 'UTC'")
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"create view {file.stem} as from '{file}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and rounding error."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for row_index, pair in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert is_close(*pair), (
                f"{name} differs:\n{actual[row_index : row_index + 1].to_pylist()}"
                f"\n{expected[row_index : row_index + 1].to_pylist()}"
            )


def is_close(actual: object, expected: object) -> bool:
    """Check equality, comparing floats within tolerance and treating NaN as equal to NaN."""
    if isinstance(actual, float) and isinstance(expected, float):
        return (math.isnan(actual) and math.isnan(expected)) or math.isclose(
            actual, expected, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
        )
    return actual == expected
