"""Helpers for comparing Spark results with DuckDB reference results."""

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from ledgerloom.queries import statements
from ledgerloom.sources import tables

INPUT_TABLES = (
    tables.LEDGER_ROWS,
    tables.LIVE_ENTRIES,
    tables.IMPORT_GRIDS,
    tables.PARAM_ROWS,
    tables.METRIC_ROWS,
    tables.CENTROID_ROWS,
    tables.DIAGNOSTIC_ROWS,
    tables.OUTLOOK_ROWS,
    tables.GOAL_ROWS,
)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect(config={"temp_directory": "", "memory_limit": "8GB"})
    for table in INPUT_TABLES:
        path = Path(table.path(str(data_dir)))
        if path.exists():
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).create_view(table.name)
    return connection


def select(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a SELECT that can reference the input tables and the library's statements by name."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statements.inline_dependencies(sql)).to_arrow_table()


def run_reference_query(data_dir: str | Path, name: str) -> pa.Table:
    """Run the named SQL statement in DuckDB and return its result."""
    return select(data_dir, f"SELECT * FROM {name}")


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert equal schemas and rows, ignoring row order; floats are compared within `tolerance`."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_cols.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_cols:
            is_match = np.isclose(
                actual[name], expected[name], rtol=tolerance, atol=tolerance
            )
            is_match |= np.array(actual[name].is_null()) & np.array(
                expected[name].is_null()
            )
        elif actual[name].equals(expected[name]):
            continue
        else:
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            is_match = np.array(
                [
                    actual_value == expected_value
                    for actual_value, expected_value in pairs
                ]
            )
        mismatches = np.flatnonzero(~is_match)
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, such as "
            f"{actual.take(mismatches[:2]).to_pylist()} instead of "
            f"{expected.take(mismatches[:2]).to_pylist()}"
        )


def load_sorted_amounts(data_dir: str | Path) -> dict[int, list[float]]:
    """Return each ledger's discretionary amounts in ascending order."""
    sql = "SELECT ledger_id, list(amount::DOUBLE ORDER BY amount) FROM spend_split GROUP BY ALL"
    return dict(zip(*select(data_dir, sql).to_pydict().values()))


def assert_rank_error_within(
    estimate: float, amounts: Sequence[float], max_rank_error: float
) -> None:
    """Assert that a 95th percentile estimate has a relative rank error within `max_rank_error`."""
    last_idx = len(amounts) - 1
    assert amounts[math.floor((0.95 - max_rank_error) * last_idx)] <= estimate
    assert estimate <= amounts[math.ceil((0.95 + max_rank_error) * last_idx)]
