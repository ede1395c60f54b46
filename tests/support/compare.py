"""Helpers for comparing tables as multisets of rows."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hoopmart.sources.schemas import RAW_SCHEMAS


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw table in the folder."""
    connection = duckdb.connect()
    connection.execute("SET timezone = 'UTC'")
    for name in RAW_SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Assert equal columns, types and rows, including duplicates, with a tolerance for floats."""
    actual, expected = _as_arrow(actual), _as_arrow(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    if not ordered:
        actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        mismatches = np.flatnonzero(~_null_safe_equal(actual[name], expected[name]))
        if mismatches.size:
            got, want = (
                table.slice(mismatches[0], 1).to_pylist()
                for table in (actual, expected)
            )
            raise AssertionError(
                f"{mismatches.size} rows differ in {name}:\n{got}\n{want}"
            )


def _as_arrow(data) -> pa.Table:
    if isinstance(data, DataFrame):
        return data.toArrow()
    return data if isinstance(data, pa.Table) else data.to_arrow_table()


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by the non-float columns first, so floating-point error cannot reorder the rows."""
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    keys = {
        name: table[name] for name in table.column_names if name not in float_columns
    }
    keys |= {name: pc.round(table[name], 7) for name in float_columns}
    return table.take(
        pc.sort_indices(pa.table(keys), [(name, "ascending") for name in keys])
    )


def _null_safe_equal(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    both_null = pc.and_(left.is_null(), right.is_null()).to_numpy()
    if pa.types.is_floating(left.type):
        return both_null | np.isclose(
            left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9
        )
    return both_null | pc.equal(left, right).fill_null(False).to_numpy()
