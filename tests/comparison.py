"""Helpers for comparing query results against their reference SQL."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.plans import load_reference_sql


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect(config={"temp_directory": ""}) as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    # Sort by float columns last, so rounding error cannot reorder rows that differ elsewhere.
    sortable = (field for field in table.schema if not pa.types.is_list(field.type))
    fields = sorted(sortable, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def _get_column_types(table: pa.Table) -> list[tuple]:
    data_types = (
        pa.list_(t.value_type) if pa.types.is_list(t) else t for t in table.schema.types
    )
    return list(zip(table.column_names, data_types))


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if actual_col.equals(expected_col):
            continue
        if pa.types.is_floating(field.type):
            is_close = np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), tolerance, tolerance
            )
            matches = is_close | (
                actual_col.is_null().to_numpy() & expected_col.is_null().to_numpy()
            )
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        mismatches = np.flatnonzero(~matches)
        assert not len(mismatches), (
            f"{field.name} differs in {len(mismatches)} rows, such as\n"
            f"{actual.take(mismatches[:1]).to_pylist()}\n{expected.take(mismatches[:1]).to_pylist()}"
        )


def assert_matches_definition(
    result: DataFrame, query_name: str, data_dir: str | Path
) -> None:
    """Assert that a result equals the output of the named reference SQL on the same tables."""
    assert_same_table(
        result.toArrow(), run_sql(load_reference_sql(query_name), data_dir)
    )
