"""Helpers for querying an archive with DuckDB and comparing tables regardless of row order."""

from __future__ import annotations

import subprocess
import sys
from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame


def run_sql(archive_dir: str | Path, sql: str, **views: DataFrame) -> pa.Table:
    """Run ``sql`` in DuckDB against the archive's tables and any Spark DataFrames passed as ``views``."""
    with duckdb.connect() as connection:
        for path in Path(archive_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        for name, df in views.items():
            connection.register(name, df.toArrow())
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, order and types match, and that rows match within floating-point tolerance."""
    actual, expected = (
        _sort_table(t.toArrow() if isinstance(t, DataFrame) else t)
        for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            is_equal = np.isclose(
                actual_col.fill_null(np.inf),
                expected_col.fill_null(np.inf),
                rtol=1e-11,
                atol=1e-11,
            )
        else:
            is_equal = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ],
                bool,
            )
        mismatches = np.flatnonzero(~is_equal)[:3]
        assert (
            is_equal.all()
        ), f"{field.name}: {actual.take(mismatches).to_pylist()} != {expected.take(mismatches).to_pylist()}"


def fetch_sql_rows(
    archive_dir: str | Path, sql: str, **views: DataFrame
) -> list[tuple]:
    return [
        tuple(row.values()) for row in run_sql(archive_dir, sql, **views).to_pylist()
    ]


def assert_runs_without_the_package(task: Callable[[], object]) -> None:
    """Assert that ``task`` returns the same result in a process that, like an executor, can't import this library."""
    script = "import pickle, sys; sys.modules['entrylens'] = None; print(ascii(pickle.load(sys.stdin.buffer)()))"
    process = subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(task),
        capture_output=True,
    )
    assert process.stdout.decode().strip() == ascii(task()), process.stderr.decode()
