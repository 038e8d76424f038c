"""Helpers for comparing Spark results with DuckDB reference results."""

import math
import os
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa

from edgetally.plans.expected import build_expected_sql
from edgetally.schemas import INPUT_SCHEMAS


def get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@cache
def database(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in INPUT_SCHEMAS:
        path = Path(folder) / f"{table}.parquet"
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def compute_expected(folder: str, query_name: str) -> pa.Table:
    return pa.table(database(folder).sql(build_expected_sql(query_name)))


def query_expected(folder: str, query_name: str, sql: str) -> list[tuple]:
    """Run ``sql`` against the result of the named ``.sql`` file, which is exposed as the CTE ``given``."""
    return (
        database(folder)
        .sql(f"WITH given AS ({build_expected_sql(query_name)}) {sql}")
        .fetchall()
    )


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles are compared with a small tolerance."""
    assert [(field.name, _get_type_family(field.type)) for field in actual.schema] == [
        (field.name, _get_type_family(field.type)) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if _get_type_family(field.type) not in ("double", "nested")
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for index, (actual_value, expected_value) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _values_match(actual_value, expected_value), (
                actual.slice(index, 1).to_pylist(),
                expected.slice(index, 1).to_pylist(),
            )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12)
    return actual == expected


def _get_type_family(data_type: pa.DataType) -> str:
    return (
        "nested" if pa.types.is_nested(data_type) else str(data_type).partition("[")[0]
    )
