"""Test helpers for locating sample data, writing small synthetic tables and comparing results with DuckDB."""

from __future__ import annotations

import csv
import math
import os
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from staymix.sources.schemas import TABLES


def get_sample_dir(name: str) -> str:
    """Return a sample directory under ``TEST_DATA_DIR``, or skip the test if the variable is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write rows to Parquet using an input table's schema. Missing columns are filled with nulls."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name])), path
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to a data directory and return its path. Omitted tables are written empty."""
    for name in TABLES:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, sorted by the non-float columns so rounding errors do not affect the order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns))
    key_indices = [
        index
        for index, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    return sorted(
        rows,
        key=lambda row: [
            (row[index] is None, _to_sort_key(row[index])) for index in key_indices
        ],
    )


def _to_sort_key(value: object) -> object:
    return repr(value) if value is None or isinstance(value, list | dict) else value


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-11)
    return found == expected


def assert_same_rows(found: list[tuple], expected: list[tuple]) -> None:
    """Assert that two lists from :func:`collect_sorted_rows` match within floating-point tolerance."""
    for found_row, expected_row in zip(found, expected):
        assert len(found_row) == len(expected_row) and all(
            map(_values_match, found_row, expected_row)
        ), f"found {found_row}, expected {expected_row}"
    assert len(found) == len(
        expected
    ), f"found {len(found)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query, and return the row count."""
    expected = run_sql(sql, data_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(collect_sorted_rows(result_df), collect_sorted_rows(expected))
    return expected.num_rows


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Map every file under a directory to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def read_csv_rows(directory: str | Path) -> list[dict[str, str]]:
    """Read the CSV part files under a directory in path order, using Python's ``csv`` module."""
    rows = []
    for path in sorted(Path(directory).rglob("part-*")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows
