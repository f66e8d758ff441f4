"""Helpers for comparing results, ignoring row order and floating-point rounding errors."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa

SAMPLE_TABLES = (
    "transaction_metrics",
    "series_messages",
    "api_responses",
    "daily_pages",
    "search_exports",
    "service_logs",
    "error_logs",
    "comparison_requests",
)


def run_sql(statement: str, data_dir: Path) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in a data folder."""
    with duckdb.connect() as connection:
        for name in SAMPLE_TABLES:
            path = data_dir / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def column_types(table: pa.Table) -> list[tuple[str, str]]:
    """Return column names and types, with list types normalized across engines."""
    return [
        (
            field.name,
            (
                f"list<{field.type.value_type}>"
                if pa.types.is_list(field.type)
                else field.type
            ),
        )
        for field in table.schema
    ]


def as_tuples(table: pa.Table, json_columns=()) -> list[tuple]:
    """Return the table's rows as tuples, normalizing the JSON strings in `json_columns`."""
    columns = [
        (
            [_normalize_json(text) for text in table[name].to_pylist()]
            if name in json_columns
            else table[name].to_pylist()
        )
        for name in table.column_names
    ]
    return list(zip(*columns, strict=True))


def assert_same_rows(actual, expected, *, ordered: bool = False) -> None:
    """Assert that both inputs contain the same rows, including duplicate counts."""
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _is_close(
            actual_row, expected_row
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected)


def _normalize_json(text: str) -> str:
    return json.dumps(json.loads(text, parse_int=float), sort_keys=True)


def _sort_key(row: tuple):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(got, tuple | list) and isinstance(wanted, tuple | list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return got == wanted
