"""Helpers for building small test tables and comparing results."""

import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from scoutline import schemas

BASE_TIME = datetime(2025, 11, 1, tzinfo=UTC)


def timestamp_at(hours: float) -> datetime:
    return BASE_TIME + timedelta(hours=hours)


def write_rows(path, table_name: str, rows: list[dict]) -> None:
    """Write rows to one Parquet file using the table's schema. Missing columns are filled with nulls."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(getattr(schemas, table_name.upper()))
        ),
        path,
    )


def write_tables(data_dir, **tables: list[dict]) -> str:
    """Write tables to a data directory. Each is split into two files so that multiple tasks read it."""
    for table_name, rows in tables.items():
        for part in range(2):
            write_rows(
                Path(data_dir) / f"{table_name}.parquet" / f"part-{part}.parquet",
                table_name,
                rows[part::2],
            )
    return str(data_dir)


def make_response(
    response_id: int,
    endpoint: str,
    request_key: str,
    body,
    hours: float = 0,
    page_token: str = "",
) -> dict:
    """Build a raw API response row. A list body is wrapped as ``{"items": body}``."""
    payload = {"items": body} if isinstance(body, list) else body
    return {
        "response_id": response_id,
        "endpoint": endpoint,
        "request_key": request_key,
        "page_token": page_token,
        "fetched_at": timestamp_at(hours),
        "body": json.dumps(payload) if isinstance(payload, dict) else payload,
    }


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that keys are unique."""
    rows = collect_rows(df)
    rows_by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def read_json_lines(directory) -> list[dict]:
    return [
        json.loads(line)
        for path in Path(directory).glob("*.json")
        for line in path.read_text().splitlines()
    ]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns match in order and rows match in any order, within floating-point tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_is_close, row, expected_row)
        ), f"{actual.column_names}\n{row}\n{expected_row}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast("int64") if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    non_float_indices = [
        i for i, column in enumerate(columns) if not pa.types.is_floating(column.type)
    ]
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(rows, key=lambda row: [repr(row[i]) for i in non_float_indices])


def _is_close(value, expected) -> bool:
    if isinstance(value, float) and isinstance(expected, float):
        return math.isclose(value, expected, rel_tol=1e-9, abs_tol=1e-12)
    return value == expected
