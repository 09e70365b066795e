"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import datetime
import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from stationlake.plans.sql import load_statement
from stationlake.schemas import TABLE_SCHEMAS

day = datetime.date.fromisoformat

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def at(text: str, **later: float) -> datetime.datetime:
    """Parse ``text`` as a UTC timestamp and add an optional offset (``hours``, ``days``, etc.)."""
    timestamp = datetime.datetime.fromisoformat(text).replace(
        tzinfo=datetime.timezone.utc
    )
    return timestamp + datetime.timedelta(**later)


def make_date_range(start_date: str, num_days: int) -> list[datetime.date]:
    """Return ``num_days`` consecutive dates starting at ``start_date``."""
    return [day(start_date) + datetime.timedelta(offset) for offset in range(num_days)]


def build_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build a dataset table from partial rows. Omitted columns are null, except ``received_at``."""
    fields = (field.split() for field in TABLE_SCHEMAS[table_name].split(", "))
    schema = pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in fields)
    defaults = {"received_at": at("2025-01-01")}
    return pa.Table.from_pylist([defaults | row for row in rows], schema)


def table(spark, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a Spark DataFrame from partial rows using :func:`build_arrow_table`."""
    return spark.createDataFrame(build_arrow_table(table_name, rows))


def write_dataset(data_dir: Path, **tables: list[dict]) -> Path:
    """Write each dataset table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            build_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return data_dir


def write_raw_file(
    directory: str | Path, file_name: str, text: str, received: str = "2025-01-01"
) -> None:
    """Write a raw file and set its modification time to simulate arrival at ``received``."""
    path = Path(directory, file_name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    os.utime(path, (at(received).timestamp(),) * 2)


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts in result order, using Arrow to keep timestamps timezone-aware."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = collect_records(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB with the dataset's tables as views, replacing NaN with null."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_name in TABLE_SCHEMAS:
        arrow_table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
        columns = [
            (
                pc.if_else(pc.is_nan(column), None, column)
                if column.type == pa.float64()
                else column
            )
            for column in arrow_table.columns
        ]
        connection.register(table_name, pa.table(columns, arrow_table.column_names))
    return connection


def run_reference_query(query_name: str, data_dir: str | Path) -> pa.Table:
    """Run the query's reference SQL in DuckDB and return the result as an Arrow table."""
    return connect_duckdb(data_dir).sql(load_statement(query_name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results hold the same multiset of rows, within floating-point tolerance."""
    assert actual.schema.names == expected.schema.names
    actual_rows, expected_rows = (
        sorted(collect_records(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"\n got {actual_row}\nwant {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, want {len(expected_rows)}"


def _sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    if value is None:
        return (0,)
    return 1, round(value, 6) if isinstance(value, float) else value


def _is_close(got, want) -> bool:
    if got == want:
        return True
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(got, dict) and isinstance(want, dict):
        return list(got) == list(want) and all(
            map(_is_close, got.values(), want.values())
        )
    if isinstance(got, list) and isinstance(want, list):
        return len(got) == len(want) and all(map(_is_close, got, want))
    return False
