"""Helpers for building small test tables and comparing actual and expected results."""

import csv
import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from filmmart.queries.definitions import get_query_sql
from filmmart.schemas import TABLE_SCHEMAS

BASE_TIMESTAMP = datetime(2026, 1, 1, tzinfo=timezone.utc)
NAN = float("nan")


def timestamp_at(**offset: float) -> datetime:
    """Return BASE_TIMESTAMP plus an offset given as timedelta keyword arguments."""
    return BASE_TIMESTAMP + timedelta(**offset)


def build_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema; omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(build_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write input tables to a data directory as Parquet and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(build_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def read_parquet_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def csv_records(dataset_dir: Path | str) -> list[dict]:
    """Read a CSV dataset's part files in filename order using Python's csv module."""
    csv.field_size_limit(10**7)
    records = []
    for path in sorted(Path(dataset_dir).glob("part-*")):
        with open(path, encoding="utf-8", newline="") as file:
            records += csv.DictReader(file, strict=True)
    return records


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC."""
    return [tuple(map(_to_naive_utc, row.values())) for row in collect_dicts(df)]


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over the tables in data_dir and return the column names and rows."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            if Path(data_dir, f"{name}.parquet").exists():
                conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = conn.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_reference_sql(
    result_df: DataFrame, name: str, data_dir: str
) -> None:
    """Assert the result matches the named query's SQL, including order if it ends in ORDER BY."""
    sql = get_query_sql(name)
    columns, expected = run_sql(data_dir, sql)
    assert result_df.columns == columns
    assert_rows_equal(collect_tuples(result_df), expected, ordered="\nORDER BY " in sql)


def assert_rows_equal(
    actual: Sequence[tuple], expected: Sequence[tuple], ordered: bool = False
) -> None:
    """Assert the rows are equal, tolerating only floating-point summation error."""
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(actual: object, wanted: object) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        both_nan = math.isnan(actual) and math.isnan(wanted)
        return both_nan or math.isclose(actual, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return type(actual) is type(wanted) and actual == wanted


def _sort_key(row: tuple) -> tuple[list[str], list[str]]:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [f"{value:.8g}" for value in row if isinstance(value, float)]


def _to_naive_utc(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value
