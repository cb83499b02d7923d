"""Helpers for building test inputs and comparing results."""

import itertools
import math
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from gapwatch.schemas import DOUBLE, LOADED_TRACK_SCHEMA, TRACK_SCHEMA
from gapwatch.sources.dataset import TABLE_SCHEMAS, table_path

START = datetime(2024, 3, 4, 23, 50, tzinfo=timezone.utc)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def raise_on_call(target_class: type, method: str, call: int = 1):
    """Return a patch that makes the given call (1-based) of a method raise ``Stopped`` instead of running."""
    original = getattr(target_class, method)
    call_counter = itertools.count(1)

    def wrapper(*args):
        if next(call_counter) == call:
            raise Stopped
        return original(*args)

    return mock.patch.object(target_class, method, wrapper)


@contextmanager
def configured(spark, settings: dict):
    """Temporarily override Spark session settings, skipping any whose value is None."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            if value is not None:
                spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name)
            if value is not None:
                spark.conf.set(name, value)


def timestamp_at(seconds: float) -> datetime:
    """Return ``START``, which is shortly before midnight UTC, offset by ``seconds``."""
    return START + timedelta(seconds=seconds)


def track_row(**overrides) -> dict:
    """Build a loaded track row, defaulting to a car at constant speed with no neighbours."""
    row = {field.name: 0.0 if field.dataType == DOUBLE else 0 for field in TRACK_SCHEMA}
    row |= {"recording_id": 1, "id": 7, "frame": 1, "lane_id": 2, "loaded_at": START}
    return row | {"width": 4.0, "height": 2.0, "x_velocity": 25.0} | overrides


def csv_line(**overrides) -> str:
    row = track_row(**overrides)
    return ",".join(str(row[name]) for name in TRACK_SCHEMA.names)


def make_arrow_table(rows, schema) -> pa.Table:
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_dataframe(spark, rows, schema=LOADED_TRACK_SCHEMA) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_dataset(folder: Path, **tables) -> str:
    """Write a dataset with the given rows; unspecified tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            table_path(str(folder), name),
        )
    return str(folder)


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(query).to_arrow_table()


def collect_rows(result) -> list[tuple]:
    """Return the rows of a DataFrame, Arrow table or list as tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def _sort_key(row: tuple):
    exact_values = [
        str(value) for value in row if not isinstance(value, (float, datetime))
    ]
    timestamps = [value.timestamp() for value in row if isinstance(value, datetime)]
    return (
        exact_values,
        timestamps,
        [f"{value + 0.0:.7e}" for value in row if isinstance(value, float)],
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal as multisets, allowing for floating-point summation error."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def _columns(table: pa.Table) -> str:
    return from_arrow_schema(table.schema).simpleString()


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, query: str) -> None:
    """Assert that column names, column types and rows match the result of a DuckDB query."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, query)
    assert _columns(actual) == _columns(expected)
    assert_same_rows(actual, expected)
