"""Helpers for building small tables and comparing results."""

import io
import math
import re
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gaugeline.sources.tables import SCHEMAS, create_local_dataframe, table_path


class Reading(NamedTuple):
    """A sensor reading for tests, with defaults for the optional fields."""

    ts: int
    val: float | None
    label: str | None = "pump"
    sensor_type: str = "pressure"
    record_key: str | None = None


def make_archive_rows(readings: Iterable[tuple], first_id: int = 0) -> list[tuple]:
    """Build ``sensor_readings`` rows with sequential IDs and arrival time equal to event time."""
    return [
        (
            reading_id,
            row.sensor_type,
            row.record_key,
            row.label,
            row.ts,
            row.val,
            row.ts * 10**6,
        )
        for reading_id, row in enumerate(
            (Reading(*reading) for reading in readings), first_id
        )
    ]


def archive(
    spark: SparkSession, readings: Iterable[tuple], first_id: int = 0
) -> DataFrame:
    return create_local_dataframe(
        spark, make_archive_rows(readings, first_id), SCHEMAS["sensor_readings"]
    )


def make_fleet_readings(spark: SparkSession, n_machines: int) -> DataFrame:
    """Build readings in which each machine reports a pressure of 40 once a minute for twenty minutes."""
    readings = (
        Reading(60 * minute, 40.0, f"pump-{machine_id}")
        for machine_id in range(n_machines)
        for minute in range(20)
    )
    return archive(spark, readings)


def get_shuffle_partition_counts(df: DataFrame, *leading_keys: str) -> list[int]:
    """Return the planned partition count of each hash shuffle whose first key is in ``leading_keys``."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    shuffles = re.findall(
        r"Exchange hashpartitioning\((\w+)#.*?, (\d+)\)", plan.getvalue()
    )
    return [int(n_partitions) for key, n_partitions in shuffles if key in leading_keys]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection and load the tables found in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, counting duplicates. NaN equals NaN; floats use a relative tolerance."""
    actual, expected = (
        rows if isinstance(rows, list) else to_tuples(rows)
        for rows in (actual, expected)
    )
    float_indices = {
        i
        for row in (*actual, *expected)
        for i, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row: tuple) -> list:
        indices = sorted(range(len(row)), key=float_indices.__contains__)
        return [
            (0, 0) if row[i] is None else (1, 0) if row[i] != row[i] else (2, row[i])
            for i in indices
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert all(
            _is_close(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as a DuckDB query."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    # A different summation order can round to an adjacent floating-point value.
    assert_same_rows(
        actual,
        expected,
        tolerance=2e-7 if pa.float32() in actual.schema.types else 1e-8,
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-11) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
