"""Helpers for building small DataFrames and for comparing results regardless of row order."""

import math
import threading
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow
import pytest
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyward.jobs.lake import TABLES
from tallyward.operators import skew
from tallyward.plans.declared import create_small_df
from tallyward.schemas import DEFINITIONS_SCHEMA
from tallyward.sources import sizes
from tallyward.sources.tables import Table

NOW = datetime(2024, 1, 31)
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def minutes_ago(minutes: float) -> datetime:
    return NOW - timedelta(minutes=minutes)


def create_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable
) -> DataFrame:
    """Create a DataFrame from tuples, or from dicts that may omit columns."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return create_small_df(spark, records, schema)


def definition(check_id: str, check_type: str = "UNIQUENESS", **settings) -> dict:
    """Build a check definition of the given type from valid defaults, overridden by ``settings``."""
    return {
        "check_id": check_id,
        "check_name": f"Check {check_id}",
        "check_type": check_type,
        "target_schema": "lake",
        "target_table": "things",
        "columns_key": "id",
        "schedule": "15 MINUTE",
        "reference_value": 60,
        "consistency_source_query": "select 1 as n",
        "consistency_target_query": "select 1 as n",
        **settings,
    }


def definitions(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, DEFINITIONS_SCHEMA, rows)


def write_lake(lake_dir: Path, **tables: list[dict]) -> str:
    """Write a Parquet lake and return its path. Rows may omit columns; omitted tables are empty."""
    lake_dir.mkdir(exist_ok=True)
    for name, schema in TABLES.items():
        arrow_table = pyarrow.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        parquet.write_table(arrow_table, lake_dir / f"{name}.parquet")
    return str(lake_dir)


def make_result_row(
    check_id: str | None, result: str | None, minutes: float | None, **columns
) -> dict:
    """Build a results table row for a check executed ``minutes`` minutes before ``NOW``."""
    executed_at = None if minutes is None else minutes_ago(minutes)
    return {
        "check_id": check_id,
        "result": result,
        "executed_at": executed_at,
        **columns,
    }


def add_row_index(column_name: str, rows: Iterable[dict]) -> list[dict]:
    """Return the rows with a zero-based index in the column ``column_name``."""
    return [{column_name: index} | row for index, row in enumerate(rows)]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def large_table_routes(spark: SparkSession, hot_key_rows: int) -> Iterator[None]:
    """Force large-table code paths on small DataFrames, with hot-key handling and no broadcasts."""
    with pytest.MonkeyPatch.context() as patch, settings(spark, NO_BROADCAST):
        patch.setattr(sizes, "SMALL_BYTES", 0)
        patch.setattr(skew, "HOT_KEY_ROWS", hot_key_rows)
        yield


@contextmanager
def crash_after(writes: int) -> Iterator[None]:
    """Simulate a crash right after ``writes`` table writes and assert that the block raises it.

    Concurrent writes are serialized so that none can succeed after the crash.
    """
    original_write = Table._write
    write_results = []
    lock = threading.Lock()

    def write_then_fail(table, *args):
        with lock:
            if len(write_results) < writes:
                write_results.append(original_write(table, *args))
            if len(write_results) == writes:
                raise RuntimeError("simulated crash")
            return write_results[-1]

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(Table, "_write", write_then_fail)
        yield


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.6e}" for value in row if isinstance(value, float)
    ]


def collect_sorted_rows(result) -> list[tuple]:
    """Collect a DataFrame, an Arrow table or a list as tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = result.collect()
    elif isinstance(result, pyarrow.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted((tuple(map(_normalize_value, row)) for row in result), key=_sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_rows_equal(actual, expected) -> None:
    """Assert that rows match in any order, counting duplicates and allowing a float tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for every table in the lake."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
        )
    return connection


def query(
    connection: duckdb.DuckDBPyConnection, sql: str, params=None
) -> pyarrow.Table:
    return pyarrow.table(connection.sql(sql, params=params))


def assert_matches_sql(actual_df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that the DataFrame's columns and rows match a DuckDB query over the same tables."""
    with connect_duckdb(data_dir) as connection:
        expected = query(connection, sql)
    assert actual_df.columns == expected.column_names
    assert_rows_equal(actual_df.toArrow(), expected)


def plan_of(rows: DataFrame) -> str:
    """Return the physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


def get_max_partition_size(rows: DataFrame) -> int:
    """Return the row count of the largest partition in the final stage."""
    return rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
