"""Shared test helpers."""

import hashlib
import inspect
import io
import itertools
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timezone
from pathlib import Path
from zoneinfo import ZoneInfo

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallywave.catalog import Query, all_queries
from tallywave.sizing import BROADCAST_BYTES, ROWS_PER_SLICE, ROWS_PER_TASK
from tallywave.sources.tables import TABLE_SCHEMAS
from tallywave.sql_fragments import CONSENTING_RECORDS

ROME = ZoneInfo("Europe/Rome")

# Low thresholds force small tables through the large-data code paths: no broadcasts, salted joins, more batches.
LARGE_DATA_CONF = {
    BROADCAST_BYTES: "0",
    ROWS_PER_TASK: "200",
    ROWS_PER_SLICE: "800",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def rome(text: str) -> datetime:
    """Parse an ISO timestamp as Europe/Rome local time and convert it to UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=ROME).astimezone(timezone.utc)


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def discover_queries_with_sql() -> dict[str, tuple[Query, str]]:
    """Return each library query whose module defines a ``<NAME>_SQL`` constant, paired with that SQL."""
    return {
        name: (query, sql)
        for name, query in all_queries().items()
        if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
    }


class Interrupted(Exception):
    """Raised to simulate a crash at a specific point in a job."""


def inject_failure_once(func: Callable, at_call: int = 1) -> Callable:
    """Wrap ``func`` to raise ``Interrupted`` right after its ``at_call``-th call completes."""
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        result = func(*args, **kwargs)
        if next(call_counter) == at_call:
            raise Interrupted
        return result

    return wrapper


def list_data_files(directory: Path) -> set[Path]:
    """Recursively list the files under ``directory`` that Spark would read as data."""
    return {
        path
        for path in directory.rglob("*")
        if path.is_file()
        and not any(
            part.startswith(("_", ".")) for part in path.relative_to(directory).parts
        )
    }


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def select_records(data_dir: str, select_sql: str) -> pd.DataFrame:
    """Run a SELECT in DuckDB with the CTEs ``records``, ``usable``, ``positive`` and ``kept`` available."""
    return run_sql(data_dir, f"WITH {CONSENTING_RECORDS} {select_sql}").to_pandas()


def as_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def _sort_key(row: tuple) -> tuple:
    """Build a sort key that compares non-float values first, so floating-point error does not reorder rows."""
    non_float_key = [
        (value is None, repr(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [
        (math.isnan(value), value) for value in row if isinstance(value, float)
    ]


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, with timestamps in UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        (
            [
                value and value.replace(tzinfo=timezone.utc)
                for value in column.cast(pa.timestamp("us")).to_pylist()
            ]
            if pa.types.is_timestamp(column.type)
            else column.to_pylist()
        )
        for column in table.columns
    ]
    return sorted(zip(*columns), key=_sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(actual: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that the rows match, including duplicates and ignoring order."""
    actual = to_sorted_rows(actual)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that column names, types and rows match the DuckDB result, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)

    def describe_schema(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition("=")[0]) for field in table.schema
        ]

    assert describe_schema(actual) == describe_schema(
        expected
    ), f"{describe_schema(actual)} is not {describe_schema(expected)}"
    assert_rows(actual, to_sorted_rows(expected))
    return actual.num_rows
