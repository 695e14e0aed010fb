"""Shared test helpers for Spark sessions, small DataFrames and result comparisons."""

import itertools
import math
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tillhouse.runtime import build_session
from tillhouse.schemas import SILVER

HEADER = "order_id,customer_id,product_id,quantity,price,order_date;;;;;;;"


def start_test_session(base_dir):
    fast_startup_flags = (
        "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
    )
    spark = build_session(
        "tillhouse-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{fast_startup_flags} -Dderby.system.home={base_dir}",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark, changes):
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


class SimulatedCrash(BaseException):
    """Simulates a killed process. Extends BaseException so `except Exception` cannot catch it."""


def fail_on_nth_call(target, method_name, call_number, error=SimulatedCrash):
    """Return a context manager that patches a method to raise `error` on its nth call (1-based)."""
    original = getattr(target, method_name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call_number:
            raise error
        return original(*args, **kwargs)

    return mock.patch.object(target, method_name, wrapper)


def table(spark, schema, rows):
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def load_time(day):
    return datetime(2025, 1, day, tzinfo=UTC)


def write_landing_file(lake, file_name, *lines):
    path = Path(lake.root) / "landing" / file_name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def list_data_files(lake_table):
    return set(lake_table.folder.leaves("", len(lake_table.partition_by)))


def _normalize_nan(value):
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _arrow_to_tuples(arrow_table):
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in arrow_table.columns
    ]
    return list(zip(*(map(_normalize_nan, column.to_pylist()) for column in columns)))


def collect_rows(df, *columns):
    """Collect rows as a list of tuples, with timestamps in UTC and NaN as the string "NaN"."""
    return _arrow_to_tuples((df.select(*columns) if columns else df).toArrow())


def collect_row_counts(df, *columns):
    return Counter(collect_rows(df, *columns))


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_same_table(actual, expected):
    """Assert two Arrow tables have the same columns, types and rows, within a float tolerance."""

    def get_column_types(arrow_table):
        return [
            (field.name, str(field.type).split("[")[0]) for field in arrow_table.schema
        ]

    def sort_key(row):
        non_floats = [str(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            (0, value) if isinstance(value, float) else (1, 0) for value in row
        ]

    def is_close(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    assert get_column_types(actual) == get_column_types(
        expected
    ), f"{get_column_types(actual)} != {get_column_types(expected)}"
    row_pairs = zip(
        sorted(_arrow_to_tuples(actual), key=sort_key),
        sorted(_arrow_to_tuples(expected), key=sort_key),
    )
    for actual_row, expected_row in row_pairs:
        assert actual_row == expected_row or all(
            map(is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
