"""Helpers for building test DataFrames and comparing results."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plantcast.plans.sql import build_statement
from plantcast.schema import QUANTITY, RECORD_SCHEMA

TABLES = [
    "purchase_records",
    "extract_files",
    "purchase_feed",
    "published_forecasts",
    "plants",
    "saved_models",
]
# Spark config that makes small tables partition and join the way large ones do.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
HISTORY_SCHEMA = """
    org string, item_code string, uom string, cn_2 string,
    anchor_ts timestamp_ntz, first_week bigint, last_week bigint, demand array<double>
"""


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def query(connection: duckdb.DuckDBPyConnection, sql: str) -> list[dict]:
    """Run a DuckDB query and return its rows."""
    return connection.sql(sql).to_arrow_table().to_pylist()


def run_named_query(connection: duckdb.DuckDBPyConnection, name: str) -> list[dict]:
    """Run one of the library's named SQL queries and return its rows."""
    return query(connection, build_statement(name))


def use_records(connection: duckdb.DuckDBPyConnection, records: list[dict]) -> None:
    """Override `purchase_records` with a temporary table of the given records."""
    connection.register("other_records", pa.Table.from_pylist(records))
    connection.execute(
        "CREATE OR REPLACE TEMP TABLE purchase_records AS SELECT * FROM other_records"
    )


def table(
    spark: SparkSession, rows: list[dict] | list[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from dictionaries or tuples."""
    struct = StructType.fromDDL(schema)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def make_record(
    item_code: str | None = "A",
    at: str | None = "2024-05-01",
    quantity: float | None = 1.0,
    **others,
) -> dict:
    """Build a purchase record, using defaults for unspecified fields."""
    return {
        "org": "EAST",
        "item_code": item_code,
        "collection_date": at and datetime.fromisoformat(at),
        QUANTITY: quantity,
        "category_name": "MAT.Metal.Bolt.Hex",
        "description": "bolt",
        "uom": "ea",
        "run_period": 202405,
        "run_no": 1,
    } | others


def make_orders(count: int, *args, **others) -> list[dict]:
    """Build records that differ only in `run_no`, so that none are dropped as duplicates."""
    return [make_record(*args, **others, run_no=run_no) for run_no in range(count)]


def records_table(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a DataFrame of purchase records."""
    return table(spark, rows, RECORD_SCHEMA)


def make_history_row(
    org: str,
    item_code: str,
    demand: list[float],
    uom: str = "EA",
    category: str = "METAL",
) -> tuple:
    """Build the history row for a series whose plant is anchored at 2024-01-01."""
    first_week = next(
        (week for week, quantity in enumerate(demand, 1) if quantity), 10_000
    )
    return (
        org,
        item_code,
        uom,
        category,
        datetime(2024, 1, 1),
        first_week,
        len(demand),
        demand,
    )


def collect_rows(result: DataFrame | list[dict]) -> list[dict]:
    """Collect the rows as dictionaries."""
    return result.toArrow().to_pylist() if isinstance(result, DataFrame) else result


def column_values(df: DataFrame, column: str, *order_by: str) -> list:
    """Return a column's values, sorted by `order_by` or, by default, by the column itself."""
    return [row[column] for row in collect_rows(df.orderBy(*(order_by or [column])))]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that the rows match, including duplicates, in any order and within floating-point tolerance."""
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"\n{actual_row}\n{expected_row}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily set Spark config values, unsetting them on exit."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def _sort_key(row: dict) -> tuple:
    values = [value for _, value in sorted(row.items())]
    floats = [
        math.inf if math.isnan(value) else value
        for value in values
        if isinstance(value, float)
    ]
    return [
        repr(math.isnan(value) if isinstance(value, float) else value)
        for value in values
    ], floats


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-8) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return type(actual) is type(expected) and actual == expected
