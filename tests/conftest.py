"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from plantcast.plans import inputs
from plantcast.storage.folders import Folder
from tests import odd_rows
from tests.helpers import TABLES, connect


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a Spark session in a time zone with daylight saving time, to expose any time zone dependence."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "2")
        .config("spark.driver.memory", "3g")
        .config("spark.sql.codegen.cache.maxEntries", "3000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.plantcast.output.dir", str(temp_dir / "output"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the sample data root, which has one subdirectory per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(sample_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of the smallest sample tables, with edge-case rows appended to each."""
    output_dir = tmp_path_factory.mktemp("tables")
    for name in TABLES:
        sample = pq.read_table(sample_root / "sf0.001" / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            odd_rows.GENERATORS_BY_TABLE[name](), sample.schema
        )
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="session", autouse=True)
def shared_preparation() -> Iterator[None]:
    """Cache `prepared_demand` across tests, since most built-in jobs start with it."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(inputs, "prepared_demand", cache(inputs.prepared_demand))
        yield


@pytest.fixture
def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the tables in `data_dir` registered as views."""
    return connect(data_dir)


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    """Return an empty temporary folder for each test."""
    return Folder(spark, str(tmp_path))
