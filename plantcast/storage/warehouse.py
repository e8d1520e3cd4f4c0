"""SQL warehouses backed by a JDBC database or the Spark catalog."""

import json
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from numbers import Number
from pathlib import Path
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantcast.schema import quoted_column_names
from plantcast.storage.folders import Folder
from plantcast.storage.scratch import is_single_process, materialize

URL_SETTING = "spark.plantcast.warehouse.url"
# Path to a JSON file of connection properties, which keeps credentials out of the session config and logs.
PROPERTIES_SETTING = "spark.plantcast.warehouse.properties"
CONNECTIONS_SETTING = "spark.plantcast.warehouse.connections"

# VARCHAR length of every column in a text table.
TEXT_LENGTH = 255

_ROW_ID = "load_row_id"


class Warehouse(Protocol):
    """The SQL warehouse interface used by jobs."""

    def exists(self, table: str) -> bool:
        """Return whether the table exists."""

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read the whole table, in parallel over ranges of `split_by` (ideally an indexed, high-cardinality column)."""

    def load_text(self, df: DataFrame, table: str, overwrite: bool = False) -> None:
        """Append rows of strings to the table, creating it if needed. With `overwrite`, drop and recreate it first."""


@dataclass(frozen=True)
class JdbcWarehouse:
    """A database accessed over JDBC.

    Attributes:
        properties: Connection properties such as the user and password.
        connections: Maximum number of tasks that may connect to the database concurrently.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def exists(self, table: str) -> bool:
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            identifier = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            identifier = (
                table.lower() if metadata.storesLowerCaseIdentifiers() else identifier
            )
            schema, _, name = identifier.rpartition(".")
            # getTables treats the name as a LIKE pattern, where an underscore matches any character.
            matches = metadata.getTables(
                connection.getCatalog(), schema or connection.getSchema(), name, None
            )
            while matches.next():
                if matches.getString("TABLE_NAME") == name:
                    return True
            return False

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        schema_df = self._scan(_validate_table_name(table))
        # Read timestamps as strings to preserve the stored values. Spark would convert them via the JVM time zone.
        timestamp_cols = _timestamp_columns(schema_df)
        custom_schema = ", ".join(f"`{name}` string" for name in timestamp_cols)
        column = next(
            (
                name
                for name in schema_df.columns
                if split_by and name.lower() == split_by.lower()
            ),
            None,
        )
        df = self._scan(
            table,
            column and self._ranges(table, column, column in timestamp_cols),
            customSchema=custom_schema,
        )
        return df.withColumns(
            {name: F.col(f"`{name}`").cast("timestamp_ntz") for name in timestamp_cols}
        )

    def write(self, df: DataFrame, table: str, **options: str) -> None:
        """Create a table from a DataFrame. Tasks commit independently, so a failure can leave the table incomplete."""
        # JDBC writes instants as wall-clock times in the JVM time zone, so parsing in that zone preserves the values.
        zone_suffix = F.lit(
            " " + self.spark._jvm.java.time.ZoneId.systemDefault().getId()
        )
        instants = {
            name: F.concat(f"`{name}`", zone_suffix).cast("timestamp_ltz")
            for name in _timestamp_columns(df)
        }
        jdbc_options = {
            "url": self.url,
            "numPartitions": self.connections,
            "batchsize": 10_000,
            **self.properties,
        }
        df.withColumns(instants).write.save(
            format="jdbc",
            **jdbc_options,
            **options,
            dbtable=_validate_table_name(table),
        )

    def execute(self, *statements: str) -> None:
        """Run SQL statements in one transaction."""
        with self._transaction() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)

    def load_text(self, df: DataFrame, table: str, overwrite: bool = False) -> None:
        """Write to a staging table, then insert its rows into the target table in one atomic transaction."""
        table = _validate_table_name(table)
        staging_table = f"STAGING_{uuid.uuid4().hex[:20].upper()}"
        staging_df = materialize(
            df.withColumn(_ROW_ID, F.monotonically_increasing_id())
        )
        try:
            self.write(
                staging_df,
                staging_table,
                createTableColumnTypes=_varchar_column_types(quoted_column_names(df)),
            )
            # A task retried after its commit writes duplicates. Row IDs distinguish these from identical source rows.
            has_duplicates = self._count(staging_table) > staging_df.count()
            source = (
                f"(SELECT DISTINCT * FROM {staging_table}) staged"
                if has_duplicates
                else staging_table
            )
            columns = self._quoted(df.columns)
            table_exists = self.exists(table)
            statements = [f"DROP TABLE {table}"] if table_exists and overwrite else []
            if overwrite or not table_exists:
                statements.append(
                    f"CREATE TABLE {table} ({_varchar_column_types(columns)})"
                )
            column_list = ", ".join(columns)
            self.execute(
                *statements,
                f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {source}",
            )
        finally:
            if self.exists(staging_table):
                self.execute(f"DROP TABLE {staging_table}")

    def _scan(
        self, source: str, predicates: list[str] | None = None, **options: str
    ) -> DataFrame:
        properties = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.properties,
            **options,
        }
        return self.spark.read.jdbc(
            self.url, source, predicates=predicates, properties=properties
        )

    def _count(self, table: str) -> int:
        return int(
            self._scan(f"(SELECT COUNT(*) AS n FROM {table}) counted").first()[0]
        )

    def _ranges(self, table: str, column: str, is_timestamp: bool) -> list[str] | None:
        """Build range predicates that split a table into one partition per connection, with similar row counts."""
        (quoted_col,) = self._quoted([column])
        non_null_source = f"{table} WHERE {quoted_col} IS NOT NULL"
        row_count, bounds = self._count(non_null_source), []
        # Let the database pick the bounds, since the predicates are evaluated using its sort order.
        for offset in sorted(
            {row_count * i // self.connections for i in range(1, self.connections)}
            - {0}
        ):
            query = f"SELECT {quoted_col} FROM {non_null_source} ORDER BY 1 OFFSET {offset} ROWS FETCH FIRST 1 ROW ONLY"
            ((value,),) = self._scan(
                f"({query}) edge",
                customSchema=f"`{column}` string" if is_timestamp else "",
            ).collect()
            if isinstance(value, Number):
                bounds.append(value)
            elif re.fullmatch(r"[\w .:-]+", str(value)):
                bounds.append(f"{{ts '{value}'}}" if is_timestamp else f"'{value}'")
        if not (bounds := list(dict.fromkeys(bounds))):
            return None
        inner_ranges = [
            f"{quoted_col} >= {low} AND {quoted_col} < {high}"
            for low, high in pairwise(bounds)
        ]
        return [
            f"({quoted_col} < {bounds[0]} OR {quoted_col} IS NULL)",
            *inner_ranges,
            f"{quoted_col} >= {bounds[-1]}",
        ]

    def _quoted(self, names: list[str]) -> list[str]:
        with self._transaction() as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
        return [quote + name.replace(quote, quote * 2) + quote for name in names]

    @contextmanager
    def _transaction(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


@dataclass(frozen=True)
class CatalogWarehouse:
    """A database of Parquet tables in the session's catalog, with their files under `root`."""

    root: Folder
    database: str

    def __post_init__(self) -> None:
        create_sql = f"CREATE DATABASE IF NOT EXISTS {_validate_table_name(self.database)} LOCATION {{location}}"
        self.root.spark.sql(create_sql, location=self.root.uri)

    def exists(self, table: str) -> bool:
        return self.root.spark.catalog.tableExists(self._qualified(table))

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        return self.root.spark.table(self._qualified(table))

    def write(self, df: DataFrame, table: str) -> None:
        """Create a table from a DataFrame."""
        df.write.saveAsTable(
            self._qualified(table),
            format="parquet",
            path=self.root.new_child(table).uri,
        )

    def load_text(self, df: DataFrame, table: str, overwrite: bool = False) -> None:
        """Load rows in a single write job, whose files become visible only after all tasks succeed."""
        spark = self.root.spark
        qualified_name = self._qualified(table)
        if self.exists(table) and not overwrite:
            df.select(self.read(table).columns).write.insertInto(qualified_name)
            return
        # Write the data first so that a failed load leaves the existing table intact.
        location = self.root.new_child(table).uri
        df.write.parquet(location)
        columns = _varchar_column_types(quoted_column_names(df))
        spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        spark.sql(
            f"CREATE TABLE {qualified_name} ({columns}) USING parquet LOCATION {{location}}",
            location=location,
        )

    def _qualified(self, table: str) -> str:
        return _validate_table_name(f"{self.database}.{table}")


def embedded_warehouse(spark: SparkSession, name: str) -> JdbcWarehouse:
    """Return an in-memory Derby warehouse for exercising JDBC in local mode. It is not visible to other processes."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return JdbcWarehouse(spark, f"jdbc:derby:memory:{name};create=true")


def session_warehouse(
    folder: Folder, prefer_jdbc: bool = False
) -> JdbcWarehouse | CatalogWarehouse:
    """Return the warehouse at `spark.plantcast.warehouse.url`, falling back to a catalog database specific to `folder`.

    With `prefer_jdbc`, a local session with no configured URL uses an embedded database instead.
    """
    spark = folder.spark
    name = f"plantcast_{uuid.uuid5(uuid.NAMESPACE_URL, folder.uri).hex}"
    if url := spark.conf.get(URL_SETTING, None):
        props_path = spark.conf.get(PROPERTIES_SETTING, None)
        connections = int(
            spark.conf.get(CONNECTIONS_SETTING, str(JdbcWarehouse.connections))
        )
        return JdbcWarehouse(
            spark,
            url,
            json.loads(Path(props_path).read_text()) if props_path else {},
            connections,
        )
    if prefer_jdbc and is_single_process(spark):
        return embedded_warehouse(spark, name)
    return CatalogWarehouse(folder / "warehouse", name)


def _validate_table_name(table: str) -> str:
    if not re.fullmatch(r"[A-Za-z]\w*(\.[A-Za-z]\w*)?", table, re.ASCII):
        raise ValueError(f"not a plain SQL table name: {table!r}")
    return table


def _timestamp_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]


def _varchar_column_types(quoted_names: list[str]) -> str:
    return ", ".join(f"{name} VARCHAR({TEXT_LENGTH})" for name in quoted_names)
