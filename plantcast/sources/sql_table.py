"""Ingest purchase records from a SQL warehouse."""

from pyspark.sql import DataFrame

from plantcast.schema import conform_records
from plantcast.storage.folders import Folder
from plantcast.storage.versions import VersionedFolder
from plantcast.storage.warehouse import Warehouse


def ingest_table(
    warehouse: Warehouse,
    table: str,
    target: Folder,
    partition_column: str | None = "collection_date",
) -> DataFrame:
    """Validate a table's schema and copy it to `target/records`, so downstream steps put no load on the database."""
    return VersionedFolder(target / "records").replace(
        conform_records(warehouse.read(table, partition_column))
    )
