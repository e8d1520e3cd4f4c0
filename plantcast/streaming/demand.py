"""Incremental updates to weekly demand and the item master from a stream of raw purchase records."""

from pyspark.sql import DataFrame

from plantcast.operators.attributes import item_master
from plantcast.operators.cleaning import demand_records, is_demand
from plantcast.schema import conform_records
from plantcast.sinks.weekly_table import WeeklyDemandTable
from plantcast.storage.folders import Folder
from plantcast.storage.keyed import KeyedTable
from plantcast.streaming.job import StreamJob
from plantcast.streaming.ledger import RecordLedger


class WeeklyDemandUpdates(StreamJob):
    """Adds each new record to its weekly total, no matter how late it arrives."""

    def __init__(self, folder: Folder, anchors_df: DataFrame) -> None:
        super().__init__(folder)
        self._records = RecordLedger(folder / "records")
        self._weeks = WeeklyDemandTable(folder / "weekly_demand", anchors_df)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return conform_records(stream_df).filter(is_demand())

    def apply(self, batch_df: DataFrame, change: str) -> None:
        self._weeks.add(change, demand_records(self._records.admit(change, batch_df)))

    def result(self) -> DataFrame:
        return self._weeks.read().drop("base_qty")


class ItemMasterUpdates(StreamJob):
    """Upserts each item's latest attributes.

    The streaming state is one row of min/max aggregates per item, so duplicates and arrival order do not affect it.
    """

    output_mode = "update"

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        schema = """
            item_code string, latest_date timestamp_ntz,
            cn_2 string, cn_4 string, description string, conflicted boolean
        """
        self._items = KeyedTable(folder / "items", schema, ["item_code"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return item_master(demand_records(conform_records(stream_df)))

    def apply(self, batch_df: DataFrame, change: str) -> None:
        self._items.upsert(change, batch_df)

    def result(self) -> DataFrame:
        return self._items.read()
