"""Load forecast runs into the warehouse forecast table, which stores all columns as text."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantcast.schema import PUBLISHED_COLUMNS
from plantcast.storage.folders import Folder
from plantcast.storage.warehouse import TEXT_LENGTH, Warehouse

logger = logging.getLogger(__name__)

DEFAULT_TABLE = "FORECAST_TABLE"


@dataclass(frozen=True)
class ForecastTable:
    """A forecast table. Invalid rows are quarantined in a new subfolder of `set_aside` instead of being truncated."""

    warehouse: Warehouse
    set_aside: Folder
    name: str = DEFAULT_TABLE

    def read(self) -> DataFrame:
        """Read the forecasts of all runs."""
        return self.warehouse.read(self.name, split_by="item_code").select(
            PUBLISHED_COLUMNS
        )

    def has_run(self, run_date: str) -> bool:
        """Return whether the table contains any rows for the given run."""
        if not self.warehouse.exists(self.name):
            return False
        return (
            not self.warehouse.read(self.name)
            .filter(F.col("run_date") == run_date)
            .isEmpty()
        )

    def load(self, forecasts: DataFrame, drop: bool = False) -> int:
        """Append rows, or overwrite the table if `drop` is set. Return the number of quarantined rows."""
        df = _cast_to_strings(forecasts)
        is_valid = F.expr(
            " AND ".join(
                f"coalesce(length({name}) <= {TEXT_LENGTH}, false)"
                for name in PUBLISHED_COLUMNS
            )
        )
        quarantine_dir = self.set_aside.new_child("load")
        invalid_count = quarantine_dir.store(df.filter(~is_valid)).count()
        if invalid_count:
            logger.warning(
                "set aside %d rows with a null or overlong value in %s",
                invalid_count,
                quarantine_dir.path,
            )
        self.warehouse.load_text(df.filter(is_valid), self.name, drop)
        return invalid_count

    def load_once(self, forecasts: DataFrame, run_date: str, drop: bool = False) -> int:
        """Load one run idempotently, skipping rows already loaded by an earlier attempt."""
        df = _cast_to_strings(forecasts)
        if not drop and self.has_run(run_date):
            existing_df = self.read().filter(F.col("run_date") == run_date)
            df = df.join(existing_df, PUBLISHED_COLUMNS, "left_anti")
        return self.load(df, drop)


def _cast_to_strings(forecasts: DataFrame) -> DataFrame:
    return forecasts.select(*(F.col(name).cast("string") for name in PUBLISHED_COLUMNS))
