"""Parse the warehouse's all-string forecast table into typed columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantcast.functions.parsing import (
    DATE,
    TIME,
    UNSIGNED_NUMBER,
    parse_as,
    parse_digits,
    parse_number,
)
from plantcast.schema import QUANTITY, SERIES_KEY

# Weeks are identified by date, because a plant's week numbers can shift from one run to the next.
FORECAST_KEY = [*SERIES_KEY, "start_week_date"]


def run_time() -> Column:
    """Parse `run_date` as a yyyy-MM-dd HH:mm:ss timestamp, returning null if it is invalid."""
    return parse_as(F.col("run_date"), f"{DATE} {TIME}", "timestamp_ntz")


def typed_columns() -> dict[str, Column]:
    """Return parsing expressions for the four non-string columns. Invalid values become null."""
    return {
        "run_date": run_time(),
        "week_number": parse_digits(F.col("week_number"), 9),
        "start_week_date": parse_as(F.col("start_week_date"), DATE, "date"),
        QUANTITY: parse_number(F.col(QUANTITY), UNSIGNED_NUMBER),
    }


def is_usable() -> Column:
    """Return a predicate that is true when all typed columns of a published row parse successfully."""
    is_valid = F.lit(True)
    for value in typed_columns().values():
        is_valid &= value.isNotNull()
    return is_valid


def usable_forecasts(published_df: DataFrame) -> DataFrame:
    """Return the valid rows from all runs, with typed columns."""
    return published_df.filter(is_usable()).withColumns(typed_columns())


def forecasts_by_run(published_df: DataFrame) -> DataFrame:
    """Deduplicate to one `forecast_qty` per run, series and week, keeping the maximum quantity."""
    return (
        usable_forecasts(published_df)
        .groupBy("run_date", *FORECAST_KEY)
        .agg(F.max(QUANTITY).alias("forecast_qty"))
    )


def latest_forecasts(valid_df: DataFrame) -> DataFrame:
    """Return the latest run's row for each series and week, breaking ties by highest quantity, then week number."""
    return (
        valid_df.groupBy(FORECAST_KEY)
        .agg(F.max(F.struct("run_date", QUANTITY, "week_number")).alias("newest"))
        .select(
            *FORECAST_KEY, "newest.week_number", f"newest.{QUANTITY}", "newest.run_date"
        )
    )
