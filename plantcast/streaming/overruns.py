"""Alerts for weeks in which live demand exceeds the published forecast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantcast.functions.dates import month_index
from plantcast.functions.numbers import is_positive
from plantcast.operators.ordering import GroupOrder
from plantcast.operators.skew import salted_join
from plantcast.reports.accuracy import explode_forecast_days, join_forecast_weeks
from plantcast.schema import QUANTITY
from plantcast.sources.feed import feed_records
from plantcast.sources.published import FORECAST_KEY, latest_forecasts, usable_forecasts
from plantcast.storage.folders import Folder
from plantcast.storage.incremental import IncrementalTable
from plantcast.storage.scratch import materialize
from plantcast.streaming.job import StreamJob
from plantcast.streaming.ledger import RecordLedger

_ALERT_SCHEMA = """
    org string, item_code string, start_week_date date,
    forecast_qty double, actual_qty double, records bigint, exceeded_at timestamp_ntz
"""


class OverrunAlerts(StreamJob):
    """Upserts one alert per series and week, with the timestamp at which demand first exceeded the latest forecast.

    A late record can move that timestamp earlier, so every week affected by a batch is recomputed in event-time order.
    """

    def __init__(self, folder: Folder, published_df: DataFrame) -> None:
        super().__init__(folder)
        latest_df = latest_forecasts(usable_forecasts(published_df))
        self._forecasts = materialize(
            latest_df.select(*FORECAST_KEY, F.col(QUANTITY).alias("forecast_qty"))
        )
        self._days = explode_forecast_days(self._forecasts)
        self._records = RecordLedger(folder / "records")
        self._alerts = IncrementalTable(
            folder / "alerts", _ALERT_SCHEMA, month_index("start_week_date")
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return feed_records(stream_df).filter(is_positive(QUANTITY))

    def apply(self, batch_df: DataFrame, change: str) -> None:
        new_records_df = self._records.admit(change, batch_df)
        affected_df = (
            join_forecast_weeks(new_records_df, self._days)
            .select(FORECAST_KEY)
            .distinct()
        )
        # Include adjacent months because a week can span a month boundary.
        months = {
            month + offset
            for month in self._records.partitions(written_by=change)
            for offset in (-1, 0, 1)
        }
        demand_df = join_forecast_weeks(self._records.read(months), self._days)
        self._alerts.upsert(
            change,
            find_overruns(demand_df, self._forecasts.join(affected_df, FORECAST_KEY)),
            FORECAST_KEY,
        )

    def result(self) -> DataFrame:
        return self._alerts.read()


def find_overruns(demand_df: DataFrame, forecasts_df: DataFrame) -> DataFrame:
    """Return the forecast weeks whose stored demand exceeds `forecast_qty`. Only those weeks' records are sorted."""
    agg_exprs = [F.sum(QUANTITY).alias(QUANTITY), F.count("*").alias("records")]
    totals_df = (
        demand_df.groupBy(FORECAST_KEY).agg(*agg_exprs).join(forecasts_df, FORECAST_KEY)
    )
    exceeded_df = materialize(
        totals_df.filter(F.col(QUANTITY) > F.col("forecast_qty")).drop(QUANTITY)
    )
    records_df = salted_join(demand_df, exceeded_df, FORECAST_KEY)

    ordering = GroupOrder(FORECAST_KEY, "collection_date")
    by_timestamp_df = ordering.split(
        records_df.groupBy(*FORECAST_KEY, "forecast_qty", "collection_date").agg(
            *agg_exprs
        )
    )
    return (
        ordering.running_total(by_timestamp_df, "so_far", F.col(QUANTITY))
        .groupBy(*FORECAST_KEY, "forecast_qty")
        .agg(
            F.max("so_far").alias("actual_qty"),
            F.sum("records").alias("records"),
            F.min(
                F.when(
                    F.col("so_far") > F.col("forecast_qty"), F.col("collection_date")
                )
            ).alias("exceeded_at"),
        )
        .filter(F.col("exceeded_at").isNotNull())
    )
