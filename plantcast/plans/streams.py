"""Backfills for the streaming jobs. Each replays a stored table in arrival order and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from plantcast.plans import inputs
from plantcast.sources.tables import read_table
from plantcast.storage.scratch import job_folder
from plantcast.streaming.backfill import backfill
from plantcast.streaming.demand import ItemMasterUpdates, WeeklyDemandUpdates
from plantcast.streaming.ingestion import ExtractIngestion, FeedIngestion
from plantcast.streaming.job import StreamJob
from plantcast.streaming.overruns import OverrunAlerts
from plantcast.streaming.series import EligibilityUpdates, ForecastRefresh


def stream_ingest_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV extracts incrementally as they arrive, instead of rereading all files."""
    job = ExtractIngestion(job_folder(spark, "stream_ingest_extracts"))
    return backfill(job, read_table(spark, data_dir, "extract_files"), "modified_at")


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deduplicate feed messages, and write typed purchase records."""
    return _backfill_from_feed(
        FeedIngestion(job_folder(spark, "stream_feed_ingest")), data_dir
    )


def stream_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update weekly demand per series, using the saved models' week numbering."""
    anchors_df = inputs.saved_models(spark, data_dir).table
    return _backfill_from_records(
        WeeklyDemandUpdates(job_folder(spark, "stream_weekly_demand"), anchors_df),
        data_dir,
    )


def stream_series_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the set of series eligible for forecasting, adding new ones and removing those that age out."""
    return _backfill_from_records(
        EligibilityUpdates(job_folder(spark, "stream_series_eligibility")), data_dir
    )


def stream_item_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an item master with each item's latest category and description."""
    return _backfill_from_records(
        ItemMasterUpdates(job_folder(spark, "stream_item_attributes")), data_dir
    )


def stream_forecast_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert buyers when a week's live demand exceeds its latest published forecast."""
    published_df = inputs.published_forecasts(spark, data_dir)
    return _backfill_from_feed(
        OverrunAlerts(job_folder(spark, "stream_forecast_overruns"), published_df),
        data_dir,
    )


def stream_forecast_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the four-week forecast using the saved models as incoming records extend the stored history."""
    history_df = inputs.purchase_records(spark, data_dir)
    bundle = inputs.saved_models(spark, data_dir)
    return _backfill_from_feed(
        ForecastRefresh(
            job_folder(spark, "stream_forecast_refresh"), history_df, bundle
        ),
        data_dir,
    )


def _backfill_from_feed(job: StreamJob, data_dir: str) -> DataFrame:
    return backfill(
        job, read_table(job.folder.spark, data_dir, "purchase_feed"), "received_at"
    )


def _backfill_from_records(job: StreamJob, data_dir: str) -> DataFrame:
    return backfill(job, inputs.purchase_records(job.folder.spark, data_dir), "run_no")
