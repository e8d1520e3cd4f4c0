"""Jobs that publish forecast runs to files and tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantcast.plans import inputs
from plantcast.sinks.csv_export import export_runs, read_runs
from plantcast.sinks.current_forecast import merge_runs
from plantcast.storage.scratch import job_folder


def publish_forecast_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each run as a sorted CSV output named by run timestamp, and read the outputs back."""
    folder = job_folder(spark, "publish_forecast_csv")
    export_runs(inputs.published_forecasts(spark, data_dir), folder)
    return read_runs(folder)


def publish_forecast_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the previous runs, then append the latest run twice to simulate a rerun, and read the table back."""
    table = inputs.get_forecast_table(
        job_folder(spark, "publish_forecast_append"), prefer_jdbc=True
    )
    previous_df, latest_df = _split_off_latest_run(
        inputs.published_forecasts(spark, data_dir)
    )
    for batch_df in (previous_df, latest_df, latest_df):
        table.load(batch_df)
    return table.read()


def publish_forecast_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the previous runs, overwrite them with the latest run using the drop option, and read the table back."""
    table = inputs.get_forecast_table(
        job_folder(spark, "publish_forecast_replace"), prefer_jdbc=True
    )
    previous_df, latest_df = _split_off_latest_run(
        inputs.published_forecasts(spark, data_dir)
    )
    table.load(previous_df)
    table.load(latest_df, drop=True)
    return table.read()


def current_forecast_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all runs into a typed table that holds only the latest forecast for each series and week."""
    return merge_runs(
        inputs.published_forecasts(spark, data_dir),
        job_folder(spark, "current_forecast_merge"),
    )


def _split_off_latest_run(published_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    (latest_run_date,) = published_df.agg(F.max("run_date")).first()
    is_latest = F.col("run_date").eqNullSafe(latest_run_date)
    return published_df.filter(~is_latest), published_df.filter(is_latest)
