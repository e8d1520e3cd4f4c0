"""Inputs and settings shared by the built-in jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from plantcast.models.bundle import ModelBundle
from plantcast.operators.weekly import PreparedDemand, prepare_demand
from plantcast.run import ForecastRun, RecordSource
from plantcast.settings import TREES, BoostingSettings, ModelSettings
from plantcast.sinks.forecast_table import DEFAULT_TABLE, ForecastTable
from plantcast.sources.extracts import Extracts
from plantcast.sources.tables import read_table
from plantcast.storage.folders import Folder
from plantcast.storage.scratch import spread
from plantcast.storage.warehouse import session_warehouse

TABLE_SETTING = "spark.plantcast.warehouse.table"


def purchase_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw purchase records."""
    return read_table(spark, data_dir, "purchase_records")


def published_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the forecasts from previous runs as string columns."""
    return read_table(spark, data_dir, "published_forecasts")


def load_extracts(spark: SparkSession, data_dir: str) -> Extracts:
    """Load the CSV extracts from a table with one row per bucket object."""
    return Extracts.of(spread(read_table(spark, data_dir, "extract_files")))


def prepared_demand(
    spark: SparkSession, data_dir: str, whole_history: bool = True
) -> PreparedDemand:
    """Prepare demand for the series selected by the default eligibility rule."""
    return prepare_demand(
        purchase_records(spark, data_dir), whole_history=whole_history
    )


def saved_models(spark: SparkSession, data_dir: str) -> ModelBundle:
    """Load the model bundle from a previous training run."""
    return ModelBundle(read_table(spark, data_dir, "saved_models"))


def get_forecast_table(folder: Folder, prefer_jdbc: bool = False) -> ForecastTable:
    """Return the forecast table in the session's warehouse."""
    table_name = folder.spark.conf.get(TABLE_SETTING, DEFAULT_TABLE)
    return ForecastTable(
        session_warehouse(folder, prefer_jdbc), folder / "set_aside", table_name
    )


def create_forecast_run(
    folder: Folder,
    source: RecordSource,
    run_time: datetime | None,
    trees: int = TREES,
    models: Folder | None = None,
) -> ForecastRun:
    """Create a run that publishes to the job folder and the session's warehouse. `run_time` defaults to now."""
    settings = ModelSettings(boosting=BoostingSettings(trees))
    table = get_forecast_table(folder)
    return ForecastRun(
        source,
        models or folder / "models",
        folder,
        table,
        run_time or datetime.now(),
        settings,
    )
