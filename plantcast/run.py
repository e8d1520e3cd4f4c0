"""End-to-end forecast pipeline: read records, optionally retrain, forecast and publish."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantcast.functions.dates import timestamp_literal
from plantcast.models.bundle import ModelBundle
from plantcast.models.forecasting import forecast
from plantcast.models.training import train_models
from plantcast.operators.cleaning import find_invalid_records
from plantcast.operators.weekly import PreparedDemand, prepare_demand
from plantcast.schema import FORECAST_COLUMNS, FORECAST_SCHEMA, conform_records
from plantcast.settings import EligibilityRule, ModelSettings
from plantcast.sinks.csv_export import export_run
from plantcast.sinks.forecast_table import ForecastTable
from plantcast.sources.bucket import (
    read_validated_exports,
    ingest_bucket_inferring_types,
)
from plantcast.sources.extracts import (
    EXPORT_PREFIX,
    RECORD_ID,
    REJECTED,
    store_validated,
)
from plantcast.sources.sql_table import ingest_table
from plantcast.storage.folders import Folder, empty_table
from plantcast.storage.versions import VersionedFolder
from plantcast.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Run mode that retrains before forecasting. Any other mode uses the saved models.
RETRAIN = 1

# Returns the raw purchase records and may write reports to the given folder. If it saves the records
# there as `records`, a restarted run reuses them instead of reading the source again.
RecordSource = Callable[[Folder], DataFrame]


def csv_source(bucket: Folder, prefix: str = EXPORT_PREFIX) -> RecordSource:
    """Create a source for a bucket's CSV exports that reports invalid files and quarantines invalid records."""
    return lambda work_dir: store_validated(
        read_validated_exports(bucket, work_dir, prefix).records(), work_dir
    )


def inferred_csv_source(bucket: Folder, prefix: str = EXPORT_PREFIX) -> RecordSource:
    """Create a source like `csv_source` that infers the date format of each file."""
    return lambda work_dir: ingest_bucket_inferring_types(bucket, work_dir, prefix)


def sql_source(warehouse: Warehouse, table_name: str) -> RecordSource:
    """Create a source that ingests records from a warehouse table."""
    return lambda work_dir: ingest_table(warehouse, table_name, work_dir)


def table_source(records: DataFrame) -> RecordSource:
    """Create a source for a table that Spark can scan in place."""
    return lambda work_dir: conform_records(records)


def train(
    source: RecordSource,
    model_dir: Folder,
    work_dir: Folder,
    settings: ModelSettings = ModelSettings(),
) -> tuple[DataFrame, ModelBundle]:
    """Prepare the records, train the models for each plant and save the bundle to `model_dir`.

    Returns the series histories and the reloaded bundle. Retrying with the same `work_dir` after an interruption
    reuses the original snapshot of the records and trains only the unfinished plants.
    """
    checkpoint = VersionedFolder(work_dir / "histories")
    if checkpoint.current():
        histories = checkpoint.read()
    else:
        histories = _prepare(
            source, work_dir, settings.rule, whole_history=True
        ).histories(store=checkpoint.replace)
    bundle = train_models(
        histories,
        work_dir / "training",
        settings.features,
        settings.boosting,
        horizon=settings.horizon,
        train_window=settings.train_window,
    )
    return histories, bundle.save(model_dir)


@dataclass(frozen=True)
class ForecastRun:
    """A forecast run identified by its timestamp. Retrying resumes the run without publishing duplicates.

    Attributes:
        models: Folder containing the model bundle.
        output: Folder for the CSV output. The run's intermediate tables and reports go under `runs/`.
        table: Optional warehouse table to append the forecast to.
        drop: Whether to overwrite the table, including all earlier runs.
        saved_anchors: Whether an inference-only run numbers weeks from the anchor of each plant's saved model.
        older_models_only: Whether an inference-only run excludes models trained after `run_time`.
    """

    source: RecordSource
    models: Folder
    output: Folder
    table: ForecastTable | None = None
    run_time: datetime = field(default_factory=datetime.now)
    settings: ModelSettings = ModelSettings()
    drop: bool = False
    saved_anchors: bool = False
    older_models_only: bool = False

    @property
    def run_date(self) -> str:
        """The run timestamp in its published format."""
        return f"{self.run_time:%Y-%m-%d %H:%M:%S}"

    @property
    def work(self) -> Folder:
        """The working directory for this run's intermediate tables and reports."""
        return self.output / "runs" / f"{self.run_time:%Y-%m-%d_%H-%M-%S}"

    def execute(self, mode: int = 0) -> DataFrame:
        """Generate, publish and return the forecast, retraining first if `mode` is `RETRAIN`."""
        logger.info("starting the run of %s in %s", self.run_date, self.work.path)
        forecasts = VersionedFolder(self.work / "forecast").resume(
            lambda: self._forecast(mode)
        )
        export_run(forecasts, self.run_date, self.output)
        if self.table is not None:
            self.table.load_once(forecasts, self.run_date, self.drop)
        logger.info("published the run of %s", self.run_date)
        return forecasts

    def _forecast(self, mode: int) -> DataFrame:
        if mode == RETRAIN:
            histories, bundle = train(
                self.source, self.models, self.work, self.settings
            )
        else:
            bundle = ModelBundle.load(self.models)
            if self.older_models_only:
                older_models = bundle.table.filter(
                    F.col("trained_at") <= timestamp_literal(self.run_date)
                )
                bundle = replace(bundle, table=older_models)
            histories = self._latest_weeks(bundle)
        forecasts = forecast(histories, bundle, self.settings.horizon)
        return forecasts.select(
            F.lit(self.run_date).alias("run_date"), *FORECAST_COLUMNS
        )

    def _latest_weeks(self, bundle: ModelBundle) -> DataFrame:
        demand = _prepare(
            self.source, self.work, self.settings.rule, whole_history=self.saved_anchors
        )
        bundle.report_missing(demand.roster, self.work)
        if self.saved_anchors:
            demand = demand.anchored_at(bundle.table)
        return demand.histories(bundle.features.lookback)


def backfill_runs(
    records: DataFrame,
    run_times: Iterable[datetime],
    model_dir: Folder,
    output_dir: Folder,
    table: ForecastTable,
) -> DataFrame:
    """Backfill and publish missed runs using the records and models as of each run time, and return the forecasts.

    Skips runs that another job has already loaded into the table. Retrying with the same `output_dir` performs only
    the unfinished work.
    """
    records = conform_records(records)
    forecasts = empty_table(output_dir.spark, f"run_date string, {FORECAST_SCHEMA}")
    for run_time in sorted(set(run_times)):
        as_of_df = records.filter(
            F.col("collection_date") <= timestamp_literal(run_time.isoformat())
        )
        run = ForecastRun(
            table_source(as_of_df),
            model_dir,
            output_dir,
            table,
            run_time,
            older_models_only=True,
        )
        if run.work.exists() or not table.has_run(run.run_date):
            forecasts = forecasts.unionByName(run.execute())
    return forecasts


def _prepare(
    source: RecordSource, work_dir: Folder, rule: EligibilityRule, whole_history: bool
) -> PreparedDemand:
    checkpoint = VersionedFolder(work_dir / "records")
    records = (checkpoint.read() if checkpoint.current() else source(work_dir)).drop(
        *RECORD_ID, REJECTED
    )
    VersionedFolder(work_dir / "unusable_records").resume(
        lambda: find_invalid_records(records)
    )
    return prepare_demand(records, rule, whole_history)
