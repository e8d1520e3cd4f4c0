"""CSV export of forecast runs. Each output is a folder of sorted part files, named after the run timestamp."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantcast.schema import PUBLISHED_COLUMNS, SERIES_KEY
from plantcast.sources.published import run_time
from plantcast.storage.folders import Folder

# These options let any string round-trip, except that nulls and empty strings are indistinguishable.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_PREFIX = "forecast_"


def output_name(run_date: str) -> str:
    """Return `forecast_<yyyy-MM-dd_HH-mm-ss>.csv` for a run timestamp formatted as yyyy-MM-dd HH:mm:ss."""
    return f"{_PREFIX}{run_date.replace(' ', '_').replace(':', '-')}.csv"


def export_run(forecasts: DataFrame, run_date: str, target_dir: Folder) -> None:
    """Export one run unless its output exists. The output is staged until complete and has a header even if empty."""
    output_dir = target_dir / output_name(run_date)
    if not output_dir.exists():
        with target_dir.temporary_child("_draft") as staging_dir:
            forecasts.select(PUBLISHED_COLUMNS).orderBy(*_sort_columns()).write.options(
                **_CSV_OPTIONS
            ).csv((staging_dir / "run").path)
            (staging_dir / "run").move_to(output_dir)


def export_runs(forecasts: DataFrame, target_dir: Folder) -> None:
    """Export multiple runs with a single sort and job, skipping rows whose `run_date` is not a valid timestamp."""
    valid_df = forecasts.select(*PUBLISHED_COLUMNS, run_time().alias("run")).filter(
        F.col("run").isNotNull()
    )
    with target_dir.temporary_child("_draft") as staging_dir:
        runs_dir = staging_dir / "runs"
        valid_df.orderBy("run", *_sort_columns()).write.partitionBy("run").options(
            **_CSV_OPTIONS
        ).csv(runs_dir.path)
        for partition_name in (
            name for name in runs_dir.names() if name.startswith("run=")
        ):
            output_dir = target_dir / output_name(
                unquote(partition_name.removeprefix("run="))
            )
            if not output_dir.exists():
                (runs_dir / partition_name).move_to(output_dir)


def read_runs(export_dir: Folder) -> DataFrame:
    """Read all exported runs in a folder as string columns, adding each row's output name as `file_name`."""
    paths = [
        (export_dir / name).path
        for name in export_dir.names()
        if name.startswith(_PREFIX)
    ]
    schema = ", ".join(f"{name} string" for name in PUBLISHED_COLUMNS)
    df = (
        export_dir.spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(paths)
    )
    return df.select(
        F.element_at(F.split("_metadata.file_path", "/"), -2).alias("file_name"),
        *PUBLISHED_COLUMNS,
    )


def _sort_columns() -> list[Column | str]:
    return [*SERIES_KEY, F.col("week_number").try_cast("double")]
