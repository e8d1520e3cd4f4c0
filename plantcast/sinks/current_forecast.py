"""A typed table containing only the latest forecast for each series and week."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantcast.functions.dates import month_index
from plantcast.schema import PUBLISHED_COLUMNS, QUANTITY
from plantcast.sources.published import is_usable, latest_forecasts, usable_forecasts
from plantcast.storage.folders import Folder
from plantcast.storage.incremental import IncrementalTable
from plantcast.storage.scratch import intermediate_folder
from plantcast.storage.versions import VersionedFolder

_SCHEMA = f"org string, item_code string, start_week_date date, week_number bigint, {QUANTITY} double, run_date timestamp_ntz"


def merge_runs(published_df: DataFrame, target_dir: Folder) -> DataFrame:
    """Upsert published runs one at a time into `target_dir/current` and return that table.

    Each run overwrites only the monthly partitions it forecasts. Runs may arrive out of order, and already merged
    runs are skipped, so an interrupted job can resume. Invalid rows are written to `target_dir/unusable_rows`.
    """
    VersionedFolder(target_dir / "unusable_rows").replace(
        published_df.filter(~is_usable())
    )
    month = month_index("start_week_date")
    table = IncrementalTable(target_dir / "current", _SCHEMA, month)

    valid_df = usable_forecasts(published_df).withColumn(
        "run", F.translate(F.col("run_date").cast("string"), " :", "_-")
    )
    staged_df = intermediate_folder(target_dir.spark).store(
        valid_df, partition_by="run"
    )
    checksum = F.sum(F.xxhash64(*PUBLISHED_COLUMNS).cast("decimal(38,0)"))
    runs = staged_df.groupBy("run").agg(
        checksum.alias("checksum"), F.collect_set(month).alias("months")
    )
    for run in sorted(runs.collect()):
        combined_df = table.read(run.months).unionByName(
            staged_df.filter(F.col("run") == run.run).drop("run")
        )
        table.replace(
            f"{run.run}/{run.checksum}", latest_forecasts(combined_df), run.months
        )
    return table.read()
