"""Intermediate results stored in the cluster's shared folder, where they survive executor loss."""

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantcast.storage.folders import Folder

logger = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OUTPUT_SETTING = "spark.plantcast.output.dir"
JOB_FOLDER_SETTING = "spark.plantcast.job.dir"
LOOKUP_BYTES_SETTING = "spark.plantcast.maxLookupBytes"

# Broadcast threshold for lookup tables, measured as compressed Parquet size.
MAX_LOOKUP_BYTES = 8 << 20

_intermediate_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[Folder | None] = ContextVar("intermediate_scope", default=None)


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_folder(spark: SparkSession) -> Folder:
    """Return the folder configured by `spark.checkpoint.dir`. The setting is optional only in local mode."""
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if path is None:
        if not is_single_process(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="plantcast-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def enable_checkpoints(spark: SparkSession) -> None:
    """Enable checkpointing to the shared folder so iterative MLlib algorithms can truncate their lineage."""
    folder = shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder.path)


def job_folder(spark: SparkSession, job: str) -> Folder:
    """Return a job's output folder. A job rerun with the same `spark.plantcast.job.dir` resumes from that folder.

    Without that setting, use a new folder under `spark.plantcast.output.dir`, or under the shared folder by default.
    """
    if job_dir := spark.conf.get(JOB_FOLDER_SETTING, None):
        return Folder(spark, job_dir)
    output_dir = spark.conf.get(OUTPUT_SETTING, None)
    folder = (
        Folder(spark, output_dir) if output_dir else shared_folder(spark) / "plantcast"
    ).new_child(job)
    logger.info("%s stores its results in %s", job, folder.path)
    return folder


@contextmanager
def intermediate_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's intermediate results on exit so they do not accumulate in a long-running job."""
    with shared_folder(spark).temporary_child("plantcast-intermediate") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def intermediate_folder(spark: SparkSession) -> Folder:
    """Return a new temporary folder that lasts until the current `intermediate_scope` or the application ends."""
    if scope := _scope.get():
        return Folder(spark, scope.path).new_child("table")
    shared_root = shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_root.path)
    if cache_key not in _intermediate_folders:
        _intermediate_folders[cache_key] = shared_root.child_until_exit(
            "plantcast-intermediate"
        ).path
    return Folder(spark, _intermediate_folders[cache_key]).new_child("table")


def materialize(table: DataFrame) -> DataFrame:
    """Write a DataFrame to temporary storage so it is computed once and each consumer scans only the columns it needs."""
    return intermediate_folder(table.sparkSession).store(table)


def is_small(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Return whether a file-backed DataFrame fits within `max_bytes` (default: `spark.plantcast.maxLookupBytes`)."""
    spark = df.sparkSession
    if max_bytes is None:
        max_bytes = int(spark.conf.get(LOOKUP_BYTES_SETTING, str(MAX_LOOKUP_BYTES)))
    folders = {unquote(path).rpartition("/")[0] for path in df.inputFiles()}
    return sum(Folder(spark, folder).size() for folder in folders) <= max_bytes


def broadcast_if_small(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint to a file-backed DataFrame if it `is_small`. Otherwise leave it to a shuffle join."""
    return F.broadcast(df) if is_small(df, max_bytes) else df


def materialize_lookup_table(table: DataFrame) -> DataFrame:
    """Materialize the lookup side of a join and broadcast it if it is small enough."""
    return broadcast_if_small(materialize(table))


def spread(df: DataFrame) -> DataFrame:
    """Ensure a file-backed DataFrame has a partition per core before its rows expand. Large inputs are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
