"""Backfill a streaming job's tables from historical data before it goes live."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantcast.storage.scratch import spread
from plantcast.storage.versions import VersionedFolder
from plantcast.streaming.job import StreamJob


def backfill(
    job: StreamJob, df: DataFrame, arrival_col: str, num_batches: int = 3
) -> DataFrame:
    """Replay a DataFrame through a job in similar-sized batches ordered by `arrival_col`, and return the job's result.

    The stream stops after each batch and restarts from its checkpoint, as it does in scheduled runs. Batches are
    staged in the job's folder, so an interrupted backfill resumes from the batch it had reached.
    """

    def write_batches(path: str) -> None:
        quantiles = [i / num_batches for i in range(1, num_batches)]
        (bounds,) = df.agg(
            F.percentile_approx(arrival_col, quantiles or [1.0]).cast("array<string>")
        ).first()
        arrival_type = df.schema[arrival_col].dataType
        above_bound_flags = (
            F.when(F.col(arrival_col) > F.lit(b).cast(arrival_type), 1).otherwise(0)
            for b in bounds or []
        )
        # An empty input still produces one batch.
        if bounds:
            # Writing each batch separately avoids buffering rows; a partitioned write would sort each task's input.
            batch_id_col = sum(above_bound_flags)
            for (batch_id,) in df.select(batch_id_col).distinct().collect():
                spread(df.filter(batch_id_col == batch_id)).write.parquet(
                    f"{path}/batch={batch_id}"
                )
        else:
            df.write.parquet(f"{path}/batch=0")

    def process_available() -> None:
        reader = df.sparkSession.readStream.schema(df.schema).option(
            "recursiveFileLookup", True
        )
        job.start(reader.parquet(landing_folder.path)).awaitTermination()

    staging_folder = VersionedFolder(job.folder / "backfill")
    landing_folder = job.folder / "backfill" / "landed"
    pending_folder = staging_folder.current() or staging_folder.write(write_batches)
    if landing_folder.names():
        process_available()
    for name in (name for name in pending_folder.names() if name.startswith("batch=")):
        (pending_folder / name).move_to(landing_folder / name.replace("=", "-"))
        process_available()
    return job.result()
