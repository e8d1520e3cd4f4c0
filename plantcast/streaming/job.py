"""Base class for checkpointed streaming jobs that apply each micro-batch to their tables exactly once."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from plantcast.storage.folders import Folder
from plantcast.storage.scratch import intermediate_scope


class StreamJob(ABC):
    """A streaming job that keeps its checkpoint and tables in one folder, from which a new instance can resume.

    On restart, Spark replays the unfinished batch with the same batch ID. Each table tracks the batches it has
    committed, so tables written before the interruption skip the replay and the rest apply it.
    """

    output_mode = "append"

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the streaming query. Without a trigger, process all available data and then stop."""
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(self._run_batch)
            .start()
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before `foreachBatch`."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, change: str) -> None:
        """Write one micro-batch of the transformed stream to the tables, using `change` as the idempotency key."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # Streaming state is saved only if the batch is evaluated, so force it even if every table skips the batch.
            batch_df.count()
            with intermediate_scope(self.folder.spark):
                self.apply(batch_df, f"batch-{batch_id}")
        finally:
            batch_df.unpersist()
