"""Record deduplication across batches, with no limit on late arrivals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantcast.functions.dates import month_index
from plantcast.operators.sizing import (
    RECORD_PARTITION_COLUMNS,
    repartition_for_grouping,
    get_rows_per_task,
    estimate_partition_count,
)
from plantcast.schema import RECORD_COLUMNS, RECORD_SCHEMA
from plantcast.storage.folders import Folder
from plantcast.storage.incremental import IncrementalTable

# Month splits are hash-partitioned across tasks. Several per task balance the load, and each becomes one file.
_SPLITS_PER_TASK = 3


class RecordLedger(IncrementalTable):
    """All distinct records seen so far, partitioned by the `month_index` of `collection_date` and sorted by `run_no`.

    Duplicates can arrive months late, so a watermark would miss them, and without one the streaming state on the
    executors would grow unbounded. A duplicate has the same date and run as its original, so each batch is compared
    only with the affected month partitions, and within those only with the row groups covering its runs.
    """

    def __init__(self, root: Folder) -> None:
        super().__init__(
            root, RECORD_SCHEMA, month_index("collection_date"), sort_by=["run_no"]
        )
        self._dealt_by_month: str | None = None

    def admit(self, change: str, df: DataFrame) -> DataFrame:
        """Append and return the distinct records not seen before. Replaying a change returns the same records."""
        if not self.has(change):
            flagged_df = df.select(*RECORD_COLUMNS, F.lit(False).alias("known"))
            if self.partitions():
                flagged_df = flagged_df.unionByName(
                    self._possible_originals(df).withColumn("known", F.lit(True))
                )
            if num_partitions := estimate_partition_count(flagged_df):
                flagged_df = repartition_for_grouping(
                    flagged_df.withColumn("piece", self._month_piece(flagged_df)),
                    ["piece"],
                    num_partitions,
                )
                self._dealt_by_month = change
            grouped = flagged_df.groupBy(flagged_df.drop("known").columns)
            self.append(
                change,
                grouped.agg(F.bool_or("known").alias("known")).filter("NOT known"),
            )
        return self.read(written_by=change)

    def _month_piece(self, df: DataFrame) -> Column:
        """Build a shuffle key that colocates identical records and divides each month into splits of a target size."""
        month = F.coalesce(self._partition, F.lit(0))
        num_splits = F.ceil(F.count("*") * _SPLITS_PER_TASK / get_rows_per_task(df))
        split_counts = F.create_map(
            *(
                F.lit(value)
                for row in df.groupBy(month).agg(num_splits).collect()
                for value in row
            )
        )
        return F.xxhash64(
            month, F.pmod(F.xxhash64(*RECORD_PARTITION_COLUMNS), split_counts[month])
        )

    def _gather(self, change: str, df: DataFrame) -> DataFrame:
        return df if change == self._dealt_by_month else super()._gather(change, df)

    def _possible_originals(self, df: DataFrame) -> DataFrame:
        run_no = F.col("run_no")
        months, min_run, max_run = df.agg(
            F.collect_set(self._partition), F.min(run_no), F.max(run_no)
        ).first()
        return self.read(months).filter(
            run_no.isNull() | run_no.between(min_run, max_run)
        )
