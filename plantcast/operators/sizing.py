"""Scale the shuffle partition count with input size so that partitions stay bounded."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantcast.schema import QUANTITY, RECORD_COLUMNS, SERIES_KEY

TASK_ROWS_SETTING = "spark.plantcast.rowsPerTask"
TASK_ROWS = 250_000
# Series are hashed into this many buckets per task. A bucket exceeding the threshold fraction of a task's rows is
# treated as skewed and spread across partitions.
_BUCKETS_PER_TASK = 64
_SKEW_THRESHOLD_FRACTION = 1 / 8

# Partitioning by these columns colocates duplicates. Quantity is excluded because Spark normalizes doubles in
# grouping keys, which would trigger a second shuffle.
RECORD_PARTITION_COLUMNS = [name for name in RECORD_COLUMNS if name != QUANTITY]


def get_rows_per_task(df: DataFrame) -> int:
    """Return the `spark.plantcast.rowsPerTask` setting of the DataFrame's session."""
    return int(df.sparkSession.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))


def estimate_partition_count(materialized_df: DataFrame) -> int | None:
    """Return a partition count based on `spark.plantcast.rowsPerTask`, or None if one partition is enough."""
    num_partitions = math.ceil(
        materialized_df.count() / get_rows_per_task(materialized_df)
    )
    return (
        max(
            num_partitions, materialized_df.sparkSession.sparkContext.defaultParallelism
        )
        if num_partitions > 1
        else None
    )


def series_partition_key(records: DataFrame, num_partitions: int) -> Column:
    """Return a partition key that colocates duplicates, and each whole series unless its bucket is skewed."""
    bucket = F.pmod(F.xxhash64(*SERIES_KEY), F.lit(num_partitions * _BUCKETS_PER_TASK))
    bucket_counts = records.groupBy(bucket.alias("slot")).count()
    # Safe to collect: each skewed bucket exceeds a fixed fraction of a task, so there are at most a few per task.
    skewed_buckets = [
        row.slot
        for row in bucket_counts.filter(
            F.col("count") > _SKEW_THRESHOLD_FRACTION * get_rows_per_task(records)
        ).collect()
    ]
    return F.when(
        bucket.isin(skewed_buckets), F.xxhash64(*RECORD_PARTITION_COLUMNS)
    ).otherwise(bucket)


def repartition_for_grouping(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Repartition by `keys` before a high-cardinality grouping, replacing that grouping's own shuffle.

    Otherwise Spark would first aggregate or sort each input split, which gains little when most keys are unique, and
    then use the session's shuffle partition count regardless of input size.
    """
    return df.repartition(num_partitions, *keys) if num_partitions else df
