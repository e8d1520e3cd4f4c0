"""Skew-aware joins for data where a hot key, such as a catch-all item, holds a large share of the records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantcast.operators.sizing import (
    repartition_for_grouping,
    estimate_partition_count,
)
from plantcast.storage.scratch import is_small, materialize

# Target records per salt bucket. Buckets grow larger if the table would otherwise exceed MAX_SALT_BUCKETS.
PIECE_RECORDS = 20_000
MAX_SALT_BUCKETS = 100_000


def join_groups(
    records: DataFrame,
    groups: DataFrame,
    key: list[str],
    row_id: Column,
    how: str = "inner",
) -> DataFrame:
    """Materialize `groups` and join it to `records`, using a broadcast join if it is small, else `salted_join`."""
    groups = materialize(groups)
    if is_small(groups):
        return records.join(F.broadcast(groups.drop("records")), key, how)
    return salted_join(records, groups, key, PIECE_RECORDS, row_id, how)


def auto_partitioned_join(
    records: DataFrame, groups: DataFrame, key: list[str]
) -> DataFrame:
    """Broadcast-join `groups` if small, else run `salted_join` with partitions scaled to the materialized `records`."""
    if is_small(groups):
        return records.join(F.broadcast(groups.drop("records")), key)
    return salted_join(records, groups, key, tasks=estimate_partition_count(records))


def salted_join(
    records: DataFrame,
    groups: DataFrame,
    key: list[str],
    piece_records: int = PIECE_RECORDS,
    row_id: Column | None = None,
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Inner- or left-join records to a materialized table with one row per join key, salting the hot keys.

    The `records` column of `groups` holds each key's row count and is dropped from the result. `row_id` distinguishes
    records within a key and may be omitted only if they are materialized. `tasks` defaults to the session's setting.
    """
    total_records, max_group_size = groups.agg(
        F.sum("records"), F.max("records")
    ).first()
    bucket_size = max(piece_records, (total_records or 0) // MAX_SALT_BUCKETS + 1)
    if (max_group_size or 0) <= bucket_size:
        return repartition_for_grouping(records, key, tasks).join(
            repartition_for_grouping(groups.drop("records"), key, tasks), key, how
        )

    sized_groups = groups.withColumn(
        "_pieces", F.ceil(F.col("records") / bucket_size)
    ).drop("records")
    # Each hot key holds more than 1 / MAX_SALT_BUCKETS of all records, which bounds the broadcast size.
    hot_keys = F.broadcast(
        sized_groups.filter(F.col("_pieces") > 1).select(*key, "_pieces")
    )
    salt = F.pmod(F.xxhash64("_position"), F.coalesce("_pieces", F.lit(1)))
    # Row IDs of materialized data are stable across task retries, and spread even identical rows across buckets.
    indexed_records = records.withColumn(
        "_position", F.monotonically_increasing_id() if row_id is None else row_id
    )
    salted_records = (
        indexed_records.join(hot_keys, key, "left")
        .withColumn("_salt", salt)
        .drop("_position", "_pieces")
    )
    replicated_groups = sized_groups.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
    ).drop("_pieces")
    salted_records, replicated_groups = (
        repartition_for_grouping(df, [*key, "_salt"], tasks)
        for df in (salted_records, replicated_groups)
    )
    return salted_records.join(replicated_groups, [*key, "_salt"], how).drop("_salt")
